-- Each composition with its class of playing time and the script of its name.
SELECT
    *,
    CASE
        WHEN length > 360 THEN 'over360'
        ELSE 'below' || list_min([bound FOR bound IN [90, 180, 240, 300, 360] IF length <= bound])
    END AS category,
    CASE regexp_matches(name, '[Α-Ωα-ωА-Яа-я]') WHEN true THEN 'cyrilic' WHEN false THEN 'latin' END AS kind
FROM compositions
