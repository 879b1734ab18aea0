WITH letters AS (
    SELECT
        kind,
        regexp_matches(name, '[\x{0400}-\x{052F}]') AS cyrillic,
        regexp_matches(name, '[\x{0370}-\x{03FF}]') AS greek,
        regexp_matches(translate(name, '×÷', ''), '[A-Za-z\x{00C0}-\x{024F}]') AS latin
    FROM ${classed_compositions}
)
SELECT
    kind,
    CASE
        WHEN cyrillic::INTEGER + greek::INTEGER + latin::INTEGER > 1 THEN 'mixed'
        WHEN cyrillic THEN 'cyrillic'
        WHEN greek THEN 'greek'
        WHEN latin THEN 'latin'
        WHEN kind IS NOT NULL THEN 'none'
    END AS alphabet,
    count(*) AS n_compositions
FROM letters
GROUP BY ALL
