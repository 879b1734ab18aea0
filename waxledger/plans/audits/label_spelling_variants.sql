WITH uses AS (
    SELECT *, lower(rtrim(name, ' ')) AS folded, count(*) OVER (PARTITION BY label_type, name) AS n_uses
    FROM ${release_labels}
)
SELECT
    label_type,
    folded,
    first(name ORDER BY n_uses DESC, name) AS main_spelling,
    count(DISTINCT name) AS n_spellings,
    count(DISTINCT id_release) AS n_releases
FROM uses
GROUP BY ALL
