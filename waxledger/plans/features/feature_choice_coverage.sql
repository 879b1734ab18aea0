WITH choices AS (
    SELECT [name FOR name, place IN ['year', 'rating', 'genre', 'style'] IF mask >> (place - 1) & 1 = 1] AS chosen
    FROM range(1, 16) AS masks(mask)
),
taking_part AS (
    SELECT chosen, id_release
    FROM choices JOIN releases
        ON (NOT list_contains(chosen, 'genre') OR id_release IN (SELECT id_release FROM release_genres))
        AND (NOT list_contains(chosen, 'style') OR id_release IN (SELECT id_release FROM release_styles))
),
words AS (
    SELECT id_release, label_type, unnest(regexp_extract_all(lower(name), '[\p{L}\p{N}_]{2,}')) AS word
    FROM ${release_labels}
)
SELECT
    array_to_string(chosen, ',') AS features,
    count(DISTINCT taking_part.id_release) AS n_releases,
    (len(list_intersect(chosen, ['year', 'rating']))
        + count(DISTINCT word) FILTER (list_contains(chosen, label_type)))::INTEGER AS n_dimensions
FROM choices LEFT JOIN taking_part USING (chosen) LEFT JOIN words USING (id_release)
GROUP BY chosen
