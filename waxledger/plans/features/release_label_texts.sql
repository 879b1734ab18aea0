WITH texts AS (
    SELECT id_release, label_type AS choice, string_agg(name, ',' ORDER BY name) AS label_text
    FROM ${release_labels} SEMI JOIN releases USING (id_release)
    GROUP BY ALL
)
SELECT * FROM texts
UNION ALL
SELECT id_release, 'genre_style', string_agg(label_text, ' ' ORDER BY choice)
FROM texts
GROUP BY id_release
HAVING count(*) = 2
