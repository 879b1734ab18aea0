WITH numbered AS (
    SELECT id_release, (dense_rank() OVER (ORDER BY label_type || ':' || name) - 1)::INTEGER AS label_index
    FROM ${release_labels} JOIN ${labelled_releases} USING (id_release)
)
SELECT
    id_release,
    (SELECT max(label_index) + 1 FROM numbered) AS size,
    list(label_index ORDER BY label_index) AS label_indices
FROM numbered
GROUP BY id_release
