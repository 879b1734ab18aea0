WITH points(report, label, value, rank) AS (
    SELECT 'masters_per_decade', decade, n_masters, 0 FROM ${masters_per_decade}
    UNION ALL
    SELECT 'top_master_genres', genre, n_masters, -n_masters FROM ${top_master_genres}
    UNION ALL
    SELECT 'composition_length_classes', category, n_compositions, regexp_extract(category, '[0-9]+')::INTEGER
    FROM ${composition_length_classes}
    UNION ALL
    SELECT 'composition_script_share', kind, pct, 0 FROM ${composition_script_share}
    UNION ALL
    SELECT 'composition_script_counts', kind, n_compositions, 0 FROM ${composition_script_counts}
    UNION ALL
    SELECT 'master_genre_count_classes', kind, n_masters, 0 FROM ${master_genre_count_classes}
    UNION ALL
    SELECT 'master_genre_count_share', kind, pct, 0 FROM ${master_genre_count_share}
)
SELECT
    report,
    (row_number() OVER (PARTITION BY report ORDER BY rank, label NULLS FIRST) - 1)::INTEGER AS position,
    label,
    value::DECIMAL(20, 2) AS value,
    value::DECIMAL(20, 2)::VARCHAR AS value_text
FROM points
