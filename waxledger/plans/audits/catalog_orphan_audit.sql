WITH stored(column_name, id) AS (
    SELECT 'id_artist', id_artist FROM artists
    UNION ALL SELECT 'id_master', id_master FROM masters
    UNION ALL SELECT 'id_release', id_release FROM releases
    UNION ALL SELECT 'id_composition', id_composition FROM compositions
),
pointing(table_name, column_name, ids) AS (
    SELECT 'masters', 'id_artist', list(id_artist) FROM masters
    UNION ALL SELECT 'releases', 'id_artist', list(id_artist) FROM releases
    UNION ALL SELECT 'compositions', 'id_artist', list(id_artist) FROM compositions
    UNION ALL SELECT 'credits', 'id_artist', list(id_artist) FROM credits
    UNION ALL SELECT 'master_genres', 'id_master', list(id_master) FROM master_genres
    UNION ALL SELECT 'master_releases', 'id_master', list(id_master) FROM master_releases
    UNION ALL SELECT 'master_releases', 'id_release', list(id_release) FROM master_releases
    UNION ALL SELECT 'release_genres', 'id_release', list(id_release) FROM release_genres
    UNION ALL SELECT 'release_styles', 'id_release', list(id_release) FROM release_styles
    UNION ALL SELECT 'release_compositions', 'id_release', list(id_release) FROM release_compositions
    UNION ALL SELECT 'credits', 'id_release', list(id_release) FROM credits
    UNION ALL SELECT 'release_compositions', 'id_composition', list(id_composition) FROM release_compositions
)
SELECT
    table_name,
    column_name,
    count(used.id) AS n_rows,
    count(used.id) FILTER (stored.id IS NULL) AS n_orphan_rows,
    count(DISTINCT used.id) FILTER (stored.id IS NULL) AS n_missing_ids
FROM (SELECT table_name, column_name, unnest(coalesce(ids, [NULL])) AS id FROM pointing) AS used
LEFT JOIN stored USING (column_name, id)
GROUP BY ALL
