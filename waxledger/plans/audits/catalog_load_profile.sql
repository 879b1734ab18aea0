WITH stored(table_name, stored_row) AS (
    SELECT 'artists', to_json(artists) FROM artists
    UNION ALL SELECT 'masters', to_json(masters) FROM masters
    UNION ALL SELECT 'releases', to_json(releases) FROM releases
    UNION ALL SELECT 'compositions', to_json(compositions) FROM compositions
    UNION ALL SELECT 'master_genres', to_json(master_genres) FROM master_genres
    UNION ALL SELECT 'release_genres', to_json(release_genres) FROM release_genres
    UNION ALL SELECT 'release_styles', to_json(release_styles) FROM release_styles
    UNION ALL SELECT 'master_releases', to_json(master_releases) FROM master_releases
    UNION ALL SELECT 'release_compositions', to_json(release_compositions) FROM release_compositions
    UNION ALL SELECT 'credits', to_json(credits) FROM credits
),
layout(table_name, column_names) AS (VALUES
    ('artists', ['id_artist', 'name']),
    ('masters', ['id_master', 'id_artist', 'name', 'year', 'rating']),
    ('releases', ['id_release', 'id_artist', 'name', 'year', 'rating']),
    ('compositions', ['id_composition', 'id_artist', 'name', 'length']),
    ('master_genres', ['id_master', 'genre_name']),
    ('release_genres', ['id_release', 'genre_name']),
    ('release_styles', ['id_release', 'style_name']),
    ('master_releases', ['id_master', 'id_release']),
    ('release_compositions', ['id_release', 'id_composition']),
    ('credits', ['id_artist', 'id_release', 'role_name'])
)
SELECT
    table_name,
    column_name,
    count(stored_row) AS n_rows,
    count(stored_row) - count(DISTINCT stored_row) AS n_repeated,
    count(stored_row) - count(json_extract_string(stored_row, column_name)) AS n_null,
    count(DISTINCT json_extract_string(stored_row, column_name)) AS n_distinct
FROM (SELECT table_name, unnest(column_names) AS column_name FROM layout) LEFT JOIN stored USING (table_name)
GROUP BY ALL
