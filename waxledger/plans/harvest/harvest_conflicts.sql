WITH offers AS (
    SELECT 'artists' AS table_name, id_artist AS id, MAP {'name': name} AS offered FROM ${artist_mentions}
    UNION ALL
    SELECT 'masters', id_master,
        MAP {'id_artist': id_artist::VARCHAR, 'name': name, 'year': year::VARCHAR, 'rating': rating::VARCHAR}
    FROM ${master_fetches}
    UNION ALL
    SELECT 'releases', id_release,
        MAP {'id_artist': id_artist::VARCHAR, 'name': name, 'year': year::VARCHAR, 'rating': rating::VARCHAR}
    FROM ${release_fetches}
    UNION ALL
    SELECT 'compositions', id_composition,
        MAP {'id_artist': id_artist::VARCHAR, 'name': name, 'length': length::VARCHAR}
    FROM ${offered_tracks}
),
compared AS (
    SELECT table_name, unnest(names) AS column_name
    FROM (VALUES
        ('artists', ['name']),
        ('masters', ['id_artist', 'name', 'year', 'rating']),
        ('releases', ['id_artist', 'name', 'year', 'rating']),
        ('compositions', ['id_artist', 'name', 'length'])
    ) AS listed(table_name, names)
),
per_key AS (
    -- Inside a list, a null counts as a value.
    SELECT table_name, column_name, id, count(DISTINCT [offered[column_name]]) AS n_values
    FROM compared LEFT JOIN offers USING (table_name)
    GROUP BY ALL
)
SELECT table_name, column_name, count(id) AS n_keys, count(*) FILTER (n_values > 1) AS n_conflicts
FROM per_key
GROUP BY ALL
