WITH newest AS (
    SELECT id_record AS id_release, page_id, genres, styles
    FROM ${parsed_pages}
    WHERE intact AND kind = 'release'
    QUALIFY row_number() OVER (PARTITION BY id_record ORDER BY fetched_at DESC, page_id DESC) = 1
),
stored AS (
    SELECT id_release, 'genre' AS label_type, genre_name AS name FROM release_genres
    UNION
    SELECT id_release, 'style', style_name FROM release_styles
)
SELECT id_release, label_type, name, page_id FROM stored JOIN newest USING (id_release)
EXCEPT
SELECT id_release, 'genre', translate(unnest(genres), '"''', ''), page_id FROM newest
EXCEPT
SELECT id_release, 'style', translate(unnest(styles), '"''', ''), page_id FROM newest
