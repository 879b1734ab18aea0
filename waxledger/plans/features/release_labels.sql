-- The distinct genre and style links in one table.
SELECT id_release, 'genre' AS label_type, genre_name AS name FROM release_genres
UNION
SELECT id_release, 'style', style_name FROM release_styles
