SELECT
    genre_name AS genre,
    (row_number() OVER (PARTITION BY genre_name ORDER BY count(*) DESC, style_name))::INTEGER AS place,
    style_name AS style,
    count(*) AS n_releases,
    sum(rating)::DOUBLE / nullif(count(rating), 0) AS mean_rating
FROM releases
JOIN (SELECT DISTINCT * FROM release_genres) USING (id_release)
JOIN (SELECT DISTINCT * FROM release_styles) USING (id_release)
GROUP BY genre_name, style_name
QUALIFY place <= 6
