WITH counts AS (
    SELECT role_name, id_artist, count(DISTINCT id_release) AS n_releases FROM credits WHERE id_artist != 0 GROUP BY ALL
)
SELECT
    role_name,
    (row_number() OVER (PARTITION BY role_name ORDER BY n_releases DESC, id_artist))::INTEGER AS place,
    id_artist,
    name,
    n_releases
FROM counts LEFT JOIN artists USING (id_artist)
QUALIFY place <= 10
