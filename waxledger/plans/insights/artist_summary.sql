WITH years AS (
    SELECT id_artist, year FROM releases
    UNION
    SELECT credits.id_artist, year FROM credits JOIN releases USING (id_release)
)
SELECT
    id_artist,
    name,
    (SELECT count(*) FROM masters WHERE id_artist = artists.id_artist) AS n_masters,
    (SELECT count(*) FROM releases WHERE id_artist = artists.id_artist) AS n_releases,
    (SELECT count(*) FROM compositions WHERE id_artist = artists.id_artist) AS n_compositions,
    (SELECT count(DISTINCT id_release) FROM credits WHERE id_artist = artists.id_artist) AS n_credited,
    (SELECT count(DISTINCT role_name) FROM credits WHERE id_artist = artists.id_artist) AS n_roles,
    (SELECT min(year) FROM years WHERE id_artist = artists.id_artist) AS first_year,
    (SELECT max(year) FROM years WHERE id_artist = artists.id_artist) AS last_year
FROM artists
