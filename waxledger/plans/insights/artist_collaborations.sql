WITH appearances AS (SELECT DISTINCT id_artist, id_release FROM credits WHERE id_artist != 0)
SELECT a.id_artist AS artist_a, b.id_artist AS artist_b, count(*) AS n_shared
FROM appearances AS a JOIN appearances AS b ON a.id_release = b.id_release AND a.id_artist < b.id_artist
GROUP BY ALL
HAVING n_shared >= 2
