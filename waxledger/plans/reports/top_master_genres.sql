SELECT genre_name AS genre, count(DISTINCT id_master) AS n_masters
FROM master_genres JOIN masters USING (id_master)
GROUP BY genre
ORDER BY n_masters DESC, genre
LIMIT 6
