WITH genre_counts AS (
    SELECT count(DISTINCT genre_name) AS n FROM master_genres SEMI JOIN masters USING (id_master) GROUP BY id_master
)
SELECT ['one_genre', 'two_genres', 'three_genres', 'four_and_more_genres'][least(n, 4)] AS kind, count(*) AS n_masters
FROM genre_counts
GROUP BY ALL
