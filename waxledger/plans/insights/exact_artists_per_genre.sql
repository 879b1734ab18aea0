-- The true counts that approx_artists_per_genre estimates.
WITH appearances AS (
    SELECT genre_name AS genre, (floor(year / 10)::BIGINT * 10) || 's' AS period, credits.id_artist
    FROM credits JOIN releases USING (id_release) JOIN (SELECT DISTINCT * FROM release_genres) USING (id_release)
    WHERE year IS NOT NULL AND credits.id_artist != 0
)
SELECT genre, coalesce(period, 'all') AS decade, count(DISTINCT id_artist) AS n_artists
FROM appearances
GROUP BY genre, ROLLUP (period)
