WITH links AS (
    SELECT DISTINCT (floor(year / 10)::BIGINT * 10) || 's' AS decade, id_master, genre_name AS genre
    FROM masters JOIN master_genres USING (id_master)
    WHERE year IS NOT NULL
),
counts AS (SELECT decade, genre, count(*) AS n_masters FROM links GROUP BY ALL),
totals AS (SELECT decade, count(DISTINCT id_master) AS total FROM links GROUP BY ALL)
SELECT
    decade,
    (row_number() OVER (PARTITION BY decade ORDER BY n_masters DESC, genre))::INTEGER AS place,
    genre,
    n_masters,
    ((20000 * n_masters + total) // (2 * total) * 0.01)::DECIMAL(5, 2) AS pct
FROM counts JOIN totals USING (decade)
QUALIFY place <= 6
