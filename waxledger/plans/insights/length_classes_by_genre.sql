WITH counts AS (
    SELECT genre, category, count(*) AS n_compositions, (sum(count(*)) OVER (PARTITION BY genre))::BIGINT AS total
    FROM ${genre_lengths}
    GROUP BY genre, category
)
SELECT genre, category, n_compositions, ((20000 * n_compositions + total) // (2 * total) * 0.01)::DECIMAL(5, 2) AS pct
FROM counts
