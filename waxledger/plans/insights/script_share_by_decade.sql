WITH first_years AS (
    SELECT id_composition, (floor(min(year) / 10)::BIGINT * 10) || 's' AS decade
    FROM release_compositions JOIN releases USING (id_release)
    GROUP BY id_composition
),
counts AS (
    SELECT decade, kind, count(*) AS n_compositions, (sum(count(*)) OVER (PARTITION BY decade))::BIGINT AS total
    FROM ${classed_compositions} LEFT JOIN first_years USING (id_composition)
    GROUP BY decade, kind
)
SELECT decade, kind, n_compositions, ((20000 * n_compositions + total) // (2 * total) * 0.01)::DECIMAL(5, 2) AS pct
FROM counts
