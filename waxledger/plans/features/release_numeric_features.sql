WITH bounded AS (
    SELECT *, min(year) OVER () AS min_year, max(year) OVER () AS max_year, max_year::BIGINT - min_year AS span
    FROM releases
)
SELECT
    id_release,
    coalesce((2000000 * (year::BIGINT - min_year) + span) // nullif(2 * span, 0) * 0.000001, -1)::DECIMAL(10, 6)
        AS year_scaled,
    coalesce(rating * 0.2, -1)::DECIMAL(10, 6) AS rating_scaled,
    min_year,
    max_year
FROM bounded
