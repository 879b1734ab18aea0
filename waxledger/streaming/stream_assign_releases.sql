WITH points AS (
    SELECT
        id_release,
        coalesce(round((year::BIGINT - 1890) * 1e6 / 118) / 1e6, -1) AS x,
        coalesce(rating * 0.2, -1)::DOUBLE AS y
    FROM releases
),
distances AS (
    SELECT
        id_release,
        [
            (x - centre[1]) * (x - centre[1]) + (y - centre[2]) * (y - centre[2])
            FOR centre IN [[-1, -1], [-1, 0.761], [0.613, -1], [0.311, 0.907], [0.523, 0.557], [0.709, 0.853]]
        ] AS to_centres
    FROM points
)
SELECT id_release, list_position(to_centres, list_min(to_centres)) - 1 AS cluster, list_min(to_centres) AS sq_distance
FROM distances
