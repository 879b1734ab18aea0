WITH sums AS (
    SELECT
        feature,
        (SELECT count(*) FROM ${labelled_releases}) AS n,
        sum(round(value * 1e6)::HUGEINT) AS total,
        sum(round(value * 1e6)::HUGEINT * round(value * 1e6)::HUGEINT) AS squares
    FROM ${release_feature_vectors}
    GROUP BY feature
)
SELECT feature, total::DOUBLE / n / 1e6 AS centre, (n * squares - total * total)::VARCHAR::DOUBLE / n / 1e12 AS cost
FROM sums
