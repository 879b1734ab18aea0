WITH refusals AS (
    SELECT status, url, count(DISTINCT fetch_id) AS n_requests, min(fetched_at) AS first_at
    FROM fetch_log
    WHERE error IS NULL AND status NOT IN (200, 404)
    GROUP BY ALL
),
successes AS (
    SELECT url, max(fetched_at) AS last_at FROM fetch_log WHERE error IS NULL AND status = 200 GROUP BY ALL
)
SELECT
    status,
    sum(n_requests)::BIGINT AS n_requests,
    count(*) AS n_urls,
    count(*) FILTER (last_at >= first_at) AS n_recovered,
    max(n_requests) AS most_for_one_url
FROM refusals LEFT JOIN successes USING (url)
GROUP BY status
