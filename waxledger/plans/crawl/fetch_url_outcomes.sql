SELECT
    url,
    count(*) AS n_attempts,
    count(*) FILTER (outcome = 'throttled') AS n_throttled,
    greatest(count(*) FILTER (outcome = 'parse') - 1, 0) AS n_refetches,
    sum(wait_s)::BIGINT AS wait_s,
    last(outcome ORDER BY fetched_at, fetch_id) AS last_outcome,
    make_timestamp(epoch_us(max(fetched_at))) AS last_at
FROM ${fetch_triage} JOIN (SELECT DISTINCT fetch_id, fetched_at FROM fetch_log) USING (fetch_id)
GROUP BY url
