SELECT
    date_trunc('hour', make_timestamp(epoch_us(fetched_at))) AS hour_start,
    worker_id,
    count(*) FILTER (outcome = 'parse') AS n_parse,
    count(*) FILTER (outcome = 'throttled') AS n_throttled,
    count(*) FILTER (outcome = 'not_found') AS n_not_found,
    count(*) FILTER (outcome = 'retry') AS n_retry,
    count(*) FILTER (outcome = 'failed') AS n_failed,
    8 * n_throttled + 7 * n_failed AS wait_s
FROM ${fetch_triage} JOIN (SELECT DISTINCT fetch_id, fetched_at, worker_id FROM fetch_log) USING (fetch_id)
GROUP BY hour_start, worker_id
