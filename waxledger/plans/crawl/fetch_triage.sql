SELECT DISTINCT
    fetch_id,
    url,
    CASE
        WHEN error IS NOT NULL OR status IS NULL THEN 'failed'
        WHEN status = 200 THEN 'parse'
        WHEN status = 429 THEN 'throttled'
        WHEN status = 404 THEN 'not_found'
        ELSE 'retry'
    END AS outcome,
    CASE outcome WHEN 'throttled' THEN 8 WHEN 'failed' THEN 7 ELSE 0 END AS wait_s,
    outcome IN ('throttled', 'retry') AS will_retry
FROM fetch_log
