-- The true counts that approx_crawl_progress estimates.
WITH fetched AS (
    SELECT make_timestamp(epoch_us(fetched_at))::DATE AS day, action, url
    FROM fetch_log
    WHERE status = 200 AND error IS NULL
)
SELECT
    days.day,
    days.action,
    count(DISTINCT url) FILTER (fetched.day = days.day) AS n_urls,
    count(DISTINCT url) AS n_urls_so_far
FROM (SELECT DISTINCT day, action FROM fetched) AS days
JOIN fetched ON fetched.action = days.action AND fetched.day <= days.day
GROUP BY ALL
