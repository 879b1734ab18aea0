WITH known AS (
    SELECT url, action FROM fetch_log UNION SELECT url, action FROM ${listing_links}
),
settled AS (
    SELECT url FROM crawl_pages
    UNION
    SELECT url FROM fetch_log WHERE status IN (200, 404) OR status IS NULL OR error IS NOT NULL
)
SELECT url, action, (SELECT count(DISTINCT fetch_id) FROM fetch_log WHERE fetch_log.url = known.url) AS n_attempts
FROM known ANTI JOIN settled USING (url)
