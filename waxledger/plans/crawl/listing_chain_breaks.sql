WITH links AS (
    SELECT DISTINCT
        url,
        next_url,
        regexp_extract(url, '(?s)^(.*)&page=([0-9]+)$', ['search', 'number']) AS here,
        regexp_extract(next_url, '(?s)^(.*)&page=([0-9]+)$', ['search', 'number']) AS there
    FROM ${listing_next_links}
)
SELECT
    url,
    next_url,
    CASE
        WHEN there.search = here.search AND try_cast(there.number AS BIGINT) <= try_cast(here.number AS BIGINT)
            THEN 'loop'
        WHEN received IS NULL THEN 'gap'
    END AS problem
FROM links
LEFT JOIN (SELECT DISTINCT url AS received FROM crawl_pages WHERE action = 1) ON received = next_url
WHERE problem IS NOT NULL
