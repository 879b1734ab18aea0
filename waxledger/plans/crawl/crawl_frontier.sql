WITH RECURSIVE reached(url, kind, depth) USING KEY (url, kind) AS (
    SELECT DISTINCT url, 'listing', 0 FROM crawl_pages WHERE action = 1 AND ends_with(url, '&page=1')
    UNION ALL
    SELECT DISTINCT link.url, link.kind, reached.depth + 1
    FROM reached
    JOIN ${listing_links} AS link ON reached.kind = 'listing' AND link.listing_url = reached.url
    ANTI JOIN recurring.reached AS known ON known.url = link.url AND known.kind = link.kind
)
SELECT url, kind, depth, url IN (SELECT url FROM crawl_pages) AS fetched FROM reached
