SELECT
    regexp_replace(url, '&page=[0-9]+$', '') AS search,
    count(DISTINCT url) AS n_listings,
    count(DISTINCT link_url) AS n_links,
    count(DISTINCT link_url) FILTER (link_url IN (SELECT url FROM crawl_pages)) AS n_fetched,
    count(DISTINCT link_url) FILTER (link_url IN (SELECT url FROM ${parsed_pages} WHERE intact)) AS n_harvested
FROM crawl_pages LEFT JOIN ${listing_card_links} USING (page_id)
WHERE action = 1
GROUP BY search
