-- Every distinct link from a listing url to something to fetch.
SELECT url AS listing_url, next_url AS url, 'listing' AS kind, 1 AS action FROM ${listing_next_links}
UNION
SELECT url, link_url, kind, if(kind = 'master', 2, 3) FROM ${listing_card_links} JOIN crawl_pages USING (page_id)
