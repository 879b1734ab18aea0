SELECT page.kind, id_record, min(page_id) AS page_id, min(depth) AS depth
FROM ${parsed_pages} AS page JOIN ${crawl_frontier} AS reached USING (url)
WHERE intact AND reached.kind != 'listing'
GROUP BY ALL
