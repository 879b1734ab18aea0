SELECT page_id, url, reason FROM ${parsed_pages} WHERE reason IS NOT NULL
