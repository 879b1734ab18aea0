SELECT page_id, url, 'https://catalog.example' || next_href AS next_url
FROM ${parsed_pages}
WHERE action = 1 AND next_href IS NOT NULL
