-- Every main and credited artist on an intact page, with the place of the mention.
SELECT id_artist, artist_name AS name, page_id, 0 AS entry_number, 0 AS link_number FROM ${parsed_pages} WHERE intact
UNION ALL
SELECT id_artist, name, page_id, entry_number, link_number FROM ${credit_links}
