SELECT id_artist, name
FROM ${artist_mentions}
QUALIFY row_number() OVER (PARTITION BY id_artist ORDER BY page_id, entry_number, link_number) = 1
