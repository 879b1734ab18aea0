SELECT id_composition, id_artist, name, length
FROM ${offered_tracks}
QUALIFY row_number() OVER (PARTITION BY id_composition ORDER BY page_id, position) = 1
