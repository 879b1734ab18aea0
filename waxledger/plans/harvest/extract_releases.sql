SELECT id_release, id_artist, name, year, rating
FROM ${release_fetches}
QUALIFY row_number() OVER (PARTITION BY id_release ORDER BY page_id) = 1
