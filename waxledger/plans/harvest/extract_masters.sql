SELECT * EXCLUDE (page_id)
FROM ${master_fetches}
QUALIFY row_number() OVER (PARTITION BY id_master ORDER BY page_id) = 1
