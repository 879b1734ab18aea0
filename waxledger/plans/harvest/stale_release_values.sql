WITH newest AS (
    SELECT * FROM ${release_fetches}
    QUALIFY row_number() OVER (PARTITION BY id_release ORDER BY fetched_at DESC, page_id DESC) = 1
)
SELECT newest.id_release, field, stored_value, page_value, page_id
FROM releases JOIN newest USING (id_release), LATERAL (VALUES
    ('id_artist', releases.id_artist::VARCHAR, newest.id_artist::VARCHAR),
    ('name', releases.name, newest.name),
    ('year', releases.year::VARCHAR, newest.year::VARCHAR),
    ('rating', releases.rating::VARCHAR, newest.rating::VARCHAR)
) AS compared(field, stored_value, page_value)
WHERE stored_value IS DISTINCT FROM page_value
