-- The release that each intact release page describes.
SELECT
    id_record AS id_release,
    id_artist,
    translate(split_part(split_part(title, ' - ', 2), ' at ', 1), '"''', '') AS name,
    try_cast(regexp_extract(year_text, '(?s).*([1-3][0-9]{3})', 1) AS INTEGER) AS year,
    rating,
    page_id,
    fetched_at
FROM ${parsed_pages}
WHERE intact AND kind = 'release'
