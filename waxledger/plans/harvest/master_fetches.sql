-- The master that each intact master page describes.
SELECT
    id_record AS id_master,
    id_artist,
    split_part(regexp_replace(split_part(title, ' - ', 2), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ' at ', 1) AS name,
    try_cast(regexp_extract(year_text, '^\s*([0-9]{1,4})\s*$', 1) AS INTEGER) AS year,
    rating,
    page_id
FROM ${parsed_pages}
WHERE intact AND kind = 'master'
