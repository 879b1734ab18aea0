SELECT DISTINCT kind, id_record, split_part(href, '/', 3)::BIGINT AS id_composition
FROM (SELECT kind, id_record, unnest(track_hrefs) AS href FROM ${parsed_pages} WHERE intact)
WHERE regexp_full_match(split_part(href, '/', 3), '[0-9]{1,18}')
