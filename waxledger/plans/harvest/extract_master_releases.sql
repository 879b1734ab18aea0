SELECT DISTINCT id_record AS id_master, split_part(href, '/', -1)::BIGINT AS id_release
FROM (SELECT id_record, unnest(version_hrefs) AS href FROM ${parsed_pages} WHERE intact AND kind = 'master')
WHERE regexp_full_match(split_part(href, '/', -1), '[0-9]{1,18}')
