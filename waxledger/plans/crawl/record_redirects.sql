SELECT
    kind,
    try_cast(regexp_extract(url, '^(?:[^?#]*/)?([0-9]{1,18})(?:[?#]|$)', 1) AS BIGINT) AS id_requested,
    id_record,
    count(*) AS n_pages,
    max(fetched_at) AS last_at
FROM ${parsed_pages}
WHERE id_requested != id_record
GROUP BY ALL
