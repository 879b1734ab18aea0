-- Each link in a credit entry, with the role of the entry and its place on the page.
WITH entries AS (
    SELECT page_id, id_record, unnest(credit_entries) AS entry, generate_subscripts(credit_entries, 1) AS entry_number
    FROM ${parsed_pages}
    WHERE intact AND kind = 'release'
),
links AS (
    SELECT *, unnest(anchors) AS link, generate_subscripts(anchors, 1) AS link_number
    FROM (SELECT *, regexp_extract_all(entry, '⟨a [^⟨]*') AS anchors FROM entries)
)
SELECT
    page_id, entry_number, link_number,
    id_record AS id_release,
    coalesce(try_cast(regexp_extract(link, 'href="/artist/([0-9]{1,18})[-/"]', 1) AS BIGINT), 0) AS id_artist,
    split_part(link, '⟩', 2) AS name,
    translate(split_part(regexp_extract_all(entry, '⟨span[^⟩]*⟩([^⟨]*)', 1)[1], ' [', 1), '"''', '') AS role_name,
    contains(entry, '⟨span') AS has_role
FROM links
