SELECT kind, id_record, 'genre' AS label_type, translate(unnest(genres), '"''', '') AS name
FROM ${parsed_pages} WHERE intact
UNION
SELECT kind, id_record, 'style', translate(unnest(styles), '"''', '')
FROM ${parsed_pages} WHERE intact
