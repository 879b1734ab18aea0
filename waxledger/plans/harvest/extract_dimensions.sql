SELECT label_type AS dimension, name FROM ${extract_label_links}
UNION
SELECT 'role', translate(split_part(role_text, ' [', 1), '"''', '')
FROM (SELECT unnest(roles) AS role_text FROM ${parsed_pages} WHERE intact AND kind = 'release')
