SELECT * FROM (VALUES
    ('master', (SELECT count(*) FROM ${extract_masters})),
    ('release', (SELECT count(*) FROM ${extract_releases})),
    ('artist', (SELECT count(*) FROM ${extract_artists})),
    ('composition', (SELECT count(*) FROM ${extract_compositions})),
    ('genre', (SELECT count(*) FROM ${extract_dimensions} WHERE dimension = 'genre')),
    ('style', (SELECT count(*) FROM ${extract_dimensions} WHERE dimension = 'style')),
    ('role', (SELECT count(*) FROM ${extract_dimensions} WHERE dimension = 'role')),
    ('master_release', (SELECT count(*) FROM ${extract_master_releases})),
    ('master_genre', (SELECT count(*) FROM ${extract_label_links} WHERE kind = 'master' AND label_type = 'genre')),
    ('master_style', (SELECT count(*) FROM ${extract_label_links} WHERE kind = 'master' AND label_type = 'style')),
    ('release_genre', (SELECT count(*) FROM ${extract_label_links} WHERE kind = 'release' AND label_type = 'genre')),
    ('release_style', (SELECT count(*) FROM ${extract_label_links} WHERE kind = 'release' AND label_type = 'style')),
    ('master_composition', (SELECT count(*) FROM ${extract_track_links} WHERE kind = 'master')),
    ('release_composition', (SELECT count(*) FROM ${extract_track_links} WHERE kind = 'release')),
    ('credit', (SELECT count(*) FROM ${extract_credits})),
    ('quarantine', (SELECT count(*) FROM ${page_quarantine}))
) AS counts(table_name, n_rows)
