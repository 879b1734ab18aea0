WITH stored(table_name, ids, name) AS (
    SELECT 'artists', [id_artist], '' FROM artists
    UNION SELECT 'masters', [id_master], '' FROM masters
    UNION SELECT 'releases', [id_release], '' FROM releases
    UNION SELECT 'compositions', [id_composition], '' FROM compositions
    UNION SELECT 'master_genres', [id_master], genre_name FROM master_genres
    UNION SELECT 'release_genres', [id_release], genre_name FROM release_genres
    UNION SELECT 'release_styles', [id_release], style_name FROM release_styles
    UNION SELECT 'master_releases', [id_master, id_release], '' FROM master_releases
    UNION SELECT 'release_compositions', [id_release, id_composition], '' FROM release_compositions
    UNION SELECT 'credits', [id_artist, id_release], role_name FROM credits
),
offered(table_name, ids, name) AS (
    SELECT 'artists', [id_artist], '' FROM ${extract_artists}
    UNION SELECT 'masters', [id_master], '' FROM ${extract_masters}
    UNION SELECT 'releases', [id_release], '' FROM ${extract_releases}
    UNION SELECT 'compositions', [id_composition], '' FROM ${extract_compositions}
    UNION SELECT kind || '_' || label_type || 's', [id_record], name FROM ${extract_label_links}
    UNION SELECT 'master_releases', [id_master, id_release], '' FROM ${extract_master_releases}
    UNION SELECT kind || '_compositions', [id_record, id_composition], '' FROM ${extract_track_links}
    UNION SELECT 'credits', [id_artist, id_release], role_name FROM ${extract_credits}
),
inserted AS (FROM offered EXCEPT FROM stored)
SELECT
    wanted AS table_name,
    (SELECT count(*) FROM stored WHERE stored.table_name = wanted) AS n_before,
    (SELECT count(*) FROM offered WHERE offered.table_name = wanted) AS n_offered,
    (SELECT count(*) FROM inserted WHERE inserted.table_name = wanted) AS n_inserted,
    (SELECT count(*) FROM (FROM stored UNION FROM offered) AS merged WHERE merged.table_name = wanted) AS n_after
FROM unnest([
    'artists', 'masters', 'releases', 'compositions', 'master_genres',
    'release_genres', 'release_styles', 'master_releases', 'release_compositions', 'credits'
]) AS names(wanted)
