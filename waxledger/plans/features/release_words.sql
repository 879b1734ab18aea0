-- The distinct label words of each release that has both a genre and a style.
SELECT DISTINCT id_release, unnest(regexp_extract_all(lower(name), '[\p{L}\p{N}_]{2,}')) AS word
FROM ${release_labels} JOIN ${labelled_releases} USING (id_release)
