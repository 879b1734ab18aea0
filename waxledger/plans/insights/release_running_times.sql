SELECT
    id_release,
    count(tracks.id_composition) AS n_tracks,
    count(length) AS n_timed,
    sum(length)::BIGINT AS total_seconds,
    n_tracks > 0 AND n_tracks = n_timed AS complete
FROM releases
LEFT JOIN (SELECT DISTINCT * FROM release_compositions) AS tracks USING (id_release)
LEFT JOIN compositions USING (id_composition)
GROUP BY id_release
