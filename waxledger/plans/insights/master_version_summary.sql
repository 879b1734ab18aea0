SELECT
    id_master,
    count(links.id_release) AS n_versions,
    count(releases.id_release) AS n_stored,
    min(releases.year) AS first_year,
    max(releases.year) AS last_year,
    sum(releases.rating)::DOUBLE / nullif(count(releases.rating), 0) AS mean_rating
FROM masters
LEFT JOIN (SELECT DISTINCT * FROM master_releases) AS links USING (id_master)
LEFT JOIN releases ON releases.id_release = links.id_release
GROUP BY id_master
