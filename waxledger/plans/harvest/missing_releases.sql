SELECT id_release, count(*) AS n_masters, min(id_master) AS first_master
FROM (FROM master_releases UNION FROM ${extract_master_releases})
WHERE id_release NOT IN (SELECT id_release FROM releases UNION SELECT id_release FROM ${extract_releases})
GROUP BY id_release
