WITH RECURSIVE neighbours AS (
    SELECT DISTINCT a.id_master, b.id_master AS other
    FROM master_releases AS a JOIN master_releases AS b USING (id_release)
),
connected AS (
    SELECT id_master, other FROM neighbours
    UNION
    SELECT connected.id_master, neighbours.other FROM connected JOIN neighbours ON neighbours.id_master = connected.other
),
members AS (SELECT id_master, min(other) AS id_group FROM connected GROUP BY id_master),
sizes AS (
    SELECT id_group, count(DISTINCT id_master) AS n_masters, count(DISTINCT id_release) AS n_releases
    FROM members JOIN master_releases USING (id_master)
    GROUP BY id_group
)
SELECT id_master, id_group, n_masters, n_releases FROM members JOIN sizes USING (id_group)
