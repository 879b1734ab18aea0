WITH RECURSIVE appearances AS (SELECT DISTINCT id_artist, id_release FROM credits WHERE id_artist != 0),
reached(id_artist, distance) USING KEY (id_artist) AS (
    (SELECT id_artist, 0 FROM appearances GROUP BY id_artist ORDER BY count(*) DESC, id_artist LIMIT 1)
    UNION ALL
    SELECT DISTINCT met.id_artist, entered.distance + 1
    FROM (SELECT DISTINCT id_release, distance FROM reached JOIN appearances USING (id_artist)) AS entered
    JOIN appearances AS met USING (id_release)
    ANTI JOIN recurring.reached AS known ON known.id_artist = met.id_artist
)
SELECT DISTINCT id_artist, distance FROM appearances LEFT JOIN reached USING (id_artist)
