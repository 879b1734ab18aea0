-- Each timed composition once per genre.
SELECT DISTINCT genre_name AS genre, id_composition, length, category
FROM ${classed_compositions}
JOIN (SELECT DISTINCT * FROM release_compositions) USING (id_composition)
JOIN (SELECT DISTINCT * FROM release_genres) USING (id_release)
WHERE length IS NOT NULL
