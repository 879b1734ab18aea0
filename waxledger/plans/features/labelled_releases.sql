-- The stored releases that have both a genre and a style.
SELECT id_release FROM releases
INTERSECT SELECT id_release FROM release_genres
INTERSECT SELECT id_release FROM release_styles
