SELECT kind, ((20000 * n_masters + total) // (2 * total) * 0.01)::DECIMAL(5, 2) AS pct
FROM (SELECT *, (SELECT count(DISTINCT id_master) FROM master_genres) AS total FROM ${master_genre_count_classes})
