SELECT kind, n_masters, pct FROM ${master_genre_count_classes} JOIN ${master_genre_count_share} USING (kind)
