SELECT id_release, year_scaled, rating_scaled, label_text
FROM ${release_numeric_features} JOIN ${release_label_texts} USING (id_release)
WHERE choice = 'genre_style'
