WITH numbers AS (
    SELECT *, (SELECT count(*) FROM ${label_vocabulary})::INTEGER AS n_words
    FROM ${release_numeric_features} JOIN ${labelled_releases} USING (id_release)
)
SELECT id_release, word_index AS feature_index, 'word:' || word AS feature, 1::DOUBLE AS value
FROM ${release_words} JOIN ${label_vocabulary} USING (word)
UNION ALL
SELECT id_release, n_words, 'year', year_scaled::DOUBLE FROM numbers
UNION ALL
SELECT id_release, n_words + 1, 'rating', rating_scaled::DOUBLE FROM numbers
