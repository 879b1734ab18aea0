SELECT
    id_release,
    (SELECT count(*) FROM ${label_vocabulary})::INTEGER AS size,
    coalesce(list(word_index ORDER BY word_index) FILTER (word_index IS NOT NULL), []) AS word_indices
FROM ${labelled_releases}
LEFT JOIN ${release_words} USING (id_release)
LEFT JOIN ${label_vocabulary} USING (word)
GROUP BY id_release
