SELECT word, (row_number() OVER (ORDER BY word) - 1)::INTEGER AS word_index, count(*) AS n_releases
FROM ${release_words}
GROUP BY word
