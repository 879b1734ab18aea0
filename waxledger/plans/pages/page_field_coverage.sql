SELECT
    make_timestamp(epoch_us(fetched_at))::DATE AS day,
    kind,
    count(*) AS n_pages,
    count(*) FILTER (intact) AS n_intact,
    count(year_text) FILTER (intact) AS n_year,
    count(rating_text) FILTER (intact) AS n_rating,
    count(*) FILTER (intact AND len(genres) > 0) AS n_genre,
    count(*) FILTER (intact AND len(styles) > 0) AS n_style,
    count(*) FILTER (intact AND len(track_hrefs) > 0) AS n_tracks,
    count(*) FILTER (intact AND list_unique([len(track_hrefs), len(track_titles), len(durations)]) > 1) AS n_uneven
FROM ${parsed_pages}
WHERE action IN (2, 3)
GROUP BY ALL
