-- Every track that an intact page offers, with its place on that page.
WITH paired AS (
    SELECT
        page_id, id_artist,
        unnest(list_zip(track_hrefs, track_titles, durations, true)) AS track,
        generate_subscripts(track_hrefs, 1) AS position
    FROM ${parsed_pages}
    WHERE intact
),
tracks AS (
    SELECT
        *,
        try_cast(regexp_extract(split_part(track[1], '/', 3), '^[0-9]{1,18}$') AS BIGINT) AS id_composition,
        regexp_extract(trim(track[3]), '^(?:([0-9]{1,4}):)?([0-9]{1,4}):([0-9]{1,4})$', ['h', 'm', 's']) AS clock
    FROM paired
)
SELECT
    id_composition,
    id_artist,
    translate(track[2], '"''', '') AS name,
    coalesce(try_cast(clock.h AS INTEGER), 0) * 3600
        + try_cast(clock.m AS INTEGER) * 60
        + try_cast(clock.s AS INTEGER) AS length,
    page_id,
    position
FROM tracks
WHERE id_composition IS NOT NULL
