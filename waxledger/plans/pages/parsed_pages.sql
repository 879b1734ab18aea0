-- One row per page with its elements. Regular expressions stand in for selectors, so this holds
-- for the site's own templates only. Tag brackets become ⟨ and ⟩ before entities are decoded.
WITH stripped AS (
    SELECT DISTINCT
        page_id, fetched_at, url, action, final_url,
        coalesce(html, '') = '' AS is_empty,
        regexp_replace(coalesce(html, ''), '(?s)<!--.*?-->|<script.*?</script>|</?i>', '', 'g') AS page
    FROM crawl_pages
),
bracketed AS (
    SELECT * REPLACE (translate(regexp_replace(page, '( [a-z]+)=''([^'']*)''', '\1="\2"', 'g'), '<>', '⟨⟩') AS page)
    FROM stripped
),
decoded AS (
    SELECT * REPLACE (
        coalesce(array_to_string([
            CASE
                WHEN piece LIKE '&#x%;' THEN chr(('0' || piece[3:-2])::INTEGER)
                WHEN piece LIKE '&#%;' THEN chr(piece[3:-2]::INTEGER)
                ELSE coalesce(MAP {
                    '&amp;': '&', '&lt;': '<', '&gt;': '>', '&quot;': '"', '&nbsp;': chr(160),
                    '&ndash;': '–', '&copy;': '©', '&eacute;': 'é', '&scaron;': 'š'
                }[piece], piece)
            END
            FOR piece IN regexp_extract_all(page, '&#?\w+;|[^&]+|&')
        ], ''), '') AS page
    )
    FROM bracketed
),
blocks AS (
    SELECT
        *,
        CASE action WHEN 1 THEN 'listing' WHEN 2 THEN 'master' WHEN 3 THEN 'release' ELSE 'unknown' END AS kind,
        CASE WHEN action IN (2, 3) THEN
            try_cast(regexp_extract(final_url, '^(?:[^?#]*/)?([0-9]{1,18})(?:[?#]|$)', 1) AS BIGINT)
        END AS id_record,
        regexp_extract_all(page, '⟨title⟩([^⟨]*)', 1)[1] AS title,
        regexp_extract_all(
            page,
            'id="profile_title"⟩\s*⟨span [^⟩]*⟩\s*⟨' || if(action = 2, 'span', 'spanitemprop') || '⟩\s*(⟨a [^⟨]*)',
            1
        )[1] AS artist_link,
        regexp_extract(page, '(?s)class="[^"]*\bprofile\b[^"]*"⟩(.*?)(?:⟨div id=|⟨footer|$)', 1) AS profile,
        regexp_extract(page, '(?s)⟨div id="credits"⟩.*?⟨ul⟩(.*?)(?:⟨/ul⟩|$)', 1) AS credit_list,
        regexp_extract(page, '(?s)class="cards\b[^⟩]*⟩(.*?)(?:⟨aside|$)', 1) AS card_list
    FROM decoded
)
SELECT
    page_id, fetched_at, url, action, kind, id_record, title,
    CASE
        WHEN kind = 'unknown' THEN 'unknown_kind'
        WHEN is_empty THEN 'empty_page'
        WHEN kind = 'listing' THEN NULL
        WHEN id_record IS NULL THEN 'no_id'
        WHEN NOT contains(coalesce(title, ''), ' - ') THEN 'bad_title'
        WHEN artist_link IS NULL THEN 'no_artist'
    END AS reason,
    action IN (2, 3) AND reason IS NULL AS intact,
    coalesce(try_cast(regexp_extract(artist_link, 'href="/artist/([0-9]{1,18})[-/"]', 1) AS BIGINT), 0) AS id_artist,
    translate(split_part(artist_link, '⟩', 2), '"''', '') AS artist_name,
    regexp_extract_all(if(action = 2, profile, page), 'href="[^"]*year=[^⟩]*⟩([^⟨]*)', 1)[1] AS year_text,
    regexp_extract_all(page, 'class="rating_value"⟩([^⟨]*)', 1)[1] AS rating_text,
    CASE WHEN regexp_full_match(trim(rating_text), '[0-9]+(\.[0-9]+)?') AND try_cast(rating_text AS DOUBLE) <= 5 THEN
        try_cast(rating_text AS DECIMAL(4, 2))
    END AS rating,
    regexp_extract_all(profile, 'href="/genre/[^⟩]*⟩([^⟨]*)', 1) AS genres,
    regexp_extract_all(profile, 'href="/style/[^⟩]*⟩([^⟨]*)', 1) AS styles,
    regexp_extract_all(page, 'class="role"⟩([^⟨]*)', 1) AS roles,
    regexp_extract_all(page, '⟨td [^⟩]*tracklist_track_title"⟩\s*⟨a [^⟩]*href="([^"]*)"', 1) AS track_hrefs,
    regexp_extract_all(page, '⟨span [^⟩]*tracklist_track_title"⟩([^⟨]*)', 1) AS track_titles,
    regexp_extract_all(page, 'tracklist_track_duration"⟩\s*⟨span⟩([^⟨]*)', 1) AS durations,
    regexp_extract_all(page, 'release"⟩\s*⟨td class="title"⟩\s*⟨a [^⟩]*href="([^"]*)"', 1) AS version_hrefs,
    string_split(credit_list, '⟨li⟩')[2:] AS credit_entries,
    regexp_extract_all(regexp_extract(page, '⟨a [^⟩]*\bpagination_next\b[^⟩]*⟩'), 'href="([^"]*)"', 1)[1] AS next_href,
    regexp_extract_all(card_list, '⟨h4⟩\s*⟨a [^⟩]*href="([^"]*)"', 1) AS card_hrefs
FROM blocks
