WITH cards AS (
    SELECT
        page_id,
        (generate_subscripts(card_hrefs, 1) - 1)::INTEGER AS position,
        'https://catalog.example' || unnest(card_hrefs) AS link_url
    FROM ${parsed_pages}
    WHERE action = 1
)
SELECT *, if(contains(link_url, '/master/'), 'master', 'release') AS kind
FROM cards
WHERE contains(link_url, '/master/') OR contains(link_url, '/release/')
