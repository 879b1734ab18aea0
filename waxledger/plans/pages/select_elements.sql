-- Regular expressions stand in for the selectors, so this holds only where the four elements hold plain text.
WITH matches AS (
    SELECT page_id, selector, unnest(found) AS element, generate_subscripts(found, 1) - 1 AS position
    FROM pages, LATERAL (VALUES
        ('title', regexp_extract_all(html, '<title>[^<]*')),
        ('div.ad', regexp_extract_all(html, '<div class="ad">[^<]*')),
        ('article > h1', regexp_extract_all(html, '<article>(<h1>[^<]*)', 1)),
        ('nav a[href^="/"]', regexp_extract_all(regexp_extract(html, '(?s)<nav>.*?</nav>'), '<a href="/[^"]*">[^<]*'))
    ) AS selections(selector, found)
),
parts AS (
    SELECT
        page_id, selector, position,
        [
            -- HTML lets these entities go without their semicolon, as they do in a title that was cut short.
            part.regexp_replace('&(lt|gt|quot|#x27|amp);?', '&\1;', 'g')
                .replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"').replace('&#x27;', '''')
                .replace('&amp;', '&')
            FOR part IN [regexp_extract_all(element, '^<a href="([^"]*)"', 1)[1], regexp_extract(element, '[^>]*$')]
        ] AS href_and_text
    FROM matches
)
SELECT page_id, selector, position::INTEGER AS position, href_and_text[1] AS href, href_and_text[2] AS text
FROM parts
