"""URL patterns and CSS selectors for the catalogue site. Update this file when its markup changes."""

from __future__ import annotations

from waxledger.functions.picks import HREF, LINK, select_all, first

# Base URLs for relative links on the site and its mirror. Jobs accept other hosts through ``base_url``.
BASE_URL = "https://catalog.example"
MIRROR_URL = "https://mirror.example"

# The crawler's action code for each page kind.
LISTING, MASTER, RELEASE = 1, 2, 3
KIND_BY_ACTION = {LISTING: "listing", MASTER: "master", RELEASE: "release"}
UNKNOWN_KIND = "unknown"

# Path segments that identify record URLs. The first match takes precedence.
RECORD_URL_SEGMENTS = {MASTER: "/master/", RELEASE: "/release/"}

# The listing URLs of a search differ only in this pagination suffix.
FIRST_PAGE_SUFFIX = "&page=1"
PAGE_SUFFIX_PATTERN = r"&page=([0-9]+)\z"

# CSS selectors for each element. "spanitemprop" is not a typo: the site uses that tag on release pages.
LISTING_ELEMENTS = {
    "next_href": first(".pagination_next[href]", HREF),
    "card_hrefs": select_all(".cards > .card > h4 > a[href]", HREF),
}
IDENTITY_ELEMENTS = {
    "title": first("title"),
    "master_artist": first("#profile_title > span > span > a[href]", LINK),
    "release_artist": first("#profile_title > span > spanitemprop > a[href]", LINK),
}
RECORD_ELEMENTS = {
    "master_year": first('.profile a[href*="year"]'),
    "release_year": first('a[href*="year="]'),
    "rating_text": first(".rating_value"),
    "genres": select_all('.profile a[href^="/genre/"]'),
    "styles": select_all('.profile a[href^="/style/"]'),
    "track_hrefs": select_all('td[class*="tracklist_track_title"] > a[href]', HREF),
    "track_titles": select_all('span[class*="tracklist_track_title"]'),
    "track_durations": select_all('td[class*="tracklist_track_duration"] > span'),
    "version_hrefs": select_all(
        'table > tr[class*="release"] > td[class="title"] > a[href]', HREF
    ),
    "roles": select_all(".role"),
    "credit_entries": select_all(
        '#credits > div[class^="section_content"] > ul > li',
        {"role": first("span"), "artists": select_all("a[href]", LINK)},
    ),
}
