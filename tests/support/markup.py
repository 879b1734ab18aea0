"""Render HTML pages that follow the catalogue site's templates. All content is synthetic test data."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from html import escape

BASE_URL = "https://catalog.example"
START_TIME = datetime(2024, 3, 1, 22, 0, tzinfo=UTC)


def link_html(href: str, text: str = "x") -> str:
    return f'<a href="{escape(href)}">{escape(text)}</a>'


def listing_html(card_hrefs: Iterable[str] = (), next_href: str | None = None) -> str:
    cards_html = "".join(
        f'<div class="card"><h4>{link_html(href)}</h4></div>' for href in card_hrefs
    )
    next_link = (
        f'<a class="pagination_next" href="{escape(next_href)}">Next</a>'
        if next_href
        else ""
    )
    return (
        f'<html><head><title>Search</title></head><body><div class="cards">{cards_html}</div>'
        f'<aside><div class="card"><h4>{link_html("/Advert/release/999")}</h4></div></aside>{next_link}</body></html>'
    )


def _track_row(track_id: int | str | None, title: str, duration: str | None) -> str:
    """Render a track row, or a heading if ``track_id`` is None. Omit the duration cell if ``duration`` is None."""
    title_span = f'<span class="tracklist_track_title">{escape(title)}</span>'
    title_html = (
        title_span
        if track_id is None
        else f'<a href="/track/{track_id}">{title_span}</a>'
    )
    duration_cell = (
        ""
        if duration is None
        else f'<td class="tracklist_track_duration"><span>{duration}</span></td>'
    )
    return f'<tr><td class="track tracklist_track_title">{title_html}</td>{duration_cell}</tr>'


def _credit_entry(role: str | None, artists: Iterable[tuple]) -> str:
    role_html = "" if role is None else f'<span class="role">{escape(role)}</span> '
    return f"<li>{role_html}{', '.join(link_html(f'/artist/{artist_id}-slug', name) for artist_id, name in artists)}</li>"


def record_html(
    kind: str,
    name: str = "Name",
    *,
    artist: tuple | None = (1, "Artist"),
    title: str | None = None,
    year: str | None = None,
    rating: str | None = None,
    genres: Sequence[str] = (),
    styles: Sequence[str] = (),
    tracks: Sequence[tuple] = (),
    versions: Sequence[int | str] = (),
    credits: Sequence[tuple] = (),
) -> str:
    title = f"Artist - {name} at Example Catalog" if title is None else title
    wrapper_tag = "span" if kind == "master" else "spanitemprop"
    artist_html = (
        link_html(f"/artist/{artist[0]}-slug", artist[1]) if artist else "Nobody"
    )
    label_links = [link_html("/genre/g", text) for text in genres] + [
        link_html("/style/s", text) for text in styles
    ]
    version_rows = [
        f'<tr class="row release"><td class="title">{link_html(f"/x/release/{release_id}")}</td></tr>'
        for release_id in versions
    ]
    parts = [
        f"<html><head><title>{escape(title)}</title></head>",
        f"<body><nav>{link_html('/genre/advert', 'Advert')}</nav>",
        f'<div class="profile"><h1 id="profile_title"><span itemprop="by"><{wrapper_tag}>{artist_html}</{wrapper_tag}></span></h1>',
        f"<div>{', '.join(label_links)}</div><div>{'' if year is None else link_html('/search/?a=1&year=1', year)}</div></div>",
        f'<div id="tracklist"><table>{"".join(_track_row(*track) for track in tracks)}</table></div>',
        f'<div id="versions"><table>{"".join(version_rows)}</table></div>',
        '<div id="credits"><div class="section_content open"><ul>',
        f"{''.join(_credit_entry(*entry) for entry in credits)}</ul></div></div>",
        (
            ""
            if rating is None
            else f'<div id="statistics"><span class="rating_value">{rating}</span></div>'
        ),
        "</body></html>",
    ]
    return "\n".join(parts)


def raw_page_row(
    page_id: int,
    path: str,
    action: int,
    html: str | None,
    *,
    final: str | None = None,
    hours: float = 0,
) -> tuple:
    """Build a row for the raw pages table."""
    return (
        page_id,
        START_TIME + timedelta(hours=hours),
        BASE_URL + path,
        action,
        BASE_URL + (final or path),
        html,
    )


def listing_path(query: str, page_number: int) -> str:
    return f"/search/?q={query}&page={page_number}"


def listing_page(
    page_id: int,
    query: str,
    page_number: int,
    card_hrefs: Iterable[str] = (),
    to: int | None = None,
) -> tuple:
    return raw_page_row(
        page_id,
        listing_path(query, page_number),
        1,
        listing_html(card_hrefs, to and listing_path(query, to)),
    )


def master_page(
    page_id: int, master_id: int, name: str = "Name", hours: float = 0, **content
) -> tuple:
    return raw_page_row(
        page_id,
        f"/x/master/{master_id}",
        2,
        record_html("master", name, **content),
        hours=hours,
    )


def release_page(
    page_id: int, release_id: int, name: str = "Name", hours: float = 0, **content
) -> tuple:
    return raw_page_row(
        page_id,
        f"/x/release/{release_id}",
        3,
        record_html("release", name, **content),
        hours=hours,
    )


def fetch_log_row(
    fetch_id: int,
    path: str,
    status: int | None,
    error: str | None = None,
    hours: float = 0,
    **overrides,
) -> tuple:
    """Build a row for the fetch log table."""
    fetched_at = START_TIME + timedelta(hours=hours)
    return (
        fetch_id,
        fetched_at,
        overrides.get("worker", 1),
        BASE_URL + path,
        overrides.get("action", 3),
        status,
        error,
    )
