"""Build small Parquet datasets. All rows are synthetic test data."""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tests.support.markup import (
    listing_html,
    listing_page,
    master_page,
    raw_page_row,
    record_html,
    release_page,
    fetch_log_row,
)
from waxledger.sources.schemas import (
    CORE_TABLES,
    CRAWL_PAGES,
    FETCH_LOG,
    WEB_PAGES,
    Table,
)

INPUT_TABLES = {
    table.name: table for table in (*CORE_TABLES, CRAWL_PAGES, FETCH_LOG, WEB_PAGES)
}
MAX_ID = 10**18 - 1


def write_rows(path: Path, table: Table, rows: Iterable[tuple]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(table.columns, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(table.schema)), path)
    return str(path)


def write_tables(data_dir: Path, **rows_by_table: Iterable[tuple]) -> str:
    """Write every input table as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name in INPUT_TABLES.keys() | rows_by_table.keys():
        write_rows(
            data_dir / f"{name}.parquet",
            INPUT_TABLES[name],
            rows_by_table.get(name, []),
        )
    return str(data_dir)


def edge_case_pages() -> list[tuple]:
    full_release = release_page(
        21,
        30,
        'It\'s "Here" - Part 2',
        artist=(7, "O'Neil"),
        year="1984, again 1987",
        rating="4.995",
        genres=["Pulse", "pulse", "Q & Z", "Toddler's", ""],
        styles=["Deep Šum", "Never Seen"],
        tracks=[
            (None, "Side A", None),
            (500, "One", "1:02:03"),
            ("x", "Two", "3:07"),
            (501, "Three", "?"),
        ],
        credits=[
            ("Voice [Side A]", [(8, "D'Arcy"), ("various", "Various")]),
            (None, [(9, "No Role")]),
            ("", [(1, "A")]),
        ],
        versions=[77],
    )
    return [
        listing_page(
            1,
            "a",
            1,
            ["/x/master/1", "/label/5", "/x/release/30", "/x/release/30"],
            to=2,
        ),
        listing_page(2, "a", 2, ["/x/release/10", "/x/release/404"], to=3),
        listing_page(3, "a", 2, ["/x/release/11", "/x/release/41"], to=5),
        listing_page(4, "a", 3, ["/release/x/master/2"], to=1),
        listing_page(5, "a", 5, ["/x/release/10", "/moved/release/1"], to=6),
        listing_page(6, "a", 7, ["/x/release/31"], to=7),
        listing_page(7, "b", 1, ["/x/release/11", "/x/RELEASE/12"]),
        raw_page_row(8, "/search/?q=c&page=1", 1, None),
        raw_page_row(9, "/search/?q=d", 1, listing_html(["/x/release/31"])),
        master_page(
            10,
            1,
            ' "Quoted" at Night',
            year=" 1971 ",
            rating="--",
            genres=["Pulse"],
            versions=[10, 60, "x", 41],
        ),
        master_page(
            11,
            1,
            "Renamed",
            hours=3,
            year="Unknown",
            styles=["Late"],
            versions=[61],
            credits=[("No", [(6, "F")])],
        ),
        master_page(
            12,
            MAX_ID,
            "Ђак",
            artist=("various", "Various"),
            tracks=[(500, "First 'Offer'", "")],
        ),
        full_release,
        full_release,
        release_page(
            22,
            30,
            "Later",
            hours=-30,
            genres=["Glitter"],
            tracks=[(502, "Untimed", None)],
        ),
        release_page(23, 10, "Ten", hours=5, year="1990", rating="3.5"),
        release_page(
            24, 10, "Ten again", hours=5, artist=(2, "B"), year="19??", rating="5.01"
        ),
        release_page(25, 11, "Eleven", hours=2, year="03 Mar 2045", rating="n/a"),
        release_page(
            26, 31, "Beyond a gap", year="3999", genres=["Pulse"], styles=["Deep"]
        ),
        raw_page_row(
            27,
            "/moved/release/1",
            3,
            record_html("release", "Moved"),
            final="/x/release/32?from=/1#top",
        ),
        raw_page_row(40, "/x/release/40", 3, ""),
        raw_page_row(
            41,
            "/x/release/41",
            3,
            "<html><title>Come back later</title></html>",
            final="/busy",
        ),
        raw_page_row(42, "/x/release/42/", 3, record_html("release")),
        raw_page_row(43, f"/x/release/{MAX_ID + 1}", 3, record_html("release")),
        release_page(44, 44, title="No dash-here"),
        release_page(45, 45, artist=None),
        raw_page_row(46, "/x/release/46", 2, record_html("release")),
        raw_page_row(47, "/x/release/47", 4, record_html("release")),
        raw_page_row(48, "/x/release/48", 0, None),
    ]


def edge_case_tables() -> dict[str, list[tuple]]:
    """Return tables with nulls, duplicates, orphans, ties, extremes and names that sort differently by byte, UTF-16 unit or locale."""
    genres = [
        "Pulse",
        "pulse",
        "Pulse ",
        "Q & Z",
        "Hill, Reel",
        "Šumbra",
        "ﬁne",
        "🎵 note",
        "",
    ]
    names = ["Жук", "Ђ", "Ωμέγα", "Abc Жук", "123", "", None, "×", "Émile", "ё", "ά"]
    durations = [-5, 0, 90, 91, 180, 181, 240, 300, 360, 361, None]
    return {
        "artists": [(0, "Various"), (1, "A"), (2, None), (3, ""), (99, "Idle")],
        "masters": [
            (1, 1, "One", 1987, Decimal("4.50")),
            (2, 0, None, None, None),
            (3, 55, "Three", 87, Decimal("0.00")),
            (4, 1, "", 0, None),
            (5, 2, "Five", -3, None),
            (6, 2, "No genre", 1980, None),
        ],
        "releases": [
            (10, 1, "Ten", 1990, Decimal("3.50")),
            (11, 1, None, None, None),
            (12, 0, "Twelve", 1900, Decimal("5.00")),
            (13, 55, "Wordless", 1901, Decimal("0.00")),
            (14, 2, "Genre only", 1990, Decimal("3.33")),
            (15, 2, "Style only", 1990, None),
            (16, 3, "No labels", 2028, Decimal("1.01")),
            (17, 1, "Twin of ten", 1990, Decimal("3.50")),
        ],
        "compositions": [
            (100 + index, index % 5, *values)
            for index, values in enumerate(zip(names, durations))
        ],
        "master_genres": [
            *[(1, genre) for genre in genres],
            *[(2, "Pulse")] * 3,
            *[(3, genre) for genre in genres[:2]],
            *[(master_id, genre) for master_id in (4, 5) for genre in genres[5:8]],
            (404, "Orphan"),
        ],
        "release_genres": [
            *[(release_id, "Pulse") for release_id in (10, 10, 11, 14, 17, 404)],
            *[(12, genre) for genre in genres],
            (13, "Q & Z"),
        ],
        "release_styles": [
            *[(release_id, "Deep PULSE") for release_id in (10, 15, 17, 17)],
            *[(12, f"lo_Style {number}") for number in range(7, 15)],
            (11, "Брескунё/K-77"),
            (13, "x"),
            (404, "Orphan"),
        ],
        "master_releases": [
            (1, 10),
            (1, 10),
            (1, 11),
            (2, 11),
            (2, 404),
            (9, 404),
            (9, 12),
            (3, 1),
            (4, 60),
            (10, 13),
        ],
        "release_compositions": [
            *[(12, 100 + index) for index in range(11)],
            *[(10, 100), (10, 100), (10, 103), (11, 110), (13, 404), (404, 105)],
        ],
        "credits": [
            *[
                (artist_id, release_id, "Voice")
                for artist_id in (0, 1, 2, 55)
                for release_id in (10, 12)
            ],
            *[
                (1, 10, "Voice"),
                (1, 10, ""),
                (2, 11, "Keys, Kit"),
                (3, 11, "voice"),
                (3, 404, "Voice"),
                (4, 404, ""),
            ],
            *[(artist_id, 16, "Voice") for artist_id in range(60, 72)],
        ],
        "crawl_pages": edge_case_pages(),
        "fetch_log": [
            *[fetch_log_row(1, "/x/release/10", 200)] * 2,
            fetch_log_row(2, "/x/release/10", 200, hours=1.99),
            fetch_log_row(3, "/x/release/10", 429, hours=1.99),
            fetch_log_row(4, "/x/release/404", 429, hours=2, worker=2),
            fetch_log_row(5, "/x/release/404", 503, hours=-50, action=2),
            fetch_log_row(6, "/gone", 404),
            fetch_log_row(7, "/broken", 200, ""),
            fetch_log_row(8, "/silent", None),
            fetch_log_row(9, "/refused", 403, hours=26, action=7),
            fetch_log_row(10, "/x/release/10", 200, hours=26),
            fetch_log_row(11, "/x/release/11", 500, hours=26),
            fetch_log_row(12, "/x/release/11", 429, hours=26),
        ],
        "pages": [
            (
                1,
                None,
                '<title>A &amp;amp; B</title><nav><a href="/a?x&amp;y">a</a><a href="b">b</a></nav><a href="/c">c</a>',
            ),
            (
                2,
                "u",
                '<div class="ad"></div><div class="ad"></div><article><h1> Head </h1></article><h1>Other</h1>',
            ),
            (3, "u", None),
            (4, "u", "<title>Cut &amp</title>"),
        ],
    }
