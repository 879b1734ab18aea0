"""Check queries against hand-calculated results for a small catalogue. All test data is synthetic."""

from datetime import datetime
from decimal import Decimal

import pytest

from tests.support.compare import sort_rows, collect_sorted_rows
from tests.support.datasets import write_tables
from tests.support.markup import (
    BASE_URL,
    listing_page,
    master_page,
    raw_page_row,
    record_html,
    release_page,
    fetch_log_row,
)
from waxledger.plans.exports.consistent import run_publication
from waxledger.plans.exports.release_documents import run_export
from waxledger.queries import QUERIES
from waxledger.sources import versions

TABLES = {
    "artists": [(0, "Various"), (1, "A"), (2, None), (9, "Idle")],
    "masters": [
        (1, 1, "M1", 1987, None),
        (2, 1, "M2", 1980, None),
        (3, 0, "M3", None, None),
        (4, 7, "M4", 87, None),
        (5, 2, "M5", 1989, None),
    ],
    "releases": [
        (10, 1, "Ten", 1990, Decimal(4)),
        (11, 1, None, None, None),
        (12, 0, "Twelve", 1975, Decimal(3)),
        (13, 7, "Bare", 2001, None),
    ],
    "compositions": [
        (100, 1, "Жук", 90),
        (101, 1, "Ωx", 91),
        (102, 0, "Ђ", 360),
        (103, 7, None, 361),
        (104, 2, "", None),
        (105, 2, "Abc", -5),
    ],
    "master_genres": [
        (master, genre)
        for master, genres in {
            1: "abcdefg",
            2: "gg",
            3: "gB",
            4: "abc",
            404: "z",
        }.items()
        for genre in genres
    ],
    "release_genres": [
        *[(release, "Pop Rock") for release in (10, 10, 11, 12)],
        *[(11, "Q & Z"), (13, "Folk"), (404, "Lost")],
    ],
    "release_styles": [
        (10, "rock"),
        (10, "rock"),
        (12, "rock"),
        (11, "Soft"),
        (12, "Art"),
        (404, "rock"),
    ],
    "master_releases": [
        (1, 10),
        (1, 10),
        (1, 11),
        (1, 12),
        (1, 60),
        (2, 11),
        (404, 60),
        (2, 61),
    ],
    "release_compositions": [
        *[(10, 100), (10, 100), (10, 101), (11, 103), (11, 404)],
        *[(12, 100), (12, 102), (12, 104), (404, 105)],
    ],
    "credits": [
        *[(artist, 10, "Voice") for artist in (0, 1, 1, 2)],
        *[(1, 12, "Voice"), (1, 404, ""), (7, 11, "Voice")],
        *[(artist, 13, "Kit") for artist in range(20, 31)],
    ],
    "crawl_pages": [
        listing_page(
            1,
            "a",
            1,
            ["/x/release/10", "/x/release/10", "/x/master/1", "/label/5"],
            to=2,
        ),
        *[listing_page(2, "a", 2, ["/x/release/60", "/x/release/99"], to=1)] * 2,
        listing_page(3, "b", 1, ["/x/release/10"], to=2),
        raw_page_row(4, "/search/?q=c", 1, None),
        master_page(5, 1, versions=[62, "x", 60]),
        release_page(
            6,
            10,
            "Old",
            hours=9,
            year="1990",
            rating="4",
            genres=["Pop Rock"],
            styles=["rock"],
        ),
        release_page(7, 10, "New", hours=9, rating="4.0", genres=["Pop Rock"]),
        release_page(8, 60, artist=None),
        *[
            raw_page_row(
                9, "/x/release/70", 3, record_html("release"), final="/x/release/61?ref"
            )
        ]
        * 2,
    ],
    "fetch_log": [
        *[fetch_log_row(1, "/a", 429)] * 2,
        *[
            fetch_log_row(2, "/a", 429, hours=1),
            fetch_log_row(3, "/a", 200, hours=2),
            fetch_log_row(4, "/a", 200, hours=3),
        ],
        *[
            fetch_log_row(5, "/b", 200, hours=-1),
            fetch_log_row(6, "/b", 503),
            fetch_log_row(7, "/b", 200, ""),
        ],
        *[fetch_log_row(8, "/c", 404), fetch_log_row(9, "/d", 429)],
    ],
}

START = datetime(2024, 3, 1, 22)
SEARCH = f"{BASE_URL}/search/?q="
GENRE_COUNT_BUCKETS = (
    "one_genre",
    "two_genres",
    "three_genres",
    "four_and_more_genres",
)
LABEL_COVERAGE = [
    ([], 4, 0),
    (["genre"], 4, 3),
    (["style"], 3, 3),
    (["genre", "style"], 3, 4),
]

EXPECTED = {
    "masters_per_decade": [(None, 1), ("80s", 1), ("1980s", 3)],
    "top_master_genres": [("g", 3), ("a", 2), ("b", 2), ("c", 2), ("B", 1), ("d", 1)],
    "composition_length_classes": [
        ("below90", 2),
        ("below180", 1),
        ("below360", 1),
        ("over360", 1),
    ],
    "composition_script_counts": [(None, 1), ("cyrilic", 2), ("latin", 3)],
    "composition_script_share": [
        (None, Decimal("16.67")),
        ("cyrilic", Decimal("33.33")),
        ("latin", 50),
    ],
    "master_genre_count_classes": [(bucket, 1) for bucket in GENRE_COUNT_BUCKETS],
    "master_genre_count_share": [(bucket, 20) for bucket in GENRE_COUNT_BUCKETS],
    "artist_summary": [
        (0, "Various", 1, 1, 1, 1, 1, 1975, 1990),
        (1, "A", 2, 2, 2, 3, 2, 1975, 1990),
        (2, None, 1, 0, 2, 1, 1, 1990, 1990),
        (9, "Idle", 0, 0, 0, 0, 0, None, None),
    ],
    "top_artists_per_role": [
        *[
            ("", 1, 1, "A", 1),
            ("Voice", 1, 1, "A", 2),
            ("Voice", 2, 2, None, 1),
            ("Voice", 3, 7, None, 1),
        ],
        *[("Kit", rank, 19 + rank, None, 1) for rank in range(1, 11)],
    ],
    "top_genres_per_decade": [
        ("1980s", 1, "g", 2, 100),
        *[("1980s", rank, genre, 1, 50) for rank, genre in enumerate("abcde", 2)],
        *[("80s", rank, genre, 1, 100) for rank, genre in enumerate("abc", 1)],
    ],
    "top_styles_per_genre": [
        ("Pop Rock", 1, "rock", 2, 3.5),
        ("Pop Rock", 2, "Art", 1, 3.0),
        ("Pop Rock", 3, "Soft", 1, None),
        ("Q & Z", 1, "Soft", 1, None),
    ],
    "release_running_times": [
        (10, 2, 2, 181, True),
        (11, 2, 1, 361, False),
        (12, 3, 2, 450, False),
        (13, 0, 0, None, False),
    ],
    "script_share_by_decade": [
        (None, None, 1, 50),
        (None, "latin", 1, 50),
        ("1970s", "cyrilic", 1, Decimal("33.33")),
        ("1970s", "latin", 2, Decimal("66.67")),
        ("1990s", "cyrilic", 1, 100),
    ],
    "master_version_summary": [
        (1, 4, 3, 1975, 1990, 3.5),
        (2, 2, 1, None, None, None),
        *[(master, 0, 0, None, None, None) for master in (3, 4, 5)],
    ],
    "search_coverage": [
        (f"{SEARCH}a", 2, 4, 3, 2),
        (f"{SEARCH}b", 1, 1, 1, 1),
        (f"{SEARCH}c", 1, 0, 0, 0),
    ],
    "fetch_url_outcomes": [
        (f"{BASE_URL}/a", 4, 2, 1, 16, "parse", datetime(2024, 3, 2, 1)),
        (f"{BASE_URL}/b", 3, 0, 0, 7, "failed", START),
        (f"{BASE_URL}/c", 1, 0, 0, 0, "not_found", START),
        (f"{BASE_URL}/d", 1, 1, 0, 8, "throttled", START),
    ],
    "retry_recovery": [(429, 3, 2, 1, 2), (503, 1, 1, 0, 1)],
    "missing_releases": [(60, 2, 1), (62, 1, 1)],
    "catalog_orphan_audit": [
        ("masters", "id_artist", 5, 1, 1),
        ("releases", "id_artist", 4, 1, 1),
        ("compositions", "id_artist", 6, 1, 1),
        ("master_genres", "id_master", 15, 1, 1),
        ("release_genres", "id_release", 7, 1, 1),
        ("release_styles", "id_release", 6, 1, 1),
        ("master_releases", "id_master", 8, 1, 1),
        ("master_releases", "id_release", 8, 3, 2),
        ("release_compositions", "id_release", 9, 1, 1),
        ("release_compositions", "id_composition", 9, 1, 1),
        ("credits", "id_artist", 18, 12, 12),
        ("credits", "id_release", 18, 1, 1),
    ],
    "feature_choice_coverage": [
        (
            ",".join(numeric_features + label_features),
            n_releases,
            len(numeric_features) + vocab_size,
        )
        for label_features, n_releases, vocab_size in LABEL_COVERAGE
        for numeric_features in ([], ["year"], ["rating"], ["year", "rating"])
        if numeric_features + label_features
    ],
    "stale_release_values": [
        (10, "name", "Ten", "New", 7),
        (10, "year", "1990", None, 7),
    ],
    "stale_release_labels": [(10, "style", "rock", 7)],
    "harvest_conflicts": [
        ("artists", "name", 1, 0),
        *[
            ("masters", column, 1, 0)
            for column in ("id_artist", "name", "year", "rating")
        ],
        *[
            ("releases", column, 2, n)
            for column, n in {"id_artist": 0, "name": 1, "year": 1, "rating": 0}.items()
        ],
        *[("compositions", column, 0, 0) for column in ("id_artist", "name", "length")],
    ],
    "record_redirects": [("release", 70, 61, 1, START)],
    "listing_chain_breaks": [
        (f"{SEARCH}a&page=2", f"{SEARCH}a&page=1", "loop"),
        (f"{SEARCH}b&page=1", f"{SEARCH}b&page=2", "gap"),
    ],
    "publish_consistent_catalog": [
        ("artists", 4, 0, 0, 0, 4),
        ("masters", 5, 0, 1, 0, 4),
        ("releases", 4, 0, 1, 0, 3),
        ("compositions", 6, 0, 1, 0, 5),
        ("master_genres", 15, 1, 1, 3, 10),
        ("release_genres", 7, 1, 1, 1, 4),
        ("release_styles", 6, 1, 1, 0, 4),
        ("master_releases", 8, 1, 3, 0, 4),
        ("release_compositions", 9, 1, 2, 1, 5),
        ("credits", 18, 1, 13, 0, 4),
    ],
}


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("example"), **TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, example_dir, name):
    assert collect_sorted_rows(QUERIES[name](spark, example_dir)) == sort_rows(
        EXPECTED[name]
    )


def test_publication_reports_invalid_foreign_keys_and_is_idempotent(
    spark, example_dir, tmp_path, as_if_large
):
    first_summary = collect_sorted_rows(
        run_publication(spark, example_dir, str(tmp_path))
    )
    published_dir = versions.latest_version(spark, str(tmp_path))
    assert collect_sorted_rows(
        spark.read.parquet(f"{published_dir}/rejected/release_compositions.parquet")
    ) == [
        (11, 103, [], ["id_composition"]),
        (11, 404, ["id_composition"], []),
        (404, 105, ["id_release"], []),
    ]
    second_summary = collect_sorted_rows(
        run_publication(spark, published_dir, str(tmp_path))
    )
    assert second_summary == [
        (name, n_published, 0, 0, 0, n_published)
        for name, *_, n_published in first_summary
    ]


def test_export_publishes_nested_release_documents(
    spark, example_dir, empty_dir, tmp_path, as_if_large
):
    assert run_export(spark, empty_dir, str(tmp_path)).collect() == []
    doc_10, doc_11, doc_12, doc_13 = sorted(
        run_export(spark, example_dir, str(tmp_path)).collect()
    )
    assert doc_10[:9] == (
        10,
        "Ten",
        1990,
        4,
        1,
        "A",
        [(1, "M1")],
        ["Pop Rock"],
        ["rock"],
    )
    assert doc_10.tracks == [(100, "Жук", 90), (101, "Ωx", 91)]
    assert doc_10.credits == [
        ("Voice", 0, "Various"),
        ("Voice", 1, "A"),
        ("Voice", 2, None),
    ]
    assert (doc_11.masters, doc_11.tracks) == (
        [(1, "M1"), (2, "M2")],
        [(103, None, 361), (404, None, None)],
    )
    assert doc_12.styles == ["Art", "rock"]
    assert doc_13[5:] == (
        None,
        [],
        ["Folk"],
        [],
        [],
        [("Kit", artist, None) for artist in range(20, 31)],
    )
    assert versions.read_published(spark, str(tmp_path)).count() == 4
