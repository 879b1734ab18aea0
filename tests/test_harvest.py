"""Tests for the harvest jobs. All pages are synthetic, and some are intentionally malformed."""

import json
import re
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support.compare import (
    assert_tables_equal,
    sort_rows,
    collect_sorted_rows,
    run_reference_sql,
)
from tests.support.datasets import write_rows, write_tables
from tests.support.markup import (
    BASE_URL,
    listing_page,
    listing_path,
    master_page,
    raw_page_row,
    release_page,
)
from waxledger.plans.crawl.frontier import run_crawl_harvest
from waxledger.plans.harvest.extraction import (
    extract_from_broken_markup,
    extract_track_links,
)
from waxledger.plans.harvest.jobs import (
    HARVESTED_TABLES,
    harvest_to_charts,
    run_compaction,
    run_harvest,
    run_merge,
)
from waxledger.plans.pages.routing import ROUTED_PAGES, write_partitioned_by_kind
from waxledger.plans.reports.charts import chart_reports
from waxledger.sources.schemas import CRAWL_PAGES, CREDITS
from waxledger.sources.store import Store, TableWriteError
from waxledger.sources.tables import read_table

RECORD_PAGES = [
    master_page(
        5,
        1,
        "A 'Work'",
        artist=(3, "A-ha"),
        year="1985",
        rating="4.5",
        genres=["Pop & Rock"],
        styles=["Synth"],
        tracks=[(100, "It's On", "3:07")],
        versions=[10, 11],
    ),
    release_page(
        6,
        10,
        "An 'Edition'",
        artist=("various", "Various"),
        year="03 Mar 1986",
        rating="--",
        genres=["Pop & Rock", "Šlager"],
        styles=["Live"],
        tracks=[(100, "Renamed", "9:99"), (101, "Long", "1:02:03")],
        credits=[
            ("Voice [Lead]", [(3, "Renamed"), (4, "O'Day")]),
            ("Keys", [(4, "Renamed")]),
        ],
    ),
]
PAGES = [
    *RECORD_PAGES,
    RECORD_PAGES[0],
    listing_page(1, "a", 1, ["/x/master/1"]),
    raw_page_row(9, "/x/release/12", 3, None),
]
EXPECTED_CATALOG = {
    "artist": [(0, "Various"), (3, "A-ha"), (4, "O'Day")],
    "master": [(1, 3, "A 'Work'", 1985, Decimal("4.50"))],
    "release": [(10, 0, "An Edition", 1986, None)],
    "composition": [(100, 3, "Its On", 187), (101, 0, "Long", 3723)],
    "genre": [("Pop & Rock",), ("Šlager",)],
    "style": [("Live",), ("Synth",)],
    "role": [("Keys",), ("Voice",)],
    "master_release": [(1, 10), (1, 11)],
    "master_genre": [(1, "Pop & Rock")],
    "master_style": [(1, "Synth")],
    "master_composition": [(1, 100)],
    "release_genre": [(10, "Pop & Rock"), (10, "Šlager")],
    "release_style": [(10, "Live")],
    "release_composition": [(10, 100), (10, 101)],
    "credit": [(3, 10, "Voice"), (4, 10, "Keys"), (4, 10, "Voice")],
}
EXPECTED_HARVEST = EXPECTED_CATALOG | {
    "quarantine": [(9, f"{BASE_URL}/x/release/12", "empty_page")]
}

HTML_CORRUPTIONS = {
    "unclosed": lambda html: re.sub("</(td|tr|li|head|body|html)>", "", html),
    "links left open": lambda html: html.replace("</a></td>", "</td>").replace(
        "</a></li>", "</li>"
    ),
    "misnested": lambda html: html.replace("</span></a>", "</a></span>").replace(
        "</table>", "</b></table>"
    ),
    "half-written": lambda html: html.replace('_title"><a', '_title" <a').replace(
        "</td><", "</td<"
    ),
}


def read_harvested_tables(spark, store_dir):
    return {
        table.entity: collect_sorted_rows(Store(spark, str(store_dir)).read(table))
        for table in HARVESTED_TABLES
    }


@pytest.fixture
def pages_path(tmp_path):
    return write_rows(tmp_path / "pages.parquet", CRAWL_PAGES, PAGES)


def test_harvest_extracts_expected_catalog_and_is_idempotent(
    spark, tmp_path, pages_path
):
    for _ in range(2):
        counts_df = run_harvest(spark, pages_path, str(tmp_path / "store"))
        assert dict(counts_df.collect()) == {
            name: len(rows) for name, rows in EXPECTED_HARVEST.items()
        }
    assert read_harvested_tables(spark, tmp_path / "store") == EXPECTED_HARVEST


def test_write_failure_is_raised_after_other_tables_are_written(
    spark, tmp_path, pages_path, caplog
):
    blocking_file = Path(CREDITS.path(tmp_path / "store"))
    blocking_file.parent.mkdir()
    blocking_file.write_text("not a table")
    with pytest.raises(TableWriteError) as exc_info:
        run_harvest(spark, pages_path, str(blocking_file.parent))
    assert list(exc_info.value.failures) == ["credits"]
    assert "could not write table credits" in caplog.text
    blocking_file.unlink()
    assert read_harvested_tables(spark, blocking_file.parent) == EXPECTED_HARVEST | {
        "credit": []
    }

    run_harvest(spark, pages_path, str(blocking_file.parent))
    assert read_harvested_tables(spark, blocking_file.parent) == EXPECTED_HARVEST


def test_merge_preserves_existing_rows_and_inserts_missing_rows_in_all_tables(
    spark, tmp_path, pages_path
):
    existing_release = (10, 77, None, None, None)
    existing_credit = (9, 10, "")
    credits = [existing_credit, existing_credit, (4, 10, "Keys")]
    data_dir = write_tables(
        tmp_path / "data", releases=[existing_release], credits=credits
    )
    first_run, second_run = (
        collect_sorted_rows(
            run_merge(spark, pages_path, data_dir, str(tmp_path / "store"))
        )
        for _ in range(2)
    )
    assert {("releases", 1, 1, 0, 1), ("credits", 2, 3, 2, 4)} <= set(first_run)
    assert {n_inserted for _, _, _, n_inserted, _ in second_run} == {0}
    expected = EXPECTED_HARVEST | {
        "release": [existing_release],
        "credit": [*EXPECTED_CATALOG["credit"], existing_credit],
    }
    assert read_harvested_tables(spark, tmp_path / "store") == expected


def test_compaction_writes_all_rows_to_one_sorted_file_and_preserves_source(
    spark, tmp_path
):
    source_dir = str(tmp_path / "old")
    target_dir = str(tmp_path / "new")
    with pytest.raises(FileNotFoundError):
        run_compaction(spark, source_dir, target_dir)
    credits = [
        (artist_id, release_id, "Voice")
        for release_id in (3, 1, 2)
        for artist_id in (9, 4)
    ]
    for i, credit in enumerate(credits):
        write_rows(Path(CREDITS.path(source_dir), f"{i}.parquet"), CREDITS, [credit])

    assert collect_sorted_rows(run_compaction(spark, source_dir, target_dir)) == [
        ("credit", 6)
    ]
    (compacted_file,) = Path(CREDITS.path(target_dir)).glob("*.parquet")
    assert [
        tuple(row.values()) for row in pq.read_table(compacted_file).to_pylist()
    ] == sorted(credits)
    assert collect_sorted_rows(run_compaction(spark, source_dir, target_dir)) == [
        ("credit", 6)
    ]
    assert collect_sorted_rows(read_table(spark, source_dir, CREDITS)) == sorted(
        credits
    )


@pytest.mark.parametrize("damage", HTML_CORRUPTIONS)
def test_recovers_full_catalog_from_malformed_markup(spark, tmp_path, damage):
    malformed_pages = [
        (*row[:-1], HTML_CORRUPTIONS[damage](row[-1])) for row in RECORD_PAGES
    ]
    data_dir = write_tables(
        tmp_path, crawl_pages=[*malformed_pages, release_page(1, 99, "Sound markup")]
    )
    recovered = collect_sorted_rows(extract_from_broken_markup(spark, data_dir))
    actual = [
        (name, *json.loads(row, parse_float=Decimal).values())
        for name, row in recovered
    ]
    assert sort_rows(actual) == sort_rows(
        (name, *row) for name, rows in EXPECTED_CATALOG.items() for row in rows
    )


def test_truncated_page_never_yields_incorrect_id(spark, tmp_path):
    html = RECORD_PAGES[1][-1]
    truncated_pages = [
        raw_page_row(length, f"/x/release/{length}", 3, html[:length])
        for length in range(len(html))
    ]
    links = collect_sorted_rows(
        extract_track_links(spark, write_tables(tmp_path, crawl_pages=truncated_pages))
    )
    tag_end_offsets = {
        track_id: html.index(f'/track/{track_id}">') + len(f'/track/{track_id}">')
        for track_id in (100, 101)
    }
    assert links == [
        ("release", length, track_id)
        for length in range(len(html))
        for track_id, end in tag_end_offsets.items()
        if length >= end
    ]


def test_crawl_stores_and_quarantines_only_pages_reachable_from_seed_urls(
    spark, tmp_path
):
    pages = [
        *PAGES,
        listing_page(2, "b", 4, ["/x/release/10"], to=5),
        raw_page_row(3, listing_path("b", 5), 1, ""),
        raw_page_row(
            4, listing_path("b", 5), 2, RECORD_PAGES[0][-1], final="/x/master/1"
        ),
    ]
    pages_path = write_rows(tmp_path / "pages.parquet", CRAWL_PAGES, pages)
    records_df = run_crawl_harvest(
        spark, pages_path, str(tmp_path / "store"), [BASE_URL + listing_path("b", 4)]
    )
    assert collect_sorted_rows(records_df) == [("release", 10, 6, 1)]
    stored = read_harvested_tables(spark, tmp_path / "store")
    assert (stored["master"], stored["release"], stored["credit"]) == (
        [],
        EXPECTED_CATALOG["release"],
        EXPECTED_CATALOG["credit"],
    )
    assert stored["quarantine"] == [(3, BASE_URL + listing_path("b", 5), "empty_page")]


def test_write_partitioned_by_kind_preserves_pages_without_duplicates(
    spark, tmp_path, odd_dir
):
    pages_df = read_table(spark, odd_dir, CRAWL_PAGES)
    store = Store(spark, str(tmp_path))
    write_partitioned_by_kind(pages_df, store)
    assert collect_sorted_rows(
        write_partitioned_by_kind(pages_df, store).select(CRAWL_PAGES.columns)
    ) == collect_sorted_rows(pages_df.distinct())
    partition_dirs = {
        path.name for path in Path(ROUTED_PAGES.path(tmp_path)).glob("kind=*")
    }
    assert partition_dirs == {
        "kind=listing",
        "kind=master",
        "kind=release",
        "kind=unknown",
    }


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir", "empty_dir"])
def test_refreshed_charts_match_merged_store_charts(spark, tmp_path, request, data):
    data_dir = request.getfixturevalue(data)
    store_dir = str(tmp_path)
    run_merge(spark, CRAWL_PAGES.path(data_dir), data_dir, store_dir)
    assert_tables_equal(
        chart_reports(spark, store_dir), run_reference_sql(store_dir, "chart_reports")
    )
    before, after = (
        {
            (report, label): value
            for report, _, label, value, _ in collect_sorted_rows(
                run_reference_sql(directory, "chart_reports")
            )
        }
        for directory in (data_dir, store_dir)
    )
    expected = sort_rows(
        (*key, before.get(key), after.get(key)) for key in before | after
    )
    assert collect_sorted_rows(harvest_to_charts(spark, data_dir)) == expected
