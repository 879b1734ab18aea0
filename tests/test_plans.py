"""Tests for the physical plan properties that keep jobs efficient at scale."""

import re

import pytest

from tests.support.compare import get_physical_plan
from waxledger.queries import QUERIES

EXTRACTION_QUERIES = [
    *[name for name in QUERIES if name.startswith("extract_") and "broken" not in name],
    "listing_next_links",
    "listing_card_links",
]


@pytest.mark.parametrize("name", EXTRACTION_QUERIES)
def test_extraction_parses_once_then_shuffles_once(spark, odd_dir, as_if_large, name):
    downstream_plan, upstream_plan = get_physical_plan(
        QUERIES[name](spark, odd_dir)
    ).split("MapInArrow")
    assert (downstream_plan.count("Exchange"), upstream_plan.count("Exchange")) == (
        1,
        0,
    )
    assert re.search(r"PushedFilters: \[[^]]*(EqualTo|In)\(action", upstream_plan)


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("masters_per_decade", ["year:int"]),
        ("composition_length_classes", ["length:int"]),
        ("composition_script_share", ["name:string"]),
        (
            "master_genre_count_share",
            ["id_master:bigint", "id_master:bigint,genre_name:string"],
        ),
    ],
)
def test_report_scans_each_table_once_with_column_pruning(
    spark, odd_dir, name, columns
):
    plan = get_physical_plan(QUERIES[name](spark, odd_dir))
    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", plan)) == columns
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|Window", plan)
