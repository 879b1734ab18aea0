"""Tests that compare approximate queries against exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from tests.support.compare import collect_sorted_rows, run_reference_sql
from waxledger.plans.crawl.fetches import approx_crawl_progress, daily_progress
from waxledger.plans.insights.genres import (
    approx_artists_per_genre,
    approx_length_quantiles,
)


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_close(approx_rows, exact_rows):
    assert [row[:2] for row in approx_rows] == [row[:2] for row in exact_rows]
    for approx_row, exact_row in zip(approx_rows, exact_rows):
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_artists_per_genre(spark, data_dir):
    exact_rows = collect_sorted_rows(
        run_reference_sql(data_dir, "exact_artists_per_genre")
    )
    assert_close(
        collect_sorted_rows(approx_artists_per_genre(spark, data_dir)), exact_rows
    )


def test_crawl_progress(spark, data_dir):
    assert_close(
        collect_sorted_rows(approx_crawl_progress(spark, data_dir)),
        collect_sorted_rows(run_reference_sql(data_dir, "exact_crawl_progress")),
    )


def test_crawl_progress_with_more_urls_than_sketch_registers(spark):
    requests_df = spark.range(600_000).selectExpr(
        "timestamp_seconds(id div 200000 * 86400) AS fetched_at",
        "string(id % 300000) AS url",
        "3 AS action",
        "200 AS status",
        "string(NULL) AS error",
    )
    counts = [
        count
        for row in collect_sorted_rows(daily_progress(requests_df))
        for count in row[2:]
    ]
    assert counts == pytest.approx(
        [200_000, 200_000, 200_000, 300_000, 200_000, 300_000], rel=0.03
    )


def test_length_quantiles_are_observed_values_within_one_percent_rank_error(
    spark, data_dir
):
    lengths_by_genre = defaultdict(list)
    for genre, length in collect_sorted_rows(
        run_reference_sql(data_dir, "genre_lengths").select(["genre", "length"])
    ):
        lengths_by_genre[genre].append(length)
    rows = collect_sorted_rows(approx_length_quantiles(spark, data_dir))
    assert [row[:2] for row in rows] == [
        (genre, percentile)
        for genre in lengths_by_genre
        for percentile in (10, 25, 50, 75, 90, 99)
    ]
    for genre, percentile, count, length in rows:
        assert count == len(lengths_by_genre[genre])
        assert length in lengths_by_genre[genre]
        assert (
            100 * bisect_left(lengths_by_genre[genre], length)
            <= (percentile + 1) * count
        )
        assert (
            100 * bisect_right(lengths_by_genre[genre], length)
            >= (percentile - 1) * count
        )
