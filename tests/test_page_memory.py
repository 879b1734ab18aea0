"""Tests for how much HTML a task holds in memory at once. Pages are synthetic, and some are deliberately malformed."""

import json

import pytest

from tests.support.compare import collect_sorted_rows
from tests.support.datasets import write_tables
from tests.support.markup import listing_page, master_page
from waxledger.functions.markup import Markup
from waxledger.operators import elements
from waxledger.operators.sizing import MEGABYTE
from waxledger.queries import QUERIES

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_BYTES = 5 * MEGABYTE


@pytest.fixture
def largest(spark, monkeypatch, tmp_path_factory):
    """Yield a getter for the peak bytes per Arrow ``batch`` or parser ``block``, starting from Spark's default limit."""
    sizes_dir = tmp_path_factory.mktemp("sizes")
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def record_size(kind, data):
        (sizes_dir / f"{data.nbytes}.{kind}").touch()
        return data

    def map_in_arrow_spy(df, func, schema):
        return original_map_in_arrow(
            df,
            lambda batches: func(record_size("batch", batch) for batch in batches),
            schema,
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_in_arrow_spy)
    monkeypatch.setattr(
        elements, "Markup", lambda pages: Markup(record_size("block", pages))
    )
    spark.conf.unset(BATCH_BYTES_CONFIG_KEY)
    yield lambda kind: max(int(path.stem) for path in sizes_dir.glob(f"*.{kind}"))
    spark.conf.unset(BATCH_BYTES_CONFIG_KEY)


def padded(page, n_bytes=100_000):
    *metadata, html = page
    return *metadata, html.replace("<body>", "<body>" + " " * n_bytes)


def test_master_extraction_limits_batch_and_block_size(spark, tmp_path, largest):
    pages = [padded(master_page(key, key, f"Name {key}")) for key in range(300)]
    masters_df = QUERIES["extract_masters"](
        spark, write_tables(tmp_path, crawl_pages=pages)
    )
    assert collect_sorted_rows(masters_df) == [
        (key, 1, f"Name {key}", None, None) for key in range(300)
    ]
    assert largest("batch") < MAX_BYTES and largest("block") < MAX_BYTES


def test_large_pages_are_split_into_blocks_with_custom_batch_size(
    spark, tmp_path, largest, as_if_large
):
    spark.conf.set(BATCH_BYTES_CONFIG_KEY, "48m")
    sizes = [500_000] * 40 + [0] * 1000
    pages = [padded(master_page(key, key), size) for key, size in enumerate(sizes)]
    masters_df = QUERIES["extract_masters"](
        spark, write_tables(tmp_path, crawl_pages=pages)
    )
    assert collect_sorted_rows(masters_df) == [
        (key, 1, "Name", None, None) for key in range(len(sizes))
    ]
    assert spark.conf.get(BATCH_BYTES_CONFIG_KEY) == "48m" and largest("batch") > sum(
        sizes
    )
    assert largest("block") < MAX_BYTES


def test_crawl_limits_batch_and_block_size(spark, tmp_path, largest):
    listings = [
        listing_page(key, f"search{key}", 1, [f"/x/master/{key}"]) for key in range(150)
    ]
    masters = [master_page(1000 + key, key) for key in range(160)]
    harvested_df = QUERIES["crawl_and_harvest"](
        spark, write_tables(tmp_path, crawl_pages=map(padded, listings + masters))
    )
    assert collect_sorted_rows(harvested_df) == [
        ("master", key, 1000 + key, 1) for key in range(150)
    ]
    assert largest("batch") < MAX_BYTES and largest("block") < MAX_BYTES


def test_malformed_page_recovery_limits_batch_and_block_size(spark, tmp_path, largest):
    valid_pages = [padded(master_page(key, key)) for key in range(300)]
    pages = [
        (*metadata, html.removesuffix("</body></html>"))
        for *metadata, html in valid_pages[:200]
    ] + valid_pages[200:]
    recovered = collect_sorted_rows(
        QUERIES["extract_from_broken_markup"](
            spark, write_tables(tmp_path, crawl_pages=pages)
        )
    )
    assert sorted(
        json.loads(row)["id_master"] for table, row in recovered if table == "master"
    ) == list(range(200))
    assert largest("batch") < MAX_BYTES and largest("block") < MAX_BYTES
