"""Tests for the scan, parse and shuffle costs of inserts, and for the single-writer lease."""

import os
import re
from concurrent.futures import ThreadPoolExecutor
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests.support.compare import get_physical_plan, collect_sorted_rows
from waxledger.operators import dedupe
from waxledger.queries import QUERIES
from waxledger.sources import files, lease, locators
from waxledger.sources.schemas import ARTISTS
from waxledger.sources.store import Store
from waxledger.sources.tables import create_local_dataframe


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every DataFrame written to Parquet during a test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args):
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return plans


def shuffles_html(plan):
    """Return whether the plan has a shuffle downstream of a scan that reads the html column."""
    node_path = []
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        node_path = [(indent, node) for indent, node in node_path if indent < depth] + [
            (depth, line[depth:])
        ]
        if re.search(r"FileScan parquet \[[^]]*html", line) and any(
            node.startswith("Exchange") for _, node in node_path
        ):
            return True
    return False


@pytest.mark.parametrize(
    "name", ["route_pages", "stream_route_quarantine", "stream_page_dedupe"]
)
def test_html_column_is_never_shuffled(
    spark, odd_dir, as_if_large, written_plans, monkeypatch, name
):
    assert shuffles_html(
        get_physical_plan(
            spark.read.parquet(f"{odd_dir}/crawl_pages.parquet").distinct()
        )
    )
    monkeypatch.setattr(locators, "MOST_MASKS", 1)
    assert QUERIES[name](spark, odd_dir).count()
    assert any("html" in plan for plan in written_plans) and not any(
        map(shuffles_html, written_plans)
    )


@pytest.mark.parametrize(
    ("name", "n_batches"), [("merge_releases", 1), ("stream_merge_compositions", 3)]
)
def test_large_merge_parses_once_per_batch(
    spark, odd_dir, as_if_large, written_plans, monkeypatch, name, n_batches
):
    monkeypatch.setattr(dedupe, "SMALL_OFFER_BYTES", 10**9)
    QUERIES[name](spark, odd_dir)
    assert sum(plan.count("MapInArrow") for plan in written_plans) == n_batches


def test_small_batch_prunes_store_scan_by_key_range(
    spark, tmp_path, as_if_large, monkeypatch
):
    store = Store(spark, str(tmp_path))
    n_stored = 2_000_000
    ids_df = spark.range(0, n_stored, numPartitions=4)
    unsorted_df = ids_df.selectExpr(
        f"id * 7919 % {n_stored} AS id_artist", "'' AS name"
    )
    store.insert_absent(ARTISTS, unsorted_df)
    incoming_df = create_local_dataframe(
        spark, [(-1, "A"), (5, "B"), (1_234_567, "C"), (10**17, "D")], ARTISTS.schema
    )

    pruned_df = dedupe.filter_by_key_ranges(
        store.read(ARTISTS), incoming_df, "id_artist"
    )
    assert sorted(pruned_df.collect()) == [(5, ""), (1_234_567, "")]
    scan = pruned_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < n_stored / 10

    monkeypatch.setattr(dedupe, "MOST_KEY_RANGES", 2)
    store.insert_absent(ARTISTS, incoming_df)
    assert collect_sorted_rows(store.read(ARTISTS).filter("name != ''")) == [
        (-1, "A"),
        (10**17, "D"),
    ]


def test_large_write_produces_files_with_disjoint_key_ranges(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("waxledger.sources.store.FEW_FILES_BYTES", 0)
    unsorted_df = spark.range(500_000).selectExpr(
        "xxhash64(id) AS id_artist", "'' AS name"
    )
    Store(spark, str(tmp_path)).insert_absent(ARTISTS, unsorted_df)
    ids_per_file = sorted(
        pq.read_table(path)["id_artist"].to_pylist()
        for path in tmp_path.glob("*/part-*")
    )
    ids = [artist_id for file_ids in ids_per_file for artist_id in file_ids]
    assert len(ids_per_file) > 1 and ids == sorted(ids)


def test_second_writer_is_rejected_while_lease_is_held(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(lease, "RENEWAL_SECONDS", 0.3)
    store = Store(spark, str(tmp_path))
    df = create_local_dataframe(spark, [(1, "A")], ARTISTS.schema)
    with lease.sole_writer(spark, store.folder), pytest.raises(lease.FolderBusyError):
        store.insert_absent(ARTISTS, df)
    assert not store.has(ARTISTS) and not list((tmp_path / "_writers").iterdir())


def test_short_concurrent_writes_are_serialized_and_expired_lease_is_ignored(
    spark, tmp_path
):
    stale_lease = tmp_path / "_writers" / "killed"
    stale_lease.parent.mkdir()
    stale_lease.touch()
    near_expiry_mtime = stale_lease.stat().st_mtime - lease.EXPIRY_SECONDS + 1
    os.utime(stale_lease, (near_expiry_mtime, near_expiry_mtime))
    store = Store(spark, str(tmp_path))
    df = create_local_dataframe(spark, [(1, "A")], ARTISTS.schema)
    with ThreadPoolExecutor() as pool:
        list(pool.map(store.insert_absent, [ARTISTS] * 2, [df] * 2))
    assert (
        collect_sorted_rows(store.read(ARTISTS)) == [(1, "A")] and stale_lease.exists()
    )


def test_lease_retry_uses_new_file_name_to_avoid_apparent_renewal(
    spark, tmp_path, monkeypatch
):
    competing_lease = tmp_path / "_writers" / "rival"
    competing_lease.parent.mkdir()
    competing_lease.touch()
    original_locate = files.locate
    fs_spy = Mock(wraps=original_locate(spark, str(tmp_path))[0])
    monkeypatch.setattr(
        files, "locate", lambda *args: (fs_spy, original_locate(*args)[1])
    )
    monkeypatch.setattr(
        lease, "time", Mock(sleep=lambda seconds: competing_lease.unlink())
    )
    with lease.sole_writer(spark, str(tmp_path)):
        first_lease_name, second_lease_name = [
            call.args[0].getName() for call in fs_spy.create.call_args_list
        ]
    assert first_lease_name != second_lease_name and not any(
        competing_lease.parent.iterdir()
    )
