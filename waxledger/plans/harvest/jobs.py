"""End-to-end harvest jobs: initial load, incremental merge, compaction and chart refresh."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waxledger.operators.combine import map_concurrently, run_concurrently, union_all
from waxledger.operators.counting import count_tables
from waxledger.plans.harvest import loading
from waxledger.plans.reports import charts
from waxledger.sources import scratch, versions
from waxledger.sources.schemas import CATALOG_TABLES, CRAWL_PAGES, QUARANTINE, Table
from waxledger.sources.store import Store
from waxledger.sources.tables import (
    create_local_dataframe,
    read_catalog,
    read_path,
    read_table,
)

HARVESTED_TABLES = (*CATALOG_TABLES, QUARANTINE)
MERGE_SUMMARY_SCHEMA = "table_name string, n_before bigint, n_offered bigint, n_inserted bigint, n_after bigint"


def run_harvest(spark: SparkSession, pages_path: str, store_dir: str) -> DataFrame:
    """Ingest the pages at ``pages_path`` into ``store_dir`` and return each table's row count."""
    store = Store(spark, store_dir)
    loading.harvest_pages(read_path(spark, pages_path, CRAWL_PAGES), store)
    return store.row_counts(HARVESTED_TABLES)


def run_merge(
    spark: SparkSession, pages_path: str, data_dir: str, store_dir: str
) -> DataFrame:
    """Load the catalogue in ``data_dir`` into a store, merge a new crawl and return per-table merge counts.

    Insert counts come from the written tables because accumulators overcount when a stage is retried.
    """
    pages = read_path(spark, pages_path, CRAWL_PAGES)
    catalog = read_catalog(spark, data_dir)
    store = Store(spark, store_dir)
    with scratch.workspace(spark, "merge") as workspace:
        parsed_pages, _ = run_concurrently(
            spark,
            lambda: workspace.materialize(loading.parse_for_tables(pages)),
            lambda: loading.copy_catalog(catalog, store),
        )
        tables_before = {table.name: store.read(table) for table in catalog}
        incoming_tables = {}

        def prepare_incoming_rows(table: Table) -> DataFrame:
            """Extract incoming rows, materializing those counted later to avoid recomputing them."""
            incoming_rows = loading.extract_incoming_rows(parsed_pages, table)
            if table in catalog:
                incoming_rows = incoming_tables[table.name] = workspace.materialize(
                    incoming_rows
                )
            return incoming_rows

        store.insert_into_each(HARVESTED_TABLES, prepare_incoming_rows)
        tables_after = {table.name: store.read(table) for table in catalog}
        n_before, n_incoming, n_after = map_concurrently(
            spark,
            lambda tables: dict(count_tables(tables).collect()),
            [tables_before, incoming_tables, tables_after],
        )
    summary_rows = [
        (
            name,
            n_before[name],
            n_incoming[name],
            n_after[name] - n_before[name],
            n_after[name],
        )
        for name in tables_before
    ]
    return create_local_dataframe(spark, summary_rows, MERGE_SUMMARY_SCHEMA)


def run_compaction(spark: SparkSession, store_dir: str, target_dir: str) -> DataFrame:
    """Compact a store into key-sorted files in ``target_dir`` and return each table's row count.

    Each micro-batch adds files to every table, which slows scans over time. The source store
    is not modified; delete it once its readers and writer have switched to the new one.
    """
    source = Store(spark, store_dir)
    target = Store(spark, target_dir, in_key_order=True)
    tables = [table for table in HARVESTED_TABLES if source.has(table)]
    if not tables:
        raise FileNotFoundError(f"there is no store in {store_dir}")
    target.insert_into_each(tables, lambda table: read_table(spark, store_dir, table))
    return target.row_counts(tables)


def refresh_charts(
    pages: DataFrame, catalog: Mapping[Table, DataFrame], store: Store, charts_dir: str
) -> DataFrame:
    """Merge a crawl into the report source tables, publish the new series and return before/after values."""
    tables = charts.get_required_tables()

    def compute_report_points() -> DataFrame:
        return charts.report_points({table: store.read(table) for table in tables})

    def copy_catalog_and_snapshot_points() -> DataFrame:
        loading.copy_catalog(catalog, store)
        return scratch.materialize(compute_report_points(), "charts-before")

    with scratch.workspace(store.spark, "parsed-pages") as workspace:
        points_before, parsed_pages = run_concurrently(
            store.spark,
            copy_catalog_and_snapshot_points,
            lambda: workspace.materialize(loading.parse_for_tables(pages, tables)),
        )
        loading.insert_parsed(parsed_pages, store, tables)
    points_after = versions.publish(
        charts.chart_series(compute_report_points()),
        charts_dir,
        partition_by=["report"],
    )
    snapshots = {"value_before": points_before, "value_after": points_after}
    combined_points = union_all(
        points.withColumnRenamed("value", name) for name, points in snapshots.items()
    )
    # Use groupBy so that null labels match each other, which they would not in an equi-join.
    return combined_points.groupBy("report", "label").agg(
        *[F.max(name).alias(name) for name in snapshots]
    )


def harvest_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all raw pages into a new store's fifteen catalogue tables and quarantine, and return row counts.

    This is the initial load of a catalogue. Listing pages and invalid pages produce no catalogue rows.
    """
    return run_harvest(
        spark, CRAWL_PAGES.path(data_dir), scratch.new_folder(spark, "store")
    )


def harvest_into_stored_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a new crawl into a copy of the stored catalogue and return per-table merge counts.

    This is the routine incremental load. Existing links are deduplicated during the copy, and any
    dimension or link tables missing from the catalogue are created from the pages.
    """
    return run_merge(
        spark, CRAWL_PAGES.path(data_dir), data_dir, scratch.new_folder(spark, "store")
    )


def harvest_to_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every chart value before and after a new crawl is merged into a copy of the catalogue.

    A value is null if its label is absent from that snapshot. Only the report source tables are merged.
    """
    store = Store(spark, scratch.new_folder(spark, "store"))
    catalog = read_catalog(spark, data_dir, charts.get_required_tables())
    return refresh_charts(
        read_table(spark, data_dir, CRAWL_PAGES),
        catalog,
        store,
        f"{store.folder}/charts",
    )
