"""Streaming jobs that process crawled pages as they arrive.

Jobs that insert into a store need no streaming state: they deduplicate against the store itself. If a
table write fails, the batch fails after the other tables are written and is retried on restart.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from waxledger.operators.combine import union_all
from waxledger.plans.crawl.links import extract_work_items
from waxledger.plans.harvest.jobs import HARVESTED_TABLES
from waxledger.plans.harvest.loading import harvest_pages
from waxledger.plans.harvest.merges import MergeTarget
from waxledger.plans.pages import site
from waxledger.plans.pages.parsing import parse_listings, parse_pages
from waxledger.plans.pages.routing import ROUTED_PAGES
from waxledger.sources import scratch
from waxledger.sources.locators import locator, read_by_locators
from waxledger.sources.schemas import COMPOSITIONS, CRAWL_PAGES, ID, TEXT, Table
from waxledger.sources.store import Store
from waxledger.sources.tables import guarded_columns, guarded_schema, read_table
from waxledger.streaming import feeds
from waxledger.streaming.first_seen import deduplicate_stream

# Invalid pages are stored in full, so that they can be reprocessed once the cause is fixed.
QUARANTINED_PAGES = replace(
    ROUTED_PAGES, name="quarantined_pages", partition_by=()
).with_columns(reason=TEXT)

UNSEEN_PAGES = replace(
    CRAWL_PAGES, name="unseen_pages", partition_by=("batch_id",)
).with_columns(batch_id=ID)


def harvest_writer(pages: DataFrame, store_dir: str) -> DataStreamWriter:
    """Build a writer that ingests each batch of pages into a store's catalog and quarantine tables."""
    return pages.writeStream.foreachBatch(
        lambda batch_df, _: harvest_pages(
            batch_df, Store(batch_df.sparkSession, store_dir)
        )
    )


def start_page_ingestion(
    spark: SparkSession,
    pages_dir: str,
    store_dir: str,
    progress_dir: str,
    *,
    bytes_per_batch: int | None = None,
    follow: bool = False,
) -> StreamingQuery:
    """Ingest the page files that arrive in ``pages_dir``, resuming from the checkpoint in ``progress_dir``."""
    pages = feeds.read_table_stream(spark, pages_dir, CRAWL_PAGES, bytes_per_batch)
    return feeds.start(
        spark, harvest_writer(pages, store_dir), progress_dir, follow=follow
    )


def merge_writer(pages: DataFrame, store_dir: str, table: Table) -> DataStreamWriter:
    """Build a writer that merges the rows extracted from each batch of pages into one table of a store."""
    return pages.writeStream.foreachBatch(
        lambda batch_df, _: MergeTarget(
            Store(batch_df.sparkSession, store_dir), table
        ).merge(batch_df)
    )


def routing_writer(pages: DataFrame, store_dir: str) -> DataStreamWriter:
    """Build a writer that stores each page once, partitioning valid pages by kind and quarantining invalid ones."""
    filters_by_table = {
        ROUTED_PAGES: "reason IS NULL",
        QUARANTINED_PAGES: "reason IS NOT NULL",
    }

    def route_batch(batch_df: DataFrame, _: int) -> None:
        with scratch.workspace(batch_df.sparkSession, "judged-pages") as workspace:
            parsed = workspace.materialize(
                parse_pages(batch_df, keep_html=True).select(QUARANTINED_PAGES.columns)
            )
            store = Store(batch_df.sparkSession, store_dir)
            store.insert_into_each(
                filters_by_table, lambda table: parsed.filter(filters_by_table[table])
            )

    return pages.writeStream.foreachBatch(route_batch)


def count_routed_pages(store: Store) -> DataFrame:
    """Count routed pages as ``n_pages`` by ``kind`` and ``verdict``, which is ``ok`` or the quarantine reason."""
    all_pages = union_all([store.read(ROUTED_PAGES), store.read(QUARANTINED_PAGES)])
    verdict = coalesce("reason", lit("ok")).alias("verdict")
    return all_pages.groupBy("kind", verdict).agg(count("*").alias("n_pages"))


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Return the ``url`` and ``locator`` of the first page per URL in a file stream, without reading the HTML."""
    return deduplicate_stream(pages.select("url", locator()), ["url"])


def dedupe_writer(pages: DataFrame, store_dir: str) -> DataStreamWriter:
    """Build a writer that appends the first page per URL to ``unseen_pages``, so that refetches are not reparsed."""

    def append_new_pages(first_locators: DataFrame, batch_id: int) -> None:
        store = Store(first_locators.sparkSession, store_dir)
        # Empty unless this batch is being retried.
        written_pages = store.read(UNSEEN_PAGES).filter(col("batch_id") == batch_id)
        for new_pages in read_by_locators(
            first_locators.join(written_pages, "url", "left_anti"),
            guarded_schema(CRAWL_PAGES),
        ):
            store.append(
                UNSEEN_PAGES,
                new_pages.select(
                    *guarded_columns(CRAWL_PAGES), lit(batch_id).alias("batch_id")
                ),
            )

    return deduplicate_pages(pages).writeStream.foreachBatch(append_new_pages)


def discovered_work(pages: DataFrame, base_url: str = site.BASE_URL) -> DataFrame:
    """Emit each ``url`` and ``action`` pair linked from listing pages the first time it is seen."""
    return deduplicate_stream(
        extract_work_items(parse_listings(pages), base_url=base_url), ["url", "action"]
    )


def harvest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw pages into a new store and return the row count of each table.

    The resulting tables have the same keys as those from ``harvest_catalog``. When pages conflict, the
    row from the earlier batch is kept.
    """
    store = Store(spark, scratch.new_folder(spark, "store"))
    feeds.backfill_store(store, data_dir, CRAWL_PAGES, harvest_writer)
    return store.row_counts(HARVESTED_TABLES)


def stream_merge_compositions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a page stream into a copy of the stored compositions, taking each new track from its earliest batch."""
    store = Store(spark, scratch.new_folder(spark, "merge"))
    target = MergeTarget(store, COMPOSITIONS)
    target.start_from(read_table(spark, data_dir, COMPOSITIONS))
    feeds.backfill_store(
        store, data_dir, CRAWL_PAGES, partial(merge_writer, table=COMPOSITIONS)
    )
    return target.read()


def stream_route_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route a page stream by kind, quarantine invalid pages, and return page counts by ``kind`` and ``verdict``."""
    store = Store(spark, scratch.new_folder(spark, "routed"))
    feeds.backfill_store(store, data_dir, CRAWL_PAGES, routing_writer)
    return count_routed_pages(store)


def stream_page_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a page stream by URL, keeping the first page regardless of how late duplicates arrive."""
    store = Store(spark, scratch.new_folder(spark, "unseen-pages"))
    feeds.backfill_store(store, data_dir, CRAWL_PAGES, dedupe_writer)
    return store.read(UNSEEN_PAGES).select("url", "page_id", "action", "fetched_at")


def stream_link_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the distinct URLs linked from incoming listing pages to a work queue.

    A URL is enqueued even if it has already been fetched; use ``crawl_resume_queue`` to find those still
    pending.
    """
    return feeds.backfill_table(
        spark, data_dir, CRAWL_PAGES, discovered_work, "work-queue"
    )
