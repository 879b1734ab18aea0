"""The crawler's streaming pipeline: load incoming pages into the catalog and enqueue discovered links."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, isnull, lit, min_by, when, xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from waxledger.operators.combine import union_all
from waxledger.operators.skew import salted_join
from waxledger.plans.crawl.links import extract_work_items
from waxledger.plans.harvest import entities, loading
from waxledger.plans.pages import site
from waxledger.plans.pages.parsing import filter_by_action, parse_pages
from waxledger.sources import schemas, scratch
from waxledger.sources.schemas import (
    CATALOG_TABLES,
    CRAWL_PAGES,
    ID,
    INT,
    MIRROR_PAGES,
    TEXT,
)
from waxledger.sources.store import Store
from waxledger.streaming import feeds

# Deduplicated URLs to fetch. The hash is the leading key column because numeric lookups are faster than string ones.
WORK_QUEUE = schemas.keyed_by_all_columns(
    "work_queue", "work_item", url_hash=ID, url=TEXT, action=INT
)

# Metadata of the pages received for work items, without the HTML.
RECEIVED = replace(schemas.QUARANTINE, name="received", entity="received").with_columns(
    action=INT, id_record=ID
)

# The link tables of each record type, keyed by action and foreign key column.
LINK_TABLES_BY_RECORD = {
    (site.MASTER, "id_master"): (
        schemas.MASTER_GENRES,
        schemas.MASTER_STYLES,
        schemas.MASTER_COMPOSITIONS,
        schemas.MASTER_RELEASES,
    ),
    (site.RELEASE, "id_release"): (
        schemas.RELEASE_GENRES,
        schemas.RELEASE_STYLES,
        schemas.RELEASE_COMPOSITIONS,
        schemas.CREDITS,
    ),
}


def harvest_and_queue(
    pages: DataFrame, store: Store, queue: Store, base_url: str = site.BASE_URL
) -> None:
    """Parse pages once and insert the results into both the catalog and the queue. This is idempotent."""
    parsed = parse_pages(
        pages, [*entities.get_required_elements(CATALOG_TABLES), *site.LISTING_ELEMENTS]
    )
    with scratch.workspace(store.spark, "parsed-pages") as workspace:
        parsed = workspace.materialize(
            parsed.drop("fetched_at", "final_url", "markup_faults")
        )
        received = filter_by_action(parsed, *site.KIND_BY_ACTION).select(
            RECEIVED.columns
        )
        work_items = received.select("url", "action").union(
            extract_work_items(
                filter_by_action(parsed, site.LISTING), base_url=base_url
            )
        )
        rows_by_table = {
            WORK_QUEUE: work_items.withColumn("url_hash", xxhash64("url")),
            RECEIVED: received,
        }
        # Write the catalog first, so that no work item is marked done before its rows are stored.
        loading.insert_parsed(parsed, store)
        queue.insert_into_each(
            rows_by_table, lambda table: rows_by_table[table].distinct()
        )


def build_crawler_writer(
    pages: DataFrame, store_dir: str, queue_dir: str, base_url: str = site.BASE_URL
) -> DataStreamWriter:
    """Build a writer that loads each batch of pages into a store and a queue. Links are relative to ``base_url``."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        harvest_and_queue(
            batch_df,
            Store(batch_df.sparkSession, store_dir),
            Store(batch_df.sparkSession, queue_dir),
            base_url,
        )

    return pages.writeStream.foreachBatch(process_batch)


def start_crawler(
    spark: SparkSession,
    base_url: str,
    pages_dir: str,
    store_dir: str,
    queue_dir: str,
    progress_dir: str,
    *,
    bytes_per_batch: int | None = None,
    follow: bool = False,
) -> StreamingQuery:
    """Ingest the page files that arrive in ``pages_dir``, resuming from the checkpoint in ``progress_dir``."""
    pages = feeds.read_table_stream(spark, pages_dir, CRAWL_PAGES, bytes_per_batch)
    return feeds.start(
        spark,
        build_crawler_writer(pages, store_dir, queue_dir, base_url),
        progress_dir,
        follow=follow,
    )


def get_queue_status(store: Store, queue: Store) -> DataFrame:
    """Return each item's ``state``, the ``id_record`` of its first valid page, and that record's stored ``n_links``.

    An item is ``waiting`` if it has no pages, ``damaged`` if all its pages are invalid, and ``done`` otherwise.
    """
    is_valid = isnull("reason")
    outcomes = (
        queue.read(RECEIVED)
        .groupBy("url", "action")
        .agg(
            when(bool_or(is_valid), "done").otherwise("damaged").alias("state"),
            min_by("id_record", when(is_valid, col("page_id"))).alias("id_record"),
        )
    )
    links = union_all(
        store.read(table).select(
            lit(action).alias("action"), col(id_column).alias("id_record")
        )
        for (action, id_column), tables in LINK_TABLES_BY_RECORD.items()
        for table in tables
    )
    link_counts = links.groupBy("action", "id_record").count()
    outcomes_with_counts = salted_join(
        outcomes,
        link_counts,
        ["action", "id_record"],
        "left",
        keys_from=queue.read(RECEIVED),
    )
    work_items = (
        queue.read(WORK_QUEUE)
        .join(outcomes_with_counts, ["url", "action"], "left")
        .fillna({"state": "waiting", "count": 0})
    )
    return work_items.selectExpr(
        "url", "action", "state", "id_record", "nvl2(id_record, count, NULL) AS n_links"
    )


def stream_harvest_and_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the mirror's pages into a new catalog and work queue, and return the status of each queued URL.

    The result is independent of batching and arrival order, even if a page arrives before the link to it.
    """
    store, queue = (
        Store(spark, scratch.new_folder(spark, label)) for label in ("store", "queue")
    )
    feeds.backfill_store(
        store,
        data_dir,
        MIRROR_PAGES,
        lambda pages, store_dir: build_crawler_writer(
            pages, store_dir, queue.folder, site.MIRROR_URL
        ),
    )
    return get_queue_status(store, queue)
