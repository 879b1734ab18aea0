"""Incrementally update the genre-count report from a stream of genre links.

The report is never fully recomputed. Each batch recounts only the affected masters and records
the net change per bucket; the report is the sum of those deltas. Links and deltas are
tagged with their batch ID, so replaying a batch is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when
from pyspark.sql.streaming import DataStreamWriter

from waxledger.functions.classes import GENRE_COUNT_BUCKETS, genre_count_bucket
from waxledger.functions.numbers import percent
from waxledger.operators.counting import count_classes
from waxledger.operators.dedupe import filter_by_key_ranges
from waxledger.sources import scratch, versions
from waxledger.sources.schemas import (
    ID,
    MASTER_GENRES,
    MASTERS,
    TEXT,
    keyed_by_all_columns,
)
from waxledger.sources.store import Store
from waxledger.sources.tables import read_table
from waxledger.streaming import feeds

SEEN_LINKS = MASTER_GENRES.with_columns(batch_id=ID)
CLASS_DELTAS = keyed_by_all_columns(
    "class_bookings", "booking", batch_id=ID, kind=TEXT
).with_columns(change=ID)

# Linked masters missing from the masters table count toward the percentage denominator but belong to no bucket.
NOT_STORED = "not_stored"


def compute_class_deltas(
    links: DataFrame, masters: DataFrame, batch_id: int
) -> DataFrame:
    """Compute a batch's net change in masters per bucket, given all links of the affected masters."""
    genre_counts = links.groupBy("id_master").agg(
        count_if(col("batch_id") < batch_id).alias("before"),
        count_if(col("batch_id") <= batch_id).alias("after"),
    )
    flagged_counts = genre_counts.join(
        masters.selectExpr("id_master", "true AS stored"), "id_master", "left"
    )
    deltas = flagged_counts.selectExpr(
        "stored", "stack(2, before, -1, after, 1) AS (n_genres, change)"
    ).filter("n_genres > 0")
    bucket = (
        when(col("stored"), genre_count_bucket("n_genres"))
        .otherwise(NOT_STORED)
        .alias("kind")
    )
    return deltas.groupBy(bucket).agg(F.sum("change").alias("change"))


def process_links_batch(
    links: DataFrame, batch_id: int, masters: DataFrame, store: Store
) -> None:
    """Insert a batch's new links and the resulting bucket deltas."""
    batch_id_col = lit(batch_id).cast("bigint")
    with scratch.workspace(store.spark, "genre-links") as workspace:
        # Materialize the batch so that Spark knows its size and can broadcast a small one in both joins below.
        batch_links = workspace.materialize(
            links.distinct().withColumn("batch_id", batch_id_col)
        )
        store.insert_absent(SEEN_LINKS, batch_links)
        affected_links, affected_masters = (
            filter_by_key_ranges(df, batch_links, "id_master").join(
                batch_links, "id_master", "left_semi"
            )
            for df in (store.read(SEEN_LINKS), masters)
        )
        deltas = compute_class_deltas(affected_links, affected_masters, batch_id)
        store.insert_absent(CLASS_DELTAS, deltas.withColumn("batch_id", batch_id_col))


def get_current_report(store: Store) -> DataFrame:
    """Return ``kind``, ``n_masters`` and ``pct`` over all batches processed so far."""
    counts = count_classes(
        store.read(CLASS_DELTAS),
        "kind",
        list(GENRE_COUNT_BUCKETS),
        "n_masters",
        weight="change",
    )
    return counts.select(
        "kind", "n_masters", percent("n_masters", "total").alias("pct")
    )


def build_report_writer(
    links: DataFrame, masters: DataFrame, store_dir: str, report_dir: str
) -> DataStreamWriter:
    """Build a writer that stores each batch of genre links and publishes the refreshed report to ``report_dir``."""

    def refresh_report(batch_df: DataFrame, batch_id: int) -> None:
        store = Store(batch_df.sparkSession, store_dir)
        process_links_batch(batch_df, batch_id, masters, store)
        versions.publish(get_current_report(store), report_dir)

    return links.writeStream.foreachBatch(refresh_report)


def stream_genre_count_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the count and percentage of masters per genre-count bucket from a stream of genre links."""
    store = Store(spark, scratch.new_folder(spark, "genre-report"))
    masters = read_table(spark, data_dir, MASTERS)
    report_dir = f"{store.folder}/report"
    feeds.backfill_store(
        store,
        data_dir,
        MASTER_GENRES,
        lambda links, store_dir: build_report_writer(
            links, masters, store_dir, report_dir
        ),
    )
    return get_current_report(store)
