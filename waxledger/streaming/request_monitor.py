"""Monitor the request outcomes of a running crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if
from pyspark.sql.streaming import DataStreamWriter

from waxledger.functions.times import utc_hour_start
from waxledger.plans.crawl.fetches import OUTCOMES, with_outcome
from waxledger.sources import scratch
from waxledger.sources.schemas import FETCH_LOG, ID, TIME, keyed_by_all_columns
from waxledger.sources.store import Store
from waxledger.streaming import feeds
from waxledger.streaming.first_seen import deduplicate_stream

MEASURES = [*[f"n_{outcome}" for outcome in OUTCOMES], "wait_s"]

# Append-only history of the running totals for each hour and worker.
OUTCOME_HISTORY = keyed_by_all_columns(
    "outcome_history",
    "outcome_counts",
    hour_start=TIME,
    worker_id=ID,
    **dict.fromkeys(MEASURES, ID),
)


def aggregate_hourly_outcomes(requests: DataFrame) -> DataFrame:
    """Aggregate outcome counts and seconds waited by UTC hour and worker. Each request counts once, even if late."""
    classified = with_outcome(requests).select(
        "fetch_id", "fetched_at", "worker_id", "outcome", "wait_s"
    )
    deduplicated = deduplicate_stream(classified, ["fetch_id"])
    count_exprs = [
        count_if(col("outcome") == outcome).alias(f"n_{outcome}")
        for outcome in OUTCOMES
    ]
    grouped = deduplicated.groupBy(
        utc_hour_start("fetched_at").alias("hour_start"), "worker_id"
    )
    return grouped.agg(*count_exprs, F.sum("wait_s").alias("wait_s"))


def outcomes_writer(requests: DataFrame, store_dir: str) -> DataStreamWriter:
    """Build a writer that appends each batch's updated hourly totals to a store, for ``get_latest_outcomes``."""

    def append_updates(updates_df: DataFrame, _: int) -> None:
        Store(updates_df.sparkSession, store_dir).append(OUTCOME_HISTORY, updates_df)

    return (
        aggregate_hourly_outcomes(requests)
        .writeStream.outputMode("update")
        .foreachBatch(append_updates)
    )


def get_latest_outcomes(store: Store) -> DataFrame:
    """Return the latest totals for each hour and worker.

    Totals never decrease, so the latest value is the maximum and replayed batches do not affect the result.
    """
    history = store.read(OUTCOME_HISTORY).groupBy("hour_start", "worker_id")
    return history.agg(*[F.max(measure).alias(measure) for measure in MEASURES])


def stream_fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly request outcomes and wait time per worker from a stream of the fetch log.

    A rise in throttled requests indicates that a worker should slow down. Late-arriving requests are
    counted in their event-time hour.
    """
    store = Store(spark, scratch.new_folder(spark, "outcomes"))
    feeds.backfill_store(store, data_dir, FETCH_LOG, outcomes_writer)
    return get_latest_outcomes(store)
