"""Classify and summarize the outcomes of crawler requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from waxledger.functions.sketches import distinct_sketch
from waxledger.functions.times import utc_day
from waxledger.sources.schemas import FETCH_LOG
from waxledger.sources.tables import read_table

# The crawler's retry policy: the outcome for each HTTP status, the worker backoff in seconds,
# and the retryable outcomes. Any other status maps to "retry". A request with an error or
# no response is "failed" and is not retried.
OUTCOME_BY_STATUS = {200: "parse", 429: "throttled", 404: "not_found"}
WAIT_SECONDS = {"throttled": 8, "failed": 7}
RETRIED_OUTCOMES = ("throttled", "retry")
OUTCOMES = (*OUTCOME_BY_STATUS.values(), "retry", "failed")


def with_outcome(requests: DataFrame) -> DataFrame:
    """Add ``outcome``, ``wait_s`` and ``will_retry``. An error takes precedence over the HTTP status."""
    outcome = when(isnotnull("error") | isnull("status"), "failed")
    for status, name in OUTCOME_BY_STATUS.items():
        outcome = outcome.when(col("status") == status, name)
    wait_exprs = [
        when(col("outcome") == name, seconds) for name, seconds in WAIT_SECONDS.items()
    ]
    return requests.withColumn("outcome", outcome.otherwise("retry")).withColumns(
        {
            "wait_s": coalesce(*wait_exprs, lit(0)),
            "will_retry": col("outcome").isin(*RETRIED_OUTCOMES),
        }
    )


def url_outcomes(requests: DataFrame) -> DataFrame:
    """Summarize requests per URL. Uses only aggregates, so it tolerates skew from endlessly retried URLs."""
    deduplicated = (
        with_outcome(requests)
        .select("fetch_id", "fetched_at", "url", "outcome", "wait_s")
        .distinct()
    )
    return deduplicated.groupBy("url").agg(
        count("*").alias("n_attempts"),
        count_if(col("outcome") == "throttled").alias("n_throttled"),
        greatest(count_if(col("outcome") == "parse") - 1, lit(0)).alias("n_refetches"),
        F.sum("wait_s").alias("wait_s"),
        max_by("outcome", struct("fetched_at", "fetch_id")).alias("last_outcome"),
        F.max("fetched_at").alias("last_at"),
    )


def recovery_by_status(requests: DataFrame) -> DataFrame:
    """Count the requests, affected URLs and URLs later fetched successfully for each retryable status."""
    classified = with_outcome(requests)
    retryable_failures = (
        classified.filter("will_retry")
        .groupBy("status", "url")
        .agg(
            count_distinct("fetch_id").alias("n_refused"),
            F.min("fetched_at").alias("first_at"),
        )
    )
    successes = (
        classified.filter(col("outcome") == "parse")
        .groupBy("url")
        .agg(F.max("fetched_at").alias("last_at"))
    )
    return (
        retryable_failures.join(successes, "url", "left")
        .groupBy("status")
        .agg(
            F.sum("n_refused").alias("n_requests"),
            count("*").alias("n_urls"),
            count_if(col("last_at") >= col("first_at")).alias("n_recovered"),
            F.max("n_refused").alias("most_for_one_url"),
        )
    )


def daily_progress(requests: DataFrame) -> DataFrame:
    """Estimate daily and cumulative counts of distinct fetched URLs per UTC day and action.

    The log is scanned once to build daily HLL sketches; the cumulative count merges sketches, not raw URLs.
    """
    fetched = with_outcome(requests).filter(col("outcome") == "parse")
    daily = fetched.groupBy(utc_day("fetched_at").alias("day"), "action").agg(
        distinct_sketch("url").alias("urls")
    )
    cumulative_sketch = hll_union_agg("urls").over(
        Window.partitionBy("action").orderBy("day")
    )
    return daily.select(
        "day",
        "action",
        hll_sketch_estimate("urls").alias("approx_urls"),
        hll_sketch_estimate(cumulative_sketch).alias("approx_urls_so_far"),
    )


def fetch_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each request's outcome, its backoff time and whether it will be retried."""
    requests = with_outcome(read_table(spark, data_dir, FETCH_LOG))
    return requests.select(
        "fetch_id", "url", "outcome", "wait_s", "will_retry"
    ).distinct()


def fetch_url_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each URL's attempt count, total backoff time, redundant refetches and latest outcome."""
    return url_outcomes(read_table(spark, data_dir, FETCH_LOG))


def retry_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per retryable HTTP status, how often retries succeeded and the maximum request count for one URL.

    The crawler has no retry limit. Statuses with a low recovery rate are candidates for fewer retries.
    """
    return recovery_by_status(read_table(spark, data_dir, FETCH_LOG))


def approx_crawl_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily and cumulative number of distinct URLs fetched.

    A daily count far above the increase in the cumulative count means the crawl is refetching the same URLs.
    """
    return daily_progress(read_table(spark, data_dir, FETCH_LOG))
