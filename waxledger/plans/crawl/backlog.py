"""Crawl coverage and the pending work queue used to resume a crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    lit,
)

from waxledger.operators.combine import union_all
from waxledger.operators.skew import salted_join
from waxledger.plans.crawl.fetches import with_outcome
from waxledger.plans.crawl.links import (
    extract_card_links,
    get_search_url,
    extract_work_items,
)
from waxledger.plans.pages import site
from waxledger.plans.pages.parsing import (
    is_valid_record,
    filter_by_action,
    parse_listings,
    parse_pages,
)
from waxledger.sources import scratch, versions
from waxledger.sources.schemas import CRAWL_PAGES, FETCH_LOG
from waxledger.sources.tables import read_table, read_tables


def find_pending_work(
    pages: DataFrame, requests: DataFrame, base_url: str = site.BASE_URL
) -> DataFrame:
    """Return ``url``, ``action`` and ``n_attempts`` for each pending work item.

    Work items come from listings and earlier requests. A URL is no longer pending, for any action,
    once its page has been fetched or a request for it has ended with a non-retryable outcome.
    """
    linked_items = extract_work_items(parse_listings(pages), base_url=base_url)
    items = union_all([requests.select("url", "action"), linked_items]).distinct()
    events = union_all(
        [
            with_outcome(requests).select("url", "fetch_id", "will_retry"),
            pages.select("url", lit(False).alias("will_retry")),
        ]
    )
    url_states = events.groupBy("url").agg(
        count_distinct("fetch_id").alias("n_attempts"),
        bool_and("will_retry").alias("is_open"),
    )
    items_with_state = items.join(url_states, "url", "left").fillna(
        {"n_attempts": 0, "is_open": True}
    )
    return items_with_state.filter("is_open").drop("is_open")


def publish_resume_queue(
    spark: SparkSession, data_dir: str, queue_dir: str, base_url: str = site.BASE_URL
) -> DataFrame:
    """Publish the pending work items of the crawl in ``data_dir`` to ``queue_dir`` and return them."""
    return versions.publish(
        find_pending_work(
            *read_tables(spark, data_dir, CRAWL_PAGES, FETCH_LOG), base_url
        ),
        queue_dir,
    )


def coverage_by_search(pages: DataFrame) -> DataFrame:
    """Count each search's listings and linked record URLs, and how many of those URLs were fetched and valid."""
    parsed = parse_pages(pages, ["card_hrefs"]).withColumn("intact", is_valid_record())
    parsed = scratch.materialize(
        parsed.select("url", "action", "card_hrefs", "intact"), "page-links"
    )
    listings = filter_by_action(parsed, site.LISTING).withColumn(
        "search", get_search_url("url")
    )
    links = extract_card_links(listings, "search").select(
        "search", col("link_url").alias("url")
    )
    fetched = parsed.groupBy("url").agg(bool_or("intact").alias("intact"))
    urls = union_all(
        [
            listings.select("search", "url", lit(False).alias("is_link")),
            salted_join(links, fetched, "url", "left").withColumn("is_link", lit(True)),
        ]
    )
    return (
        urls.distinct()
        .groupBy("search")
        .agg(
            count_if(~col("is_link")).alias("n_listings"),
            count_if("is_link").alias("n_links"),
            count("intact").alias("n_fetched"),
            count_if("intact").alias("n_harvested"),
        )
    )


def crawl_resume_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the queue for resuming a stopped crawl: URLs not yet attempted or awaiting a retry.

    Requests that failed without a response or returned "not found" are not retried, so they are
    excluded.
    """
    return publish_resume_queue(spark, data_dir, scratch.new_folder(spark, "queue"))


def search_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each search's records were fetched and how many could be harvested.

    A search is the set of listings whose URLs differ only by page number. A record is counted in
    every search that lists it.
    """
    return coverage_by_search(read_table(spark, data_dir, CRAWL_PAGES))
