"""Detect record redirects and pagination gaps or loops in a crawl."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, isnull, regexp_extract, when

from waxledger.functions import fields
from waxledger.operators.skew import salted_join
from waxledger.plans.crawl.links import extract_next_links, get_search_url
from waxledger.plans.pages import site
from waxledger.plans.pages.parsing import (
    RECORD_ACTIONS,
    filter_by_action,
    parse_listings,
    with_route,
)
from waxledger.sources import scratch
from waxledger.sources.schemas import CRAWL_PAGES
from waxledger.sources.tables import read_table


def find_redirects(pages: DataFrame) -> DataFrame:
    """Return the page count and latest fetch time per ``kind`` and mismatched ``id_requested``/``id_record`` pair."""
    routed = with_route(
        filter_by_action(pages, *RECORD_ACTIONS).filter("url != final_url")
    )
    redirected = routed.withColumn("id_requested", fields.record_id("url")).filter(
        "id_requested != id_record"
    )
    return redirected.groupBy("kind", "id_requested", "id_record").agg(
        count_distinct("page_id").alias("n_pages"), F.max("fetched_at").alias("last_at")
    )


def _page_number(url_col: str) -> Column:
    return regexp_extract(url_col, site.PAGE_SUFFIX_PATTERN, 1).try_cast("bigint")


def find_pagination_breaks(pages: DataFrame) -> DataFrame:
    """Return ``url``, ``next_url`` and ``problem`` for each broken next-page link.

    The problem is ``loop`` if the link points to the same or an earlier page of its search.
    Otherwise it is ``gap`` if the target listing was not fetched.
    """
    links = scratch.materialize(
        extract_next_links(parse_listings(pages)).select("url", "next_url").distinct(),
        "next-links",
    )
    fetched = (
        filter_by_action(pages, site.LISTING)
        .selectExpr("url AS next_url", "true AS received")
        .distinct()
    )
    is_loop = (get_search_url("next_url") == get_search_url("url")) & (
        _page_number("next_url") <= _page_number("url")
    )
    problem = when(is_loop, "loop").when(isnull("received"), "gap").alias("problem")
    return (
        salted_join(links, fetched, "next_url", "left")
        .select("url", "next_url", problem)
        .dropna()
    )


def record_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the master and release IDs that redirect to a different record.

    A harvest stores a redirected page under its final ID, so links to the requested ID remain orphaned.
    """
    return find_redirects(read_table(spark, data_dir, CRAWL_PAGES))


def listing_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pagination gaps and loops, which prevent the crawl from reaching a search's later pages."""
    return find_pagination_breaks(read_table(spark, data_dir, CRAWL_PAGES))
