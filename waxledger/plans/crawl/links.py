"""Extract next-page and record links from listing pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_prepend,
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    posexplode,
    regexp_replace,
    when,
)

from waxledger.plans.pages import site
from waxledger.plans.pages.parsing import page_kind, parse_listings
from waxledger.sources.schemas import CRAWL_PAGES
from waxledger.sources.tables import read_table


def absolute_url(href: Column | str, base_url: str = site.BASE_URL) -> Column:
    """Build an absolute URL from ``href``, preserving its query string and fragment."""
    return concat(lit(base_url.rstrip("/")), href)


def get_search_url(url_col: str) -> Column:
    """Strip the page number from a listing URL to identify the search it belongs to."""
    return regexp_replace(url_col, site.PAGE_SUFFIX_PATTERN, "")


def record_action(url_col: str) -> Column:
    """Return the crawl action for a master or release URL, or null for other URLs such as labels and artists."""
    return coalesce(
        *[
            when(col(url_col).contains(segment), action)
            for action, segment in site.RECORD_URL_SEGMENTS.items()
        ]
    )


def extract_next_links(listings: DataFrame, base_url: str = site.BASE_URL) -> DataFrame:
    """Filter parsed listings to those with a next page and add ``next_url``."""
    return listings.filter(isnotnull("next_href")).withColumn(
        "next_url", absolute_url("next_href", base_url)
    )


def extract_card_links(listings: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return ``passthrough_cols``, ``position``, ``link_url`` and ``action`` for each card that links to a record.

    Positions are assigned before filtering, so dropped cards still count towards them.
    """
    cards = listings.select(
        *passthrough_cols, posexplode("card_hrefs").alias("position", "href")
    )
    links = cards.select(
        *passthrough_cols, "position", absolute_url("href").alias("link_url")
    )
    return links.withColumn("action", record_action("link_url")).filter(
        isnotnull("action")
    )


def extract_work_items(
    listings: DataFrame, *passthrough_cols: str, base_url: str = site.BASE_URL
) -> DataFrame:
    """Return ``url`` and ``action`` for every crawlable link in the parsed listings, including duplicates."""
    hrefs = array_prepend("card_hrefs", col("next_href"))
    links = listings.select(
        *passthrough_cols, posexplode(hrefs).alias("position", "href")
    )
    links = links.withColumn("url", absolute_url("href", base_url))
    action = when(col("position") == 0, site.LISTING).otherwise(record_action("url"))
    return links.select(*passthrough_cols, "url", action.alias("action")).dropna(
        subset=["url", "action"]
    )


def listing_next_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the next-page link of each fetched listing, including links that form a loop."""
    listings = parse_listings(read_table(spark, data_dir, CRAWL_PAGES))
    return extract_next_links(listings).select("page_id", "url", "next_url").distinct()


def listing_card_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the master and release URLs on the result cards of each fetched listing."""
    links = extract_card_links(
        parse_listings(read_table(spark, data_dir, CRAWL_PAGES)), "page_id"
    )
    return links.select(
        "page_id", "position", "link_url", page_kind().alias("kind")
    ).distinct()
