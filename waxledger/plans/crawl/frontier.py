"""Replay a crawl over its fetched pages to find the reachable URLs and harvest their records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when

from waxledger.operators.combine import union_all
from waxledger.operators.graph import shortest_path_lengths
from waxledger.operators.key_filter import apply_bloom_filter
from waxledger.operators.sizing import GIGABYTE, scanned_bytes
from waxledger.operators.skew import salted_join
from waxledger.plans.crawl.links import extract_next_links, extract_work_items
from waxledger.plans.harvest import loading
from waxledger.plans.pages import site
from waxledger.plans.pages.parsing import is_valid_record, page_kind, parse_listings
from waxledger.sources import scratch
from waxledger.sources.schemas import CRAWL_PAGES
from waxledger.sources.store import Store
from waxledger.sources.tables import create_local_dataframe, read_path, read_table

# Maximum size of the reachable-URL table for which a Bloom filter is applied to the page scan.
SMALL_FRONTIER_BYTES = 2 * GIGABYTE


def expand_frontier(
    pages: DataFrame,
    start_urls: Sequence[str] | None = None,
    base_url: str = site.BASE_URL,
) -> DataFrame:
    """Return ``url``, ``action`` and ``depth`` for every work item reachable from the seed listings.

    ``start_urls`` defaults to the first page of every search. Only links on listings are followed, so
    the traversal uses next-page links alone, and the far more numerous card links are joined in once.
    """
    listings = scratch.materialize(parse_listings(pages).drop("page_id"), "listings")
    if start_urls is None:
        seeds = listings.filter(col("url").endswith(site.FIRST_PAGE_SUFFIX)).select(
            "url"
        )
    else:
        seeds = create_local_dataframe(
            pages.sparkSession, [(url,) for url in start_urls], "url string"
        )
    reachable = shortest_path_lengths(
        seeds, extract_next_links(listings, base_url).select("url", "next_url")
    ).toDF("url", "depth")
    visited = salted_join(
        listings, reachable.withColumn("depth", col("depth") + 1), "url"
    )
    linked_items = extract_work_items(visited, "depth", base_url=base_url)
    items = union_all(
        [
            seeds.withColumns({"action": lit(site.LISTING), "depth": lit(0)}),
            linked_items,
        ]
    )
    return items.groupBy("url", "action").agg(F.min("depth").alias("depth"))


def run_crawl_harvest(
    spark: SparkSession,
    pages_path: str,
    store_dir: str,
    start_urls: Sequence[str] | None = None,
    base_url: str = site.BASE_URL,
) -> DataFrame:
    """Harvest only the pages reachable from the seed listings into ``store_dir``.

    Returns each harvested record with its minimum ``page_id`` and ``depth``. HTML is never
    shuffled: a small frontier filters pages during the scan, and a large one filters them after parsing.
    """
    pages = read_path(spark, pages_path, CRAWL_PAGES)
    record_depth = F.min(when(col("action") != site.LISTING, col("depth"))).alias(
        "depth"
    )
    frontier = expand_frontier(pages, start_urls, base_url)
    reachable = scratch.materialize(
        frontier.groupBy("url").agg(record_depth), "frontier"
    )
    if scanned_bytes(reachable) <= SMALL_FRONTIER_BYTES:
        pages = apply_bloom_filter(pages, reachable, ["url"])
    parsed = salted_join(
        loading.parse_for_tables(pages), reachable, "url", keys_from=pages
    )
    # A URL reached only as a listing has no record to harvest, but its page can still be malformed.
    parsed = scratch.materialize(
        parsed.filter(isnotnull("depth") | isnotnull("reason")), "parsed-pages"
    )
    loading.insert_parsed(parsed, Store(spark, store_dir))
    records = parsed.filter(is_valid_record()).groupBy("kind", "id_record")
    return records.agg(F.min("page_id").alias("page_id"), F.min("depth").alias("depth"))


def crawl_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every URL reachable from the first page of a search, with its depth and whether it was fetched.

    Only a listing's next-page link and the master and release links on its cards are followed.
    Depth is the length of the shortest path from any first page.
    """
    pages = read_table(spark, data_dir, CRAWL_PAGES)
    fetched = pages.select("url", lit(True).alias("seen")).distinct()
    frontier = expand_frontier(pages).join(fetched, "url", "left")
    return frontier.select(
        "url", page_kind().alias("kind"), "depth", isnotnull("seen").alias("fetched")
    )


def crawl_and_harvest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traverse every search from its first page and harvest the reachable record pages into a new store.

    The resulting catalogue covers only those searches and excludes pages that were fetched for other
    reasons.
    """
    return run_crawl_harvest(
        spark, CRAWL_PAGES.path(data_dir), scratch.new_folder(spark, "store")
    )
