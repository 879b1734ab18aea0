"""Partition raw pages by kind and quarantine invalid pages."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from waxledger.plans.pages.parsing import parse_pages, quarantine_rows, with_route
from waxledger.sources import scratch
from waxledger.sources.schemas import CRAWL_PAGES, ID, QUARANTINE, TEXT
from waxledger.sources.store import Store
from waxledger.sources.tables import read_table

# Full pages partitioned by kind, so that reading one kind prunes the other partitions.
ROUTED_PAGES = replace(
    CRAWL_PAGES.with_columns(id_record=ID, kind=TEXT),
    name="routed_pages",
    partition_by=("kind",),
    is_wide=True,
)


def write_partitioned_by_kind(pages: DataFrame, store: Store) -> DataFrame:
    """Insert new pages, partitioned by kind, and return all stored pages."""
    store.insert_absent(ROUTED_PAGES, with_route(pages))
    return store.read(ROUTED_PAGES)


def quarantine_invalid_pages(pages: DataFrame, store: Store) -> DataFrame:
    """Record each invalid page once, with its reason, and return the full quarantine table."""
    store.insert_absent(QUARANTINE, quarantine_rows(parse_pages(pages)))
    return store.read(QUARANTINE)


def route_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify raw pages as listing, master, release or unknown, and extract record ids.

    The kind is determined by the request's action, never by the page's URL or content.
    """
    store = Store(spark, scratch.new_folder(spark, "routed"))
    return write_partitioned_by_kind(
        read_table(spark, data_dir, CRAWL_PAGES), store
    ).select("page_id", "kind", "id_record")


def page_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pages that cannot be harvested, each with its first validation failure.

    The reasons are ``unknown_kind``, ``empty_page`` and, for masters and releases, ``no_id``,
    ``bad_title`` and ``no_artist``. These pages are candidates for refetching.
    """
    store = Store(spark, scratch.new_folder(spark, "quarantine"))
    return quarantine_invalid_pages(read_table(spark, data_dir, CRAWL_PAGES), store)
