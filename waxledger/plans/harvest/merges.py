"""Merge a new crawl into individual stored tables, and find releases missing from both."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_distinct,
    explode,
    isnotnull,
    isnull,
    lit,
    transform,
    when,
)

from waxledger.functions import fields
from waxledger.operators.combine import union_all
from waxledger.plans.harvest.extraction import extract_table
from waxledger.plans.harvest.loading import deduplicate_links
from waxledger.plans.pages import site
from waxledger.plans.pages.parsing import parse_records
from waxledger.sources import scratch
from waxledger.sources.schemas import (
    CRAWL_PAGES,
    CREDITS,
    FLAG,
    MASTER_RELEASES,
    RELEASES,
    Table,
)
from waxledger.sources.store import Store
from waxledger.sources.tables import read_table, read_tables


class MergeTarget:
    """Target table of an insert-only merge, with an ``inserted`` flag distinguishing new rows from copied ones."""

    def __init__(self, store: Store, table: Table):
        self._store = store
        self._table = table
        self._flagged = table.with_columns(inserted=FLAG)

    def start_from(self, existing_rows: DataFrame) -> None:
        """Seed the target with the rows of the existing table."""
        deduplicated_rows = deduplicate_links(existing_rows, self._table)
        self._store.insert_absent(
            self._flagged, deduplicated_rows.withColumn("inserted", lit(False))
        )

    def merge(self, pages: DataFrame) -> None:
        """Extract rows from raw pages and insert those whose keys are not already in the target."""
        incoming_rows = extract_table(pages, self._table)
        self._store.insert_absent(
            self._flagged, incoming_rows.withColumn("inserted", lit(True))
        )

    def read(self) -> DataFrame:
        """Return the current contents of the target table."""
        return self._store.read(self._flagged)


def find_missing_editions(
    pages: DataFrame, master_releases: DataFrame, releases: DataFrame
) -> DataFrame:
    """Find releases that are referenced by a master but have neither a stored row nor a valid page.

    Master-release links are unioned with the available releases, which have a null ``id_master``.
    A single aggregation then replaces two anti joins and a second parse.
    """
    is_master = col("action") == site.MASTER
    linked_release_ids = when(
        is_master, transform("version_hrefs", lambda href: fields.trailing_id(href))
    )
    crawled_refs = parse_records(pages, ["version_hrefs"]).select(
        when(is_master, col("id_record")).alias("id_master"),
        explode(linked_release_ids.otherwise(array("id_record"))).alias("id_release"),
    )
    release_refs = union_all(
        [
            master_releases,
            crawled_refs.filter(isnotnull("id_release")),
            releases.select("id_release"),
        ]
    )
    release_stats = release_refs.groupBy("id_release").agg(
        count_distinct("id_master").alias("n_masters"),
        F.min("id_master").alias("first_master"),
        bool_or(isnull("id_master")).alias("is_held"),
    )
    return release_stats.filter(~col("is_held")).drop("is_held")


def _merge_into_copy(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    target = MergeTarget(Store(spark, scratch.new_folder(spark, "merge")), table)
    target.start_from(read_table(spark, data_dir, table))
    target.merge(read_table(spark, data_dir, CRAWL_PAGES))
    return target.read()


def merge_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new releases into a copy of the stored table. Existing values, including nulls, are never updated."""
    return _merge_into_copy(spark, data_dir, RELEASES)


def merge_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new credits into a copy of the stored table. Credits removed from their source page are retained."""
    return _merge_into_copy(spark, data_dir, CREDITS)


def missing_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """List releases known only from master-release links, as targets for the next crawl."""
    return find_missing_editions(
        *read_tables(spark, data_dir, CRAWL_PAGES, MASTER_RELEASES, RELEASES)
    )
