"""Detect drift hidden by first-write-wins merges: changed values, removed links and conflicting pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, lit, transform

from waxledger.functions import fields
from waxledger.operators.combine import union_all
from waxledger.operators.dedupe import last_per_key
from waxledger.operators.skew import salted_join
from waxledger.plans.features.labels import read_labels
from waxledger.plans.harvest import entities
from waxledger.plans.pages import site
from waxledger.plans.pages.parsing import parse_records
from waxledger.sources import scratch
from waxledger.sources.schemas import (
    ARTISTS,
    COMPOSITIONS,
    CRAWL_PAGES,
    MASTERS,
    RELEASES,
    Table,
)
from waxledger.sources.tables import read_table, read_tables

# Maps each table with non-key columns to the function that extracts its candidate rows from parsed pages.
CANDIDATE_EXTRACTORS = {
    ARTISTS: entities.artist_offers,
    MASTERS: entities.master_offers,
    RELEASES: entities.release_offers,
    COMPOSITIONS: entities.composition_offers,
}

FETCH_ORDER = ("fetched_at", "page_id")


def find_stale_values(pages: DataFrame, releases: DataFrame) -> DataFrame:
    """Return one row per release and field whose stored value differs from the release's latest valid page."""
    records = parse_records(
        pages, entities.get_required_elements([RELEASES]), [site.RELEASE]
    )
    latest = last_per_key(
        entities.release_offers(records, "fetched_at"), ["id_release"], FETCH_ORDER
    )
    value_cols = RELEASES.value_columns
    stack_args = ", ".join(
        f"'{column}', string(stored.{column}), string(page.{column})"
        for column in value_cols
    )
    return (
        releases.alias("stored")
        .join(latest.alias("page"), "id_release")
        .selectExpr(
            "id_release",
            f"stack({len(value_cols)}, {stack_args}) AS (field, stored_value, page_value)",
            "page_id",
        )
        .filter("stored_value IS DISTINCT FROM page_value")
    )


def find_stale_labels(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the stored ``labels`` missing from their release's latest valid page, with that page's ``page_id``."""
    page_labels = parse_records(pages, ["genres", "styles"], [site.RELEASE]).select(
        col("id_record").alias("id_release"),
        *[
            transform(column, lambda name: fields.remove_quotes(name)).alias(column)
            for column in ("genres", "styles")
        ],
        *FETCH_ORDER,
    )
    joined = salted_join(
        labels, last_per_key(page_labels, ["id_release"], FETCH_ORDER), "id_release"
    )
    stale_labels = joined.filter(
        "NOT array_contains(if(label_type = 'genre', genres, styles), name)"
    )
    return stale_labels.select("id_release", "label_type", "name", "page_id").distinct()


def _conflict_counts(candidates: DataFrame, table: Table) -> DataFrame:
    """Count distinct keys and keys with conflicting values for each value column, treating null as a value."""
    conflict_flags = [
        expr(
            f"min({column}) != max({column}) OR count({column}) NOT IN (0, count(*))"
        ).alias(column)
        for column in table.value_columns
    ]
    conflict_counts = [count_if(column).alias(column) for column in table.value_columns]
    counts = (
        candidates.groupBy(*table.key)
        .agg(*conflict_flags)
        .agg(count("*").alias("n_keys"), *conflict_counts)
    )
    by_column = counts.unpivot(
        "n_keys", table.value_columns, "column_name", "n_conflicts"
    )
    return by_column.select(
        lit(table.name).alias("table_name"), "column_name", "n_keys", "n_conflicts"
    )


def summarize_conflicts(pages: DataFrame) -> DataFrame:
    """Count the extracted keys (``n_keys``) and those with conflicting values (``n_conflicts``) per table and column."""
    records = parse_records(
        pages, entities.get_required_elements(CANDIDATE_EXTRACTORS)
    ).drop("url", "final_url", "fetched_at")
    records = scratch.materialize(records, "parsed-pages")
    return union_all(
        _conflict_counts(extractor(records), table)
        for table, extractor in CANDIDATE_EXTRACTORS.items()
    )


def stale_release_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stored release values that have since changed on the site. Merges never update these values."""
    return find_stale_values(*read_tables(spark, data_dir, CRAWL_PAGES, RELEASES))


def stale_release_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stored genres and styles that the site has since removed from a release. They still affect clustering."""
    return find_stale_labels(
        read_table(spark, data_dir, CRAWL_PAGES), read_labels(spark, data_dir)
    )


def harvest_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per column, the rows whose stored value depends on the order in which pages are harvested."""
    return summarize_conflicts(read_table(spark, data_dir, CRAWL_PAGES))
