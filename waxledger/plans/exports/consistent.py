"""Export a copy of the catalogue that satisfies primary key and foreign key constraints."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from waxledger.operators.combine import map_concurrently
from waxledger.operators.skew import salted_join
from waxledger.plans.audits.integrity import PARENT_TABLE_BY_ID, get_foreign_keys
from waxledger.sources import scratch, versions
from waxledger.sources.schemas import Table
from waxledger.sources.tables import create_local_dataframe, read_catalog

SUMMARY_SCHEMA = "table_name string, n_rows long, n_repeated long, n_orphaned long, n_cascaded long, n_published long"
IS_ACCEPTED = "size(not_stored) + size(not_published) = 0"


def check_referential_integrity(
    df: DataFrame, table: Table, checked_tables: Mapping[Table, DataFrame]
) -> DataFrame:
    """Return the distinct rows with a ``copies`` count and the foreign keys that are ``not_stored`` or ``not_published``.

    ``checked_tables`` must contain this function's output for every parent table.
    """
    if table.value_columns:
        result = df.withColumn("copies", lit(1))
    else:
        result = df.groupBy(table.columns).agg(count("*").alias("copies"))
    for column in get_foreign_keys(table):
        parent_status = checked_tables[PARENT_TABLE_BY_ID[column]].selectExpr(
            column, f"{IS_ACCEPTED} AS {column}_accepted"
        )
        result = salted_join(result, parent_status, column, "left", keys_from=df)

    def build_violations_expr(predicate: str) -> str:
        elements = ", ".join(
            f"if({column}_accepted {predicate}, '{column}', NULL)"
            for column in get_foreign_keys(table)
        )
        return f"array_compact(cast(array({elements}) AS array<string>))"

    return result.selectExpr(
        *table.columns,
        "copies",
        f"{build_violations_expr('IS NULL')} AS not_stored",
        f"{build_violations_expr('IS FALSE')} AS not_published",
    )


def run_publication(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Publish the rows in ``data_dir`` whose parent rows are all published too, and count the excluded rows.

    The new version in ``output_dir`` is a data directory. Its ``rejected`` subdirectory holds the remaining rows,
    deduplicated, with their foreign key violations. Tables are checked in batches in dependency order.
    """
    catalog = read_catalog(spark, data_dir)
    checked_tables = {}
    summary = []
    with versions.new_version(spark, output_dir) as version, scratch.workspace(
        spark, "judged-rows"
    ) as workspace:

        def publish_table(table: Table) -> tuple:
            df = checked_tables[table] = workspace.materialize(
                check_referential_integrity(catalog[table], table, checked_tables)
            )
            df.filter(IS_ACCEPTED).select(table.columns).write.parquet(
                table.path(version)
            )
            df.filter(f"NOT ({IS_ACCEPTED})").drop("copies").write.parquet(
                table.path(f"{version}/rejected")
            )
            counts = df.selectExpr(
                "coalesce(sum(copies), 0)",
                "coalesce(sum(copies - 1), 0)",
                "count_if(size(not_stored) > 0)",
                "count_if(size(not_stored) = 0 AND size(not_published) > 0)",
            )
            return (
                table.name,
                *counts.first(),
                spark.read.schema(table.schema).parquet(table.path(version)).count(),
            )

        while pending := [table for table in catalog if table not in checked_tables]:
            ready = [
                table
                for table in pending
                if all(
                    PARENT_TABLE_BY_ID[column] in checked_tables
                    for column in get_foreign_keys(table)
                )
            ]
            summary += map_concurrently(spark, publish_table, ready)
    return create_local_dataframe(spark, summary, SUMMARY_SCHEMA)


def publish_consistent_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the catalogue without duplicates or dangling references, and count the rows dropped per table.

    A row is orphaned if it references an ID that is not stored. It is cascaded if all its parent rows
    exist but at least one was rejected, such as a link to a release whose artist is missing.
    """
    return run_publication(spark, data_dir, scratch.new_folder(spark, "published"))
