"""Integrity checks for stored tables: row counts, nulls, duplicates and orphaned foreign keys."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, inline, lit

from waxledger.operators.combine import union_all
from waxledger.sources.schemas import ARTISTS, COMPOSITIONS, MASTERS, RELEASES, Table
from waxledger.sources.tables import read_catalog

# The parent table referenced by each ID column.
PARENT_TABLE_BY_ID = {
    table.key[0]: table for table in (ARTISTS, MASTERS, RELEASES, COMPOSITIONS)
}


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Return row, duplicate row, null and distinct counts for each column, using one scan and one shuffle.

    Grouping sets aggregate by the full row and by each column at once. Partial aggregation collapses
    duplicate values before the shuffle, and later steps only count the groups.
    """
    columns = df.columns
    # A grouping ID sets one bit per column excluded from its grouping set; the first column is the highest bit.
    full_row_id = 0
    all_excluded_id = (1 << len(columns)) - 1
    grouping_ids = {
        name: all_excluded_id - (1 << bit) for bit, name in enumerate(reversed(columns))
    }
    grouping_sets = dict.fromkeys([tuple(columns), *[(name,) for name in columns]])
    group_counts = df.groupingSets(list(grouping_sets), *columns).agg(
        F.grouping_id().alias("grouping"), count("*").alias("copies")
    )

    def build_sum_expr(
        value_expr: str, grouping_id: int, condition: str = "true"
    ) -> str:
        return f"coalesce(sum({value_expr}) FILTER (WHERE grouping = {grouping_id} AND {condition}), 0)"

    def build_stats_expr(name: str) -> str:
        n_null = build_sum_expr("copies", grouping_ids[name], f"`{name}` IS NULL")
        n_distinct = build_sum_expr("1", grouping_ids[name], f"`{name}` IS NOT NULL")
        return (
            f"('{name}' AS column_name, {n_null} AS n_null, {n_distinct} AS n_distinct)"
        )

    totals = group_counts.selectExpr(
        f"{build_sum_expr('copies', full_row_id)} AS n_rows",
        f"{build_sum_expr('copies - 1', full_row_id)} AS n_repeated",
        f"array({', '.join(map(build_stats_expr, columns))}) AS columns",
    )
    profile = totals.select(
        lit(table_name).alias("table_name"), "n_rows", "n_repeated", inline("columns")
    )
    return profile.select(
        "table_name", "column_name", "n_rows", "n_repeated", "n_null", "n_distinct"
    )


def get_foreign_keys(table: Table) -> list[str]:
    """Return the ID columns of a table that reference another table."""
    return [
        column
        for column in table.columns
        if PARENT_TABLE_BY_ID.get(column, table) != table
    ]


def count_dangling_ids(catalog: Mapping[Table, DataFrame]) -> DataFrame:
    """Count orphaned references for each foreign key column, using one scan per table and no joins.

    Primary and foreign keys are unpivoted to one row per occurrence. One aggregation counts each ID by
    table, which collapses hot keys before the shuffle. An ID is missing if it is absent from its parent table.
    """

    def unpivot_ids(table: Table) -> DataFrame:
        stack_args = [
            f"'{name}', {name}, {PARENT_TABLE_BY_ID[name] == table}"
            for name in table.columns
            if name in PARENT_TABLE_BY_ID
        ]
        stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, id, is_own)"
        return catalog[table].selectExpr(f"'{table.name}' AS table_name", stack_expr)

    def build_stats_expr(table: str, column: str) -> str:
        ref_count = f"if(column_name = '{column}', {table}, 0)"
        return (
            f"('{table}' AS table_name, '{column}' AS column_name, coalesce(sum({ref_count}), 0) AS n_rows,"
            f" coalesce(sum(if(stored, 0, {ref_count})), 0) AS n_orphan_rows,"
            f" count_if({ref_count} > 0 AND NOT stored) AS n_missing_ids)"
        )

    counts_by_table = [
        count_if(col("table_name") == table.name).alias(table.name) for table in catalog
    ]
    grouped_ids = union_all(map(unpivot_ids, catalog)).groupBy("column_name", "id")
    stats_sql = ", ".join(
        build_stats_expr(table.name, column)
        for table in catalog
        for column in get_foreign_keys(table)
    )
    totals = grouped_ids.agg(
        bool_or("is_own").alias("stored"), *counts_by_table
    ).selectExpr(f"array({stats_sql}) AS audit")
    return totals.select(inline("audit"))


def catalog_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the stored catalogue, failing if a table does not match its schema."""
    return union_all(
        profile_columns(df, table.name)
        for table, df in read_catalog(spark, data_dir).items()
    )


def catalog_orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan rows that reference an artist, master, release or composition lost in a failed write."""
    return count_dangling_ids(read_catalog(spark, data_dir))
