"""Count, rank and number rows without shuffling a large group into a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    floor,
    inline,
    lit,
    log2,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from waxledger.operators.combine import union_all
from waxledger.sources import scratch
from waxledger.sources.tables import create_local_dataframe


def count_tables(
    tables: Mapping[str, DataFrame], count_col: str = "n_rows"
) -> DataFrame:
    """Return ``table_name`` and the row count of each table, including empty ones, counted in one stage."""
    spark = next(iter(tables.values())).sparkSession
    zero_counts = create_local_dataframe(
        spark, [(name, 0) for name in tables], "table_name string, one int"
    )
    tagged_dfs = [
        table.selectExpr(f"'{name}' AS table_name", "1 AS one")
        for name, table in tables.items()
    ]
    return (
        union_all([zero_counts, *tagged_dfs])
        .groupBy("table_name")
        .agg(F.sum("one").alias(count_col))
    )


def count_classes(
    df: DataFrame,
    column: str,
    classes: Sequence[str | None],
    count_col: str,
    *,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return the row count of each class that occurs, along with the ``total`` of its ``by`` group.

    ``classes`` lists the values of ``column`` to report; None matches null. Rows with any other
    value only count towards the total. If ``weight`` is given, rows are weighted by that column.
    Counts and total come from one aggregation, so proportions need neither a second scan nor a join.
    """
    value = col(column)
    row_weight = col(weight) if weight else lit(1)

    def count_class(label: str | None) -> Column:
        count = F.sum(when(value.eqNullSafe(label), row_weight))
        return struct(lit(label).cast("string").alias(column), count.alias(count_col))

    agg_df = df.groupBy(*by).agg(
        array(*map(count_class, classes)).alias("counts"),
        F.sum(row_weight).alias("total"),
    )
    return agg_df.select(*by, inline("counts"), "total").filter(col(count_col) > 0)


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their 1-based rank in ``place``.

    Spark applies the limit within each task before the shuffle, so large groups do not cause skew.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= n)


def top_n_candidates(df: DataFrame, score_col: str, n: int) -> DataFrame:
    """Prefilter to the top ``n`` rows by a positive score, plus some within a factor of two of the cutoff.

    A sort with a limit sends ``n`` rows from every partition to one task. Building a log2 histogram
    of the scores first gives a threshold that prunes rows which cannot be in the top ``n``.
    """
    log2_bucket = floor(log2(score_col))
    cumulative_count = 0
    for bucket, count in sorted(
        df.groupBy(log2_bucket).count().collect(), reverse=True
    ):
        cumulative_count += count
        if cumulative_count >= n:
            return df.filter(log2_bucket >= bucket)
    return df


def running_totals(
    histogram: DataFrame, group_col: str, value_col: str, count_col: str
) -> DataFrame:
    """Add ``up_to``, each group's cumulative sum of ``count_col`` ordered by ``value_col``, and its ``total``.

    ``value_col`` must be an int column that is unique within each group. Its high and low 16 bits are handled
    by separate windows, so no window partition exceeds 65,536 rows regardless of group size.
    """
    df = histogram.withColumn("block", shiftright(value_col, 16))
    block_totals = df.groupBy(group_col, "block").agg(
        F.sum(count_col).alias("in_block")
    )
    group_window = Window.partitionBy(group_col)
    block_offsets = block_totals.select(
        group_col,
        "block",
        (F.sum("in_block").over(group_window.orderBy("block")) - col("in_block")).alias(
            "before"
        ),
        F.sum("in_block").over(group_window).alias("total"),
    )
    running_sum = col("before") + F.sum(count_col).over(
        Window.partitionBy(group_col, "block").orderBy(value_col)
    )
    return df.join(block_offsets, [group_col, "block"]).select(
        *histogram.columns, running_sum.alias("up_to"), "total"
    )


def number_rows(df: DataFrame, order_by: str, index_col: str) -> DataFrame:
    """Add a consecutive 0-based row index, ordered by the unique column ``order_by``.

    Rows are range-partitioned and numbered within each partition. Only the partition sizes are
    collected to the driver, to compute each partition's offset.
    """
    ranges = scratch.materialize(
        df.repartitionByRange(order_by).withColumn("part", spark_partition_id()),
        "ranges",
    )
    partition_sizes = dict(sorted(ranges.groupBy("part").count().collect()))
    offsets = zip(partition_sizes, accumulate(partition_sizes.values(), initial=0))
    offsets_df = create_local_dataframe(
        df.sparkSession, offsets, "part int, start bigint"
    )
    row_idx = row_number().over(Window.partitionBy("part").orderBy(order_by)) - 1
    return ranges.join(broadcast(offsets_df), "part").select(
        *df.columns, (col("start") + row_idx).alias(index_col)
    )
