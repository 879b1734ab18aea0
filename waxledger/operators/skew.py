"""Salted joins for skewed data, where one key accounts for a large share of the rows.

Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a
shuffle. That excludes the most common case, a side that was just grouped or joined on the same
key, so joins on potentially hot keys are salted here instead.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from waxledger.operators.sizing import (
    MEGABYTE,
    fits_broadcast,
    scanned_bytes,
    shuffle_partitions,
)

# An input this small fits in one task, so hot key detection is skipped. The threshold is
# low because a hot key compresses well: a small file can hold many rows.
ONE_TASK_BYTES = MEGABYTE // 8

# Only this many of the most frequent keys are considered for salting. Any other key has under 0.1% of the rows.
MAX_HOT_KEYS = 1000

# A key is hot if it alone exceeds this fraction of an average shuffle partition. Its salt buckets are
# much smaller, because hashing sends several buckets to some partitions and none to others.
HOT_KEY_PARTITION_FRACTION = 1 / 2
SALT_PARTITION_FRACTION = 1 / 16

# Per-partition sketches are merged in this many tasks to avoid a single-task bottleneck.
SKETCH_GROUPS = 32


def estimate_salt_counts(rows: DataFrame, key: str) -> dict[Any, int]:
    """Estimate the number of salt buckets for each hot key.

    Keys are counted with a frequent-items sketch, which scans the column once and shuffles no input rows.
    """
    n_partitions = shuffle_partitions(rows.sparkSession)
    n_keys = min(math.ceil(n_partitions / HOT_KEY_PARTITION_FRACTION), MAX_HOT_KEYS)
    top_keys = expr(f"approx_top_k(`{key}`, {n_keys}, {3 * MAX_HOT_KEYS})").alias(
        "commonest"
    )
    groups = rows.select(key).groupBy(spark_partition_id() % SKETCH_GROUPS)
    key_counts, total_rows = Counter(), 0
    for group in groups.agg(top_keys, F.count("*").alias("n_rows")).collect():
        key_counts.update(dict(group.commonest))
        total_rows += group.n_rows
    skew_ratios = {
        value: n_partitions * count / total_rows
        for value, count in key_counts.most_common(n_keys)
    }
    return {
        value: math.ceil(ratio / SALT_PARTITION_FRACTION)
        for value, ratio in skew_ratios.items()
        if ratio > HOT_KEY_PARTITION_FRACTION
    }


def _key_columns(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def salts_by_key_hash(rows: DataFrame, key: str | Sequence[str]) -> dict[int, int]:
    """Return salt counts by hot key hash. Hashing supports composite join keys and keys of any type."""
    return estimate_salt_counts(
        rows.select(xxhash64(*_key_columns(key)).alias("key_hash")), "key_hash"
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str | Sequence[str],
    how: str = "inner",
    *,
    keys_from: DataFrame | None = None,
    find_salts: Callable[
        [DataFrame, str | Sequence[str]], dict[int, int]
    ] = salts_by_key_hash,
) -> DataFrame:
    """Compute ``rows.join(lookup, key, how)``, where ``key`` may be skewed in ``rows`` but not in ``lookup``.

    Rows with a hot key are distributed across its salts, and the matching lookup rows are replicated
    for each salt. Falls back to a plain join if there are no hot keys or Spark broadcasts the lookup.

    If ``rows`` is expensive to compute, pass its source table as ``keys_from`` to detect hot keys
    there instead. When joining the same rows repeatedly in a loop, pass
    a cached ``find_salts``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a salted {how} join would repeat unmatched lookup rows")
    join_keys = _key_columns(key)
    skip_salting = scanned_bytes(rows) <= ONE_TASK_BYTES or fits_broadcast(lookup)
    salt_counts = (
        {}
        if skip_salting
        else find_salts(rows if keys_from is None else keys_from, key)
    )
    if not salt_counts:
        return rows.join(lookup, join_keys, how)

    values_sql = ", ".join(
        f"({key_hash}L, {n_salts})" for key_hash, n_salts in salt_counts.items()
    )
    hot_keys = broadcast(
        rows.sparkSession.sql(
            f"SELECT * FROM VALUES {values_sql} AS hot(hot_hash, n_salts)"
        )
    )

    def with_n_salts(df: DataFrame) -> DataFrame:
        return df.join(
            hot_keys, xxhash64(*join_keys) == col("hot_hash"), "left"
        ).fillna({"n_salts": 1})

    # The partition ID spreads exact duplicates. Salts do not depend on row order, so task retries reproduce them.
    salt = when(
        col("n_salts") > 1, pmod(F.hash(*rows.columns, spark_partition_id()), "n_salts")
    ).otherwise(0)
    all_salts = explode(sequence(lit(0), col("n_salts") - 1))
    salted = with_n_salts(rows).select(*rows.columns, salt.alias("salt"))
    replicated_lookup = with_n_salts(lookup).select(
        *lookup.columns, all_salts.alias("salt")
    )
    return salted.join(replicated_lookup, [*join_keys, "salt"], how).drop("salt")
