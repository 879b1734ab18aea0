"""Deduplicate rows by key, within a DataFrame or against an existing table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, max_by, min_by, struct
from pyspark.sql.types import IntegralType

from waxledger.operators.key_filter import apply_bloom_filter
from waxledger.operators.sizing import GIGABYTE, fits_broadcast, scanned_bytes

# An incoming batch that scans more bytes than this has too many keys for a Bloom filter to be selective.
SMALL_OFFER_BYTES = 2 * GIGABYTE

# Maximum number of id range predicates pushed down to a scan, and the number of log-scale buckets per
# doubling used to derive them. The log scale bounds the bucket count however widely the ids are spread.
MOST_KEY_RANGES = 256
CELLS_PER_DOUBLING = 4096


def _deduplicate_by_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], agg_fn: Callable
) -> DataFrame:
    values = struct(*[column for column in df.columns if column not in key])
    return (
        df.groupBy(*key)
        .agg(agg_fn(values, struct(*order_by)).alias("chosen"))
        .select(*key, "chosen.*")
    )


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by``.

    Uses an aggregation rather than a window: partial aggregation emits one row per key from each
    task, so hot keys do not skew the shuffle.
    """
    return _deduplicate_by_key(df, key, order_by, min_by)


def last_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by ``order_by``."""
    return _deduplicate_by_key(df, key, order_by, max_by)


def filter_by_key_ranges(
    existing: DataFrame, incoming: DataFrame, column: str
) -> DataFrame:
    """Filter ``existing`` to ranges covering the incoming ids in ``column``. Rows with nearby ids may remain.

    The ranges are split at the widest gaps between incoming ids. Spark pushes the predicates down to
    the scan, which skips all other row groups and pages if the table is sorted by that id. A table
    that is small or has a non-integer key is returned unchanged.
    """
    if not isinstance(existing.schema[column].dataType, IntegralType) or fits_broadcast(
        existing.select(column)
    ):
        return existing
    bucket = expr(
        f"floor(sign({column}) * log2(abs(double({column})) + 1) * {CELLS_PER_DOUBLING})"
    )
    bounds = (
        incoming.groupBy(bucket)
        .agg(F.min(column).alias("low"), F.max(column).alias("high"))
        .toArrow()
        .sort_by("low")
    )
    if not len(bounds):
        return existing.limit(0)
    lows = bounds["low"].to_numpy()
    highs = bounds["high"].to_numpy()
    split_indices = np.sort(
        np.argsort(highs[:-1].astype(float) - lows[1:])[: MOST_KEY_RANGES - 1]
    )
    ranges = zip(
        lows[np.append(0, split_indices + 1)], highs[np.append(split_indices, -1)]
    )
    return existing.filter(
        " OR ".join(f"{column} BETWEEN {low}L AND {high}L" for low, high in ranges)
    )


def _prune_stored_keys(
    incoming: DataFrame, existing: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the existing keys, pruned with a Bloom filter if the incoming batch is much smaller."""
    existing_keys = existing.select(*key)
    incoming_bytes = scanned_bytes(incoming)
    if incoming_bytes > min(
        SMALL_OFFER_BYTES, scanned_bytes(existing) / 2
    ) or fits_broadcast(existing_keys):
        return existing_keys
    return apply_bloom_filter(existing_keys, incoming, key)


def find_new_rows(
    incoming: DataFrame, existing: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose key is not in ``existing``.

    An anti join cannot broadcast its left side, so every small batch would shuffle all existing
    keys. When the batch is small and the table is large, the table is first pruned at scan time
    to the keys that may be in the batch. Otherwise both sides are shuffled by key.
    """
    return incoming.join(
        _prune_stored_keys(incoming, existing, key), list(key), "left_anti"
    )
