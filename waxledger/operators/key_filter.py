"""Prefilter a large table by another table's keys at scan time, without shuffling it.

The keys are aggregated into a Bloom filter stored as a DataFrame of 64-bit words. It has at most
``2 ** WORD_BITS`` rows regardless of the key count, so it is always safe to broadcast. More keys
only raise the false positive rate, to about 5% at twenty million keys. There are no false
negatives, and callers remove the false positives with an exact join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, bitwise_not, broadcast, col, expr

WORD_BITS = 21


def _bloom_word_and_mask(key: Sequence[str]) -> tuple[Column, Column]:
    """Return a key's word index, from the high bits of its hash, and its three-bit mask, from the low bits."""
    hash_sql = f"xxhash64({', '.join(f'`{column}`' for column in key)})"
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    return expr(f"shiftrightunsigned({hash_sql}, {64 - WORD_BITS})"), expr(mask_sql)


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return all rows whose ``key`` occurs in ``keys_df``, plus possible false positives."""
    word_index, mask = _bloom_word_and_mask(key)
    bloom_filter = keys_df.groupBy(word_index.alias("filter_word")).agg(
        bit_or(mask).alias("filter_bits")
    )
    has_all_bits = (word_index == col("filter_word")) & (
        mask.bitwiseAND(bitwise_not("filter_bits")) == 0
    )
    return df.join(broadcast(bloom_filter), has_all_bits, "left_semi")
