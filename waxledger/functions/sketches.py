"""Approximate distinct counts in fixed memory using HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg

# 2**14 HyperLogLog registers give a standard error of 0.8%, so a 5% error is about six standard deviations.
LOG2_REGISTERS = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate a column into a sketch. Merge with ``hll_union_agg`` and read with ``hll_sketch_estimate``."""
    return hll_sketch_agg(column, LOG2_REGISTERS)
