"""Division helpers with exact rounding, so results do not depend on floating-point error or row order."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    lit,
    nullif,
    try_divide,
    when,
)


def exact_quotient(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide an integer by a positive integer, rounding half away from zero. A zero denominator returns null."""
    doubled = numerator.cast("bigint") * (2 * 10**scale)
    adjusted_numerator = when(numerator < 0, doubled - denominator).otherwise(
        doubled + denominator
    )
    unscaled_value = call_function(
        "div", adjusted_numerator, nullif(denominator.cast("bigint") * 2, lit(0))
    )
    return unscaled_value * lit(Decimal(1).scaleb(-scale))


def percent(part: str, total: str) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to two decimal places."""
    return exact_quotient(col(part) * 100, col(total), 2).cast("decimal(5,2)")


def exact_mean(column: str) -> Column:
    """Return the mean of a decimal column as a double. ``avg`` would round it to six decimal places."""
    return try_divide(
        F.sum(col(column).cast("decimal(20,2)")).cast("double"), count(column)
    )
