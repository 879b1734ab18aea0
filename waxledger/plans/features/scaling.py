"""Scale year and rating to [0, 1], the range of the binary label features, so that no feature dominates."""

from __future__ import annotations

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from waxledger.functions.numbers import exact_quotient
from waxledger.sources.schemas import RELEASES
from waxledger.sources.tables import read_table

MAX_RATING = 5
DECIMAL_PLACES = 6

# Sentinel for missing values. It lies well outside [0, 1], so the affected releases cluster separately.
MISSING = -1


class YearBounds(NamedTuple):
    """Year bounds for min-max scaling. Both are None if no release has a year."""

    lowest: int | None
    highest: int | None

    @classmethod
    def of(cls, releases: DataFrame) -> YearBounds:
        """Compute the minimum and maximum release year, including outliers."""
        return cls(*releases.agg(F.min("year"), F.max("year")).first())


def scale_numeric_features(releases: DataFrame, bounds: YearBounds) -> DataFrame:
    """Add ``year_scaled`` and ``rating_scaled``, exact to six decimal places.

    Years outside the bounds are not clipped. If the bounds are equal, all years are treated as missing.
    """
    min_year, max_year = (lit(year).cast("bigint") for year in bounds)
    scaled = {
        "year_scaled": exact_quotient(
            col("year") - min_year, max_year - min_year, DECIMAL_PLACES
        ),
        "rating_scaled": col("rating") * lit(Decimal(1) / MAX_RATING),
    }
    return releases.withColumns(
        {name: coalesce(value, lit(MISSING)) for name, value in scaled.items()}
    )


def scaled_columns() -> list:
    """Return the scaled year and rating columns, cast to the decimal type used in feature tables."""
    return [
        col(name).cast(f"decimal(10,{DECIMAL_PLACES})")
        for name in ("year_scaled", "rating_scaled")
    ]


def release_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scaled year and rating of every release, along with the year bounds used.

    Years are min-max scaled, so a single mistyped year compresses all others into a narrow
    range. The bounds are included to expose such outliers.
    """
    releases = read_table(spark, data_dir, RELEASES)
    bounds = YearBounds.of(releases)
    bound_cols = [
        lit(year).cast("int").alias(name)
        for name, year in zip(("min_year", "max_year"), bounds)
    ]
    return scale_numeric_features(releases, bounds).select(
        "id_release", *scaled_columns(), *bound_cols
    )
