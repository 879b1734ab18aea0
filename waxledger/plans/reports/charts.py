"""Publish the standard reports as series that any charting tool can plot directly."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import asc_nulls_first, col, lit, row_number

from waxledger.functions import classes
from waxledger.operators.combine import union_all
from waxledger.plans.reports import standard
from waxledger.sources import scratch, versions
from waxledger.sources.schemas import COMPOSITIONS, MASTER_GENRES, MASTERS, Table
from waxledger.sources.tables import read_catalog


@dataclass(frozen=True)
class Summary:
    """An aggregation producing labels and values, its input tables, and its sort key. Labels break ties."""

    compute: Callable[..., DataFrame]
    tables: tuple[Table, ...]
    rank: Callable[[], Column] = lambda: lit(0)


DECADES = Summary(standard.decade_counts, (MASTERS,))
LEADING_GENRES = Summary(
    standard.leading_genres, (MASTERS, MASTER_GENRES), lambda: -col("n_masters")
)
LENGTHS = Summary(
    standard.length_counts,
    (COMPOSITIONS,),
    lambda: standard.length_class_rank("category"),
)
SCRIPTS = Summary(standard.script_summary, (COMPOSITIONS,))
GENRE_COUNTS = Summary(standard.genre_count_summary, (MASTERS, MASTER_GENRES))

# Each report charts one column of a summary.
REPORTS = {
    "masters_per_decade": (DECADES, "n_masters"),
    "top_master_genres": (LEADING_GENRES, "n_masters"),
    "composition_length_classes": (LENGTHS, "n_compositions"),
    "composition_script_share": (SCRIPTS, "pct"),
    "composition_script_counts": (SCRIPTS, "n_compositions"),
    "master_genre_count_classes": (GENRE_COUNTS, "n_masters"),
    "master_genre_count_share": (GENRE_COUNTS, "pct"),
}
ALL_REPORTS = tuple(REPORTS)
DEFAULT_REPORT = "master_genre_count_share"


def _columns_by_summary(names: Iterable[str]) -> dict[Summary, dict[str, str]]:
    """Group the given reports by summary, mapping each report name to its value column."""
    columns = defaultdict(dict)
    for name in names:
        summary, column = REPORTS[name]
        columns[summary][name] = column
    return columns


def get_required_tables(names: Iterable[str] = ALL_REPORTS) -> list[Table]:
    """Return the distinct input tables of the given reports."""
    return list(
        dict.fromkeys(
            table for summary in _columns_by_summary(names) for table in summary.tables
        )
    )


def report_points(
    catalog: Mapping[Table, DataFrame], names: Iterable[str] = ALL_REPORTS
) -> DataFrame:
    """Return the given reports in long format: ``report``, ``label``, ``value`` and ``rank``.

    Each summary is computed once, even if several reports share it.
    """

    def unpivot_summary(summary: Summary, columns: dict[str, str]) -> DataFrame:
        df = summary.compute(*[catalog[table] for table in summary.tables])
        values = [
            col(column).cast("decimal(20,2)").alias(name)
            for name, column in columns.items()
        ]
        wide = df.select(
            col(df.columns[0]).alias("label"),
            summary.rank().cast("bigint").alias("rank"),
            *values,
        )
        return wide.unpivot(["label", "rank"], list(columns), "report", "value")

    return union_all(
        unpivot_summary(summary, columns)
        for summary, columns in _columns_by_summary(names).items()
    )


def chart_series(points: DataFrame) -> DataFrame:
    """Add an axis position and display text to each point.

    The window runs over one row per chart point, never over raw catalogue rows.
    """
    position = (
        row_number().over(
            Window.partitionBy("report").orderBy("rank", asc_nulls_first("label"))
        )
        - 1
    )
    value_text = col("value").cast("string").alias("value_text")
    return points.select(
        "report", position.alias("position"), "label", "value", value_text
    )


def run_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    names: Sequence[str] = ALL_REPORTS,
    *,
    fold_case: bool = False,
) -> DataFrame:
    """Run reports by name, publish their series to ``output_dir`` partitioned by report, and return them.

    With ``fold_case``, genres that differ only in case or trailing spaces count as one.
    """
    unknown = [name for name in names if name not in REPORTS]
    if unknown or not names:
        raise ValueError(f"unknown reports {unknown}; choose from {', '.join(REPORTS)}")
    catalog = read_catalog(spark, data_dir, get_required_tables(names))
    if fold_case and MASTER_GENRES in catalog:
        catalog[MASTER_GENRES] = catalog[MASTER_GENRES].withColumn(
            "genre_name", classes.normalize_name("genre_name")
        )
    series = chart_series(report_points(catalog, names))
    return versions.publish(series, output_dir, partition_by=["report"])


def chart_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all seven standard reports and write each as a chart-ready series."""
    return run_reports(spark, data_dir, scratch.new_folder(spark, "charts"))
