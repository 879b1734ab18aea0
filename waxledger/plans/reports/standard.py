"""The seven standard reports.

They are derived from five summaries, each of which takes its input tables and returns a label column
followed by value columns. The named queries at the end of the module run them on a data folder.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_distinct,
    desc,
    lit,
    when,
)

from waxledger.functions import classes
from waxledger.functions.numbers import percent
from waxledger.operators.counting import count_classes
from waxledger.operators.skew import salted_join
from waxledger.sources.schemas import COMPOSITIONS, MASTER_GENRES, MASTERS
from waxledger.sources.tables import read_table, read_tables

TOP_GENRES = 6


def decade_counts(masters: DataFrame, width: int = 10) -> DataFrame:
    """Count masters in buckets of ``width`` years, returning ``decade`` and ``n_masters``."""
    return masters.groupBy(classes.decade("year", width).alias("decade")).agg(
        count("*").alias("n_masters")
    )


def leading_genres(
    masters: DataFrame, master_genres: DataFrame, n: int = TOP_GENRES
) -> DataFrame:
    """Return ``genre`` and ``n_masters`` for the top ``n`` genres by number of stored masters."""
    links = salted_join(
        master_genres, masters.select("id_master"), "id_master", "left_semi"
    )
    counts = links.groupBy(col("genre_name").alias("genre")).agg(
        count_distinct("id_master").alias("n_masters")
    )
    return counts.orderBy(desc("n_masters"), "genre").limit(n)


def length_counts(
    compositions: DataFrame, bounds: Mapping[str, int | None] = classes.LENGTH_BUCKETS
) -> DataFrame:
    """Return ``n_compositions`` per length ``category``, ignoring nulls. ``bounds`` holds inclusive upper bounds."""
    with_length = compositions.filter(col("length").isNotNull())
    category = classes.bucketize("length", bounds).alias("category")
    return with_length.groupBy(category).agg(count("*").alias("n_compositions"))


def length_class_rank(category: str) -> Column:
    """Return a sort key that orders length buckets from shortest to longest."""
    return array_position(lit(list(classes.LENGTH_BUCKETS)), col(category))


def script_summary(
    compositions: DataFrame, pattern: str = classes.GREEK_OR_CYRILLIC_PATTERN
) -> DataFrame:
    """Return ``n_compositions`` and ``pct`` per script ``kind``. Names matching ``pattern`` count as Cyrillic."""
    kinds = compositions.select(classes.script_kind("name", pattern).alias("kind"))
    counts = count_classes(kinds, "kind", classes.SCRIPT_KINDS, "n_compositions")
    return counts.select(
        "kind", "n_compositions", percent("n_compositions", "total").alias("pct")
    )


def genre_count_summary(masters: DataFrame, master_genres: DataFrame) -> DataFrame:
    """Bucket stored masters by genre count, returning ``kind``, ``n_masters`` and ``pct``.

    The denominator includes every master with a genre link.
    """
    genre_counts = master_genres.groupBy("id_master").agg(
        count_distinct("genre_name").alias("n_genres")
    )
    joined = genre_counts.join(
        masters.select("id_master", lit(True).alias("stored")), "id_master", "left"
    )
    kinds = joined.select(
        when(col("stored"), classes.genre_count_bucket("n_genres")).alias("kind")
    )
    counts = count_classes(
        kinds, "kind", list(classes.GENRE_COUNT_BUCKETS), "n_masters"
    )
    return counts.select(
        "kind", "n_masters", percent("n_masters", "total").alias("pct")
    )


def masters_per_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count masters per decade; those without a year are grouped under a null decade."""
    return decade_counts(read_table(spark, data_dir, MASTERS)).orderBy("decade")


def top_master_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the six genres with the most stored masters, breaking ties by name."""
    return leading_genres(*read_tables(spark, data_dir, MASTERS, MASTER_GENRES))


def composition_length_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count compositions in six length buckets, ignoring null lengths."""
    return length_counts(read_table(spark, data_dir, COMPOSITIONS)).orderBy(
        length_class_rank("category")
    )


def composition_script_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Cyrillic and Latin composition names; missing names are grouped under a null kind.

    A name containing any basic Cyrillic or Greek letter is classified as Cyrillic, all others as Latin.
    ``composition_script_audit`` shows how often this misclassifies a name.
    """
    return script_summary(read_table(spark, data_dir, COMPOSITIONS)).select(
        "kind", "n_compositions"
    )


def composition_script_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of compositions with Cyrillic, Latin and missing names."""
    return script_summary(read_table(spark, data_dir, COMPOSITIONS)).select(
        "kind", "pct"
    )


def master_genre_count_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored masters with one, two, three, or four or more distinct genres."""
    return genre_count_summary(
        *read_tables(spark, data_dir, MASTERS, MASTER_GENRES)
    ).select("kind", "n_masters")


def master_genre_count_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of masters with one, two, three, or four or more genres.

    The denominator includes every master with a genre link. Masters that are linked but not stored
    count towards it without falling into a bucket, so the percentages can sum to less than 100.
    """
    return genre_count_summary(
        *read_tables(spark, data_dir, MASTERS, MASTER_GENRES)
    ).select("kind", "pct")
