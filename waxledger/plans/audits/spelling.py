"""Audit cases where exact name matching or simple script detection distorts the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr

from waxledger.functions import classes
from waxledger.plans.features.labels import read_labels
from waxledger.sources.schemas import COMPOSITIONS
from waxledger.sources.tables import read_table


def composition_script_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count composition names by their reported script and the alphabet they actually use."""
    script_columns = classes.script_kind("name").alias(
        "kind"
    ), classes.detect_alphabets("name").alias("alphabets")
    counts = read_table(spark, data_dir, COMPOSITIONS).groupBy(*script_columns).count()
    by_alphabet = counts.groupBy(
        "kind", classes.classify_alphabet(col("alphabets")).alias("alphabet")
    )
    return by_alphabet.agg(F.sum("count").alias("n_compositions"))


def label_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge genres and styles that differ only in case or trailing spaces, as a case-insensitive database would.

    Returns the most frequent spelling, spelling count and distinct release count for each merged label.
    """
    labels = read_labels(spark, data_dir)
    group_keys = ["label_type", "folded"]
    normalized_name = classes.normalize_name("name")
    spellings = (
        labels.groupBy("label_type", "name")
        .agg(count_distinct("id_release").alias("uses"))
        .withColumn("folded", normalized_name)
        .groupBy(group_keys)
        .agg(
            expr("min_by(name, (-uses, name)) AS main_spelling"),
            count("*").alias("n_spellings"),
        )
    )
    release_counts = (
        labels.withColumn("folded", normalized_name)
        .groupBy(group_keys)
        .agg(count_distinct("id_release").alias("n_releases"))
    )
    return spellings.join(release_counts, group_keys)
