"""Release metrics aggregated from tracks, and master metrics aggregated from releases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, isnotnull, lit

from waxledger.functions import classes
from waxledger.functions.numbers import exact_mean, percent
from waxledger.operators.combine import union_all
from waxledger.operators.counting import count_classes
from waxledger.operators.graph import connected_components
from waxledger.operators.skew import salted_join
from waxledger.sources import schemas, scratch
from waxledger.sources.tables import read_table, read_tables


def release_running_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return track count and total length per stored release; ``complete`` if it has tracks and no null lengths."""
    releases, tracks, compositions = read_tables(
        spark,
        data_dir,
        schemas.RELEASES,
        schemas.RELEASE_COMPOSITIONS,
        schemas.COMPOSITIONS,
    )
    lengths = compositions.select("id_composition", "length")
    release_totals = (
        salted_join(
            tracks.distinct(), lengths, "id_composition", "left", keys_from=tracks
        )
        .groupBy("id_release")
        .agg(
            count("*").alias("n_tracks"),
            count("length").alias("n_timed"),
            F.sum("length").alias("total_seconds"),
        )
    )
    running_times = (
        releases.select("id_release")
        .join(release_totals, "id_release", "left")
        .fillna(0, ["n_tracks", "n_timed"])
    )
    return running_times.withColumn(
        "complete", expr("n_tracks > 0 AND n_tracks = n_timed")
    )


def script_share_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of Cyrillic and Latin track names by the decade of each track's earliest release."""
    compositions, tracks, releases = read_tables(
        spark,
        data_dir,
        schemas.COMPOSITIONS,
        schemas.RELEASE_COMPOSITIONS,
        schemas.RELEASES,
    )
    tracks_with_year = salted_join(
        tracks,
        releases.select("id_release", "year").filter(isnotnull("year")),
        "id_release",
    )
    first_years = tracks_with_year.groupBy("id_composition").agg(
        F.min("year").alias("year")
    )
    classified_compositions = (
        compositions.select("id_composition", classes.script_kind("name").alias("kind"))
        .join(first_years, "id_composition", "left")
        .withColumn("decade", classes.decade("year"))
    )
    counts = count_classes(
        classified_compositions,
        "kind",
        classes.SCRIPT_KINDS,
        "n_compositions",
        by=["decade"],
    )
    return counts.select(
        "decade",
        "kind",
        "n_compositions",
        percent("n_compositions", "total").alias("pct"),
    )


def master_version_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count linked and stored releases per stored master, with the stored releases' year range and mean rating."""
    masters, master_releases, releases = read_tables(
        spark, data_dir, schemas.MASTERS, schemas.MASTER_RELEASES, schemas.RELEASES
    )
    stored_releases = releases.select(
        "id_release", "year", "rating", lit(True).alias("stored")
    )
    linked_releases = salted_join(
        master_releases.distinct(),
        stored_releases,
        "id_release",
        "left",
        keys_from=master_releases,
    )
    master_stats = linked_releases.groupBy("id_master").agg(
        count("*").alias("n_versions"),
        count("stored").alias("n_stored"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        exact_mean("rating").alias("mean_rating"),
    )
    return (
        masters.select("id_master")
        .join(master_stats, "id_master", "left")
        .fillna(0, ["n_versions", "n_stored"])
    )


def overlap_groups(master_releases: DataFrame) -> DataFrame:
    """Group masters into connected components based on shared releases.

    Each release's lowest master id is its anchor. Linking its other masters only to the anchor keeps
    the edge count linear rather than quadratic. Each release is counted once, under its anchor.
    """
    master_id_bounds = master_releases.groupBy("id_release").agg(
        F.min("id_master").alias("anchor"), F.max("id_master").alias("highest")
    )
    anchors = scratch.materialize(master_id_bounds, "anchors")
    edges = salted_join(
        master_releases, anchors.filter("anchor < highest"), "id_release"
    ).select("id_master", "anchor")
    components = connected_components(edges).toDF("id_master", "component")
    master_refs = union_all(
        [
            master_releases.select("id_master"),
            anchors.selectExpr("anchor AS id_master", "id_release"),
        ]
    )
    masters = (
        master_refs.groupBy("id_master")
        .agg(count("id_release").alias("n_anchored"))
        .join(components, "id_master", "left")
        .withColumn("component", coalesce("component", "id_master"))
    )
    masters = scratch.materialize(masters, "grouped-masters")
    component_stats = masters.groupBy("component").agg(
        F.min("id_master").alias("id_group"),
        count("*").alias("n_masters"),
        F.sum("n_anchored").alias("n_releases"),
    )
    return salted_join(masters, component_stats, "component").select(
        "id_master", "id_group", "n_masters", "n_releases"
    )


def master_overlap_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of masters that are likely duplicates of the same work.

    When the site moves a release to another master, the store keeps both links. A group contains all
    masters connected directly or transitively by such releases and is identified by its lowest master id.
    """
    return overlap_groups(read_table(spark, data_dir, schemas.MASTER_RELEASES))
