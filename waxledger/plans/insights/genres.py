"""Genre metrics by decade, style, track length and artist.

Link tables may contain duplicate rows and orphaned references. Each query counts
distinct ids and documents how it handles missing records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
)

from waxledger.functions import classes
from waxledger.functions.numbers import exact_mean, percent
from waxledger.functions.sketches import distinct_sketch
from waxledger.operators.counting import count_classes, running_totals, top_per_group
from waxledger.operators.name_sets import BITS, WORD, NameSets, bitset_union
from waxledger.operators.skew import salted_join
from waxledger.plans.insights.artists import filter_known_artists
from waxledger.sources import schemas, scratch
from waxledger.sources.tables import read_tables

DECIMAL_PLACES = 6  # Top-N limit per group, not a rounding precision.
PERCENTILES = (10, 25, 50, 75, 90, 99)


def _decades(records: DataFrame, key_column: str) -> DataFrame:
    return records.filter(isnotnull("year")).select(
        key_column, classes.decade("year").alias("decade")
    )


def length_histograms(
    compositions: DataFrame, tracks: DataFrame, release_genres: DataFrame
) -> DataFrame:
    """Return ``n_compositions`` for each ``genre`` and ``length``.

    A composition with a known length is counted once per distinct genre of its releases. Genres are
    encoded as bitsets to avoid joining and shuffling each track once per genre.
    """
    genre_sets = NameSets(release_genres, "id_release", "genre_name")
    track_genres = (
        salted_join(tracks, genre_sets.table, "id_release")
        .groupBy("id_composition", WORD)
        .agg(bitset_union())
    )
    tracks_with_length = track_genres.join(
        compositions.filter(isnotnull("length")), "id_composition"
    )
    counts = tracks_with_length.groupBy(WORD, BITS, "length").agg(
        count("*").alias("n_compositions")
    )
    grouped_counts = genre_sets.spell_out(counts, "genre").groupBy("genre", "length")
    return grouped_counts.agg(F.sum("n_compositions").alias("n_compositions"))


def _stored_length_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = schemas.COMPOSITIONS, schemas.RELEASE_COMPOSITIONS, schemas.RELEASE_GENRES
    return length_histograms(*read_tables(spark, data_dir, *tables))


def top_genres_per_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top six genres per decade, with their share of the decade's stored masters that have a genre."""
    masters, master_genres = read_tables(
        spark, data_dir, schemas.MASTERS, schemas.MASTER_GENRES
    )
    genres_with_decade = salted_join(
        master_genres, _decades(masters, "id_master"), "id_master"
    )
    counts = genres_with_decade.groupBy("decade", col("genre_name").alias("genre")).agg(
        count_distinct("id_master").alias("n_masters")
    )
    decade_totals = genres_with_decade.groupBy("decade").agg(
        count_distinct("id_master").alias("total")
    )
    top_genres = top_per_group(
        counts, ["decade"], [desc("n_masters"), "genre"], DECIMAL_PLACES
    ).join(decade_totals, "decade")
    return top_genres.select(
        "decade",
        "place",
        "genre",
        "n_masters",
        percent("n_masters", "total").alias("pct"),
    )


def top_styles_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top six styles per genre by stored release count, with the mean rating of those releases."""
    releases, release_genres, release_styles = read_tables(
        spark,
        data_dir,
        schemas.RELEASES,
        schemas.RELEASE_GENRES,
        schemas.RELEASE_STYLES,
    )
    genres = release_genres.select(
        "id_release", col("genre_name").alias("genre")
    ).distinct()
    genres_with_rating = genres.join(
        releases.select("id_release", "rating"), "id_release"
    )
    styles = release_styles.select(
        "id_release", col("style_name").alias("style")
    ).distinct()
    style_stats = (
        salted_join(styles, genres_with_rating, "id_release", keys_from=release_styles)
        .groupBy("genre", "style")
        .agg(count("*").alias("n_releases"), exact_mean("rating").alias("mean_rating"))
    )
    top_styles = top_per_group(
        style_stats, ["genre"], [desc("n_releases"), "style"], DECIMAL_PLACES
    )
    return top_styles.select("genre", "place", "style", "n_releases", "mean_rating")


def length_classes_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count compositions with a known length by genre and length bucket, with each bucket's share of the genre."""
    bucketed_lengths = _stored_length_histograms(spark, data_dir).withColumn(
        "category", classes.length_class("length")
    )
    counts = count_classes(
        bucketed_lengths,
        "category",
        list(classes.LENGTH_BUCKETS),
        "n_compositions",
        by=["genre"],
        weight="n_compositions",
    )
    return counts.select(
        "genre",
        "category",
        "n_compositions",
        percent("n_compositions", "total").alias("pct"),
    )


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute track length quantiles per genre, to check whether the fixed length buckets fit the catalogue.

    Lengths are whole seconds, so their histogram is usually as compact as a quantile sketch
    and gives exact results.
    """
    histograms = scratch.materialize(
        _stored_length_histograms(spark, data_dir), "length-histograms"
    )
    return (
        running_totals(histograms, "genre", "length", "n_compositions")
        .withColumn("percent", explode(lit(list(PERCENTILES))))
        .filter("100 * up_to >= percent * total")
        .groupBy("genre", "percent", col("total").alias("n_compositions"))
        .agg(F.min("length").alias("approx_length"))
    )


def approx_artists_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct known artists credited per genre and decade, with a genre rollup under decade ``all``.

    Credits are aggregated into HyperLogLog sketches keyed by their release's decade and genre bitset.
    Per-genre and all-decade estimates are computed by merging those sketches.
    """
    credits, releases, release_genres = read_tables(
        spark, data_dir, schemas.CREDITS, schemas.RELEASES, schemas.RELEASE_GENRES
    )
    genre_sets = NameSets(release_genres, "id_release", "genre_name")
    release_dimensions = genre_sets.table.join(
        _decades(releases, "id_release"), "id_release"
    )
    enriched_credits = salted_join(
        filter_known_artists(credits).select("id_release", "id_artist"),
        release_dimensions,
        "id_release",
    )
    sketches = enriched_credits.groupBy(WORD, BITS, "decade").agg(
        distinct_sketch("id_artist").alias("artists")
    )
    return (
        genre_sets.spell_out(sketches, "genre")
        .withColumn("decade", explode(array("decade", lit("all"))))
        .groupBy("genre", "decade")
        .agg(hll_sketch_estimate(hll_union_agg("artists")).alias("approx_artists"))
    )
