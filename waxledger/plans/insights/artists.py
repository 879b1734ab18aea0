"""Artist activity and collaboration metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc

from waxledger.functions.fields import UNKNOWN_ARTIST_ID
from waxledger.operators.combine import union_all
from waxledger.operators.counting import top_per_group
from waxledger.operators.graph import shortest_paths_via_groups
from waxledger.operators.pairs import cooccurring_pairs
from waxledger.operators.skew import salted_join
from waxledger.sources import schemas, scratch
from waxledger.sources.tables import read_table, read_tables

DECIMAL_PLACES = 10  # Top-N limit per role, not a rounding precision.


def filter_known_artists(credits: DataFrame) -> DataFrame:
    """Exclude the placeholder id shared by all unknown artists, which would link unrelated artists."""
    return credits.filter(col("id_artist") != UNKNOWN_ARTIST_ID)


def _read_artist_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_known_artists(read_table(spark, data_dir, schemas.CREDITS)).select(
        "id_artist", "id_release"
    )


def artist_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored artist's year range and counts of masters, releases, tracks, credited releases and roles.

    The year range covers stored releases on which the artist is the main artist or is credited. Each
    table is pre-aggregated to one row per artist before the join on ``id_artist``.
    """
    artists, masters, releases, compositions, credits = read_tables(
        spark,
        data_dir,
        schemas.ARTISTS,
        schemas.MASTERS,
        schemas.RELEASES,
        schemas.COMPOSITIONS,
        schemas.CREDITS,
    )
    year_aggs = [F.min("year").alias("first_year"), F.max("year").alias("last_year")]
    credits_with_year = salted_join(
        credits, releases.select("id_release", "year"), "id_release", "left"
    )
    partial_stats = union_all(
        [
            masters.groupBy("id_artist").agg(count("*").alias("n_masters")),
            releases.groupBy("id_artist").agg(
                count("*").alias("n_releases"), *year_aggs
            ),
            compositions.groupBy("id_artist").agg(count("*").alias("n_compositions")),
            credits_with_year.groupBy("id_artist").agg(
                count_distinct("id_release").alias("n_credited"), *year_aggs
            ),
            credits.groupBy("id_artist").agg(
                count_distinct("role_name").alias("n_roles")
            ),
        ]
    )
    count_columns = [
        "n_masters",
        "n_releases",
        "n_compositions",
        "n_credited",
        "n_roles",
    ]
    artist_stats = partial_stats.groupBy("id_artist").agg(
        *[F.sum(name).alias(name) for name in count_columns],
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
    )
    return artists.join(artist_stats, "id_artist", "left").fillna(0, count_columns)


def top_artists_per_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten artists per role by release count. Artists not in the artists table get a null name."""
    credits, artists = read_tables(spark, data_dir, schemas.CREDITS, schemas.ARTISTS)
    grouped_credits = filter_known_artists(credits).groupBy("role_name", "id_artist")
    release_counts = grouped_credits.agg(
        count_distinct("id_release").alias("n_releases")
    )
    ranked_artists = top_per_group(
        release_counts, ["role_name"], [desc("n_releases"), "id_artist"], DECIMAL_PLACES
    )
    # Materialize for accurate size statistics, so a small result can be broadcast to filter artists during the scan.
    top_artists = scratch.materialize(ranked_artists, "leaders")
    artist_names = artists.join(
        top_artists.select("id_artist"), "id_artist", "left_semi"
    )
    return top_artists.join(artist_names, "id_artist", "left").select(
        "role_name", "place", "id_artist", "name", "n_releases"
    )


def artist_collaborations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shared releases for each pair of artists credited together on at least two releases.

    Roles are ignored. Artist id 0 is excluded because it is the placeholder for all unknown artists.
    """
    return cooccurring_pairs(_read_artist_releases(spark, data_dir)).toDF(
        "artist_a", "artist_b", "n_shared"
    )


def artist_credit_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each credited artist's shortest-path distance from the artist credited on the most releases.

    Each hop is a shared release. The distance is null for unreachable artists.
    """
    artist_releases = _read_artist_releases(spark, data_dir)
    release_counts = artist_releases.groupBy("id_artist").agg(
        count_distinct("id_release").alias("n_releases")
    )
    artists = scratch.materialize(release_counts, "credited-artists")
    source_artist = (
        artists.orderBy(desc("n_releases"), "id_artist").limit(1).select("id_artist")
    )
    distances = shortest_paths_via_groups(artist_releases, source_artist).toDF(
        "id_artist", "distance"
    )
    return artists.select("id_artist").join(distances, "id_artist", "left")
