"""Human-readable cluster profiles: keywords, exemplar releases and summary statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr

from waxledger.functions.numbers import exact_mean, percent
from waxledger.operators import kmeans
from waxledger.operators.counting import top_per_group
from waxledger.plans.clustering.fitting import fit_model
from waxledger.plans.clustering.model import ClusterModel, build_centre_table
from waxledger.plans.features.choice import NUMERIC_FEATURES, FeatureSelection
from waxledger.sources.schemas import RELEASE_GENRES, RELEASES
from waxledger.sources.tables import read_table

DECIMAL_PLACES = 5


def keywords(
    spark: SparkSession, model: ClusterModel, top_n: int = DECIMAL_PLACES
) -> DataFrame:
    """Return the ``top_n`` terms per cluster whose share of its releases most exceeds their share of all releases.

    The mean of a binary feature is the share of releases with that term, so only the model is needed.
    """
    means = build_centre_table(spark, model.fit).selectExpr(
        "cluster", "n_releases", "posexplode(mean) AS (term_index, mean)"
    )
    counts = model.space.vocabulary.look_up(means, "term_index").selectExpr(
        "cluster", "n_releases", "term", "bigint(rint(mean * n_releases)) AS n_with"
    )
    term_window = Window.partitionBy("term")
    totals = counts.withColumns(
        {
            "all_with": F.sum("n_with").over(term_window),
            "all": F.sum("n_releases").over(term_window),
        }
    )
    shares = totals.select(
        "cluster",
        col("term").alias("word"),
        percent("n_with", "n_releases").alias("pct_in_cluster"),
        percent("all_with", "all").alias("pct_overall"),
    )
    pct_diff = col("pct_in_cluster") - col("pct_overall")
    top_terms = top_per_group(
        shares.filter(pct_diff > 0), ["cluster"], [pct_diff.desc(), "word"], top_n
    )
    return top_terms.select("cluster", "place", "word", "pct_in_cluster", "pct_overall")


def exemplars(
    assignments: DataFrame, releases: DataFrame, top_n: int = DECIMAL_PLACES
) -> DataFrame:
    """Return the ``top_n`` releases nearest to each cluster mean, breaking ties by lowest ID."""
    nearest = top_per_group(
        assignments, ["cluster"], ["sq_distance", "id_release"], top_n
    )
    # Safe to broadcast: at most top_n rows for each of the k clusters.
    enriched = releases.join(broadcast(nearest), "id_release")
    return enriched.select(
        "cluster", "place", "id_release", "name", "year", "rating", "sq_distance"
    )


def cluster_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most distinctive label terms for each of the eight release clusters."""
    model, _ = fit_model(spark, data_dir, FeatureSelection.of())
    return keywords(spark, model)


def cluster_exemplars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most representative releases for each of the eight release clusters."""
    model, vectors = fit_model(spark, data_dir, FeatureSelection.of())
    return exemplars(model.assign(vectors), read_table(spark, data_dir, RELEASES))


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile eight year and rating clusters by size, year range, mean rating and most frequent genre."""
    model, vectors = fit_model(spark, data_dir, FeatureSelection.of(NUMERIC_FEATURES))
    assignments = kmeans.assign(vectors, model.fit)
    cluster_stats = assignments.groupBy("cluster").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        exact_mean("rating").alias("mean_rating"),
    )
    top_genres = (
        read_table(spark, data_dir, RELEASE_GENRES)
        .distinct()
        .join(assignments, "id_release")
        .groupBy("cluster", "genre_name")
        .agg(count("*").alias("n_members"))
        .groupBy("cluster")
        .agg(expr("min_by(genre_name, (-n_members, genre_name)) AS top_genre"))
    )
    centres = build_centre_table(spark, model.fit).selectExpr(
        "cluster",
        "centre[0] AS centre_year",
        "centre[1] AS centre_rating",
        "n_releases",
    )
    return centres.join(cluster_stats, "cluster").join(top_genres, "cluster", "left")
