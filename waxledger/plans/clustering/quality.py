"""Clustering model selection and evaluation: choice of k, random restarts, separation and stability."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    grouping_id,
    lit,
    map_from_arrays,
    rint,
    try_divide,
)

from waxledger.functions.vector_math import FIXED_POINT_SCALE
from waxledger.operators import kmeans
from waxledger.operators.combine import union_all
from waxledger.plans.clustering.fitting import DEFAULT_K, fit_model
from waxledger.plans.clustering.model import (
    ClusterModel,
    build_centre_table,
    prepare_points,
)
from waxledger.plans.features.choice import FeatureSelection
from waxledger.plans.features.vectors import fit_feature_space
from waxledger.sources import scratch

SWEEP_K_VALUES = (1, 2, 4, 8, 16)
RESTART_SEEDS = (0, 1, 2, 3, 4)
OUTPUT_COLUMNS = ("cluster", "centre", "n_releases", "cost")


def run_k_sweep(
    spark: SparkSession,
    data_dir: str,
    k_values: Sequence[int],
    selection: FeatureSelection,
) -> DataFrame:
    """Fit one model for each ``k`` in ``k_values`` and return the clusters of every fit."""
    k_values = sorted(set(k_values))
    fits = prepare_points(*fit_feature_space(spark, data_dir, selection)).fit_many(
        [(k, 0) for k in k_values]
    )
    return union_all(
        build_centre_table(spark, fit).select(lit(k).alias("k"), *OUTPUT_COLUMNS)
        for k, fit in zip(k_values, fits)
    )


def run_restarts(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    k: int,
    seeds: Sequence[int],
    selection: FeatureSelection,
) -> DataFrame:
    """Run one random restart per seed, save the lowest-cost fit in ``model_dir`` and return every fit's clusters."""
    space, vectors = fit_feature_space(spark, data_dir, selection)
    fits = dict(
        zip(
            seeds,
            prepare_points(space, vectors).fit_many(
                [(k, seed) for seed in seeds], tries=1
            ),
        )
    )
    best_seed = min(fits, key=lambda seed: (fits[seed].cost, seed))
    model = ClusterModel(space, fits[best_seed])
    model.save(spark, model_dir, model.assign(vectors))
    return union_all(
        build_centre_table(spark, fit).select(
            lit(seed).alias("seed"),
            *OUTPUT_COLUMNS,
            lit(seed == best_seed).alias("is_best"),
        )
        for seed, fit in fits.items()
    )


def adjusted_rand_index(df: DataFrame, by: str, col_a: str, col_b: str) -> DataFrame:
    """Return ``n_releases`` and the adjusted Rand index (Hubert and Arabie, 1985) for each value of ``by``.

    ``agreement`` is 1 if the two cluster columns match up to relabelling, and about 0 if they are independent.
    Same-cluster pairs are counted from the cluster sizes and never materialized.
    """
    grouping_sets = [[by, col_a, col_b], [by, col_a], [by, col_b], [by]]
    sizes = df.groupingSets(grouping_sets, by, col_a, col_b).agg(
        count("*").alias("n"), grouping_id().alias("level")
    )
    pair_count_exprs = [
        expr(
            f"double(sum(cast(n AS decimal(18)) * (n - 1)) FILTER (WHERE level = {level}))"
        ).alias(name)
        for level, name in enumerate(["in_both", "in_first", "in_second", "in_all"])
    ]
    counts = sizes.groupBy(by).agg(F.max("n").alias("n_releases"), *pair_count_exprs)
    expected_index = expr("in_first * try_divide(in_second, in_all)")
    ari = try_divide(
        col("in_both") - expected_index,
        expr("(in_first + in_second) / 2") - expected_index,
    )
    # The denominator is zero if both clusterings are a single cluster, or both are all singletons; score these as 1.
    return counts.select(by, "n_releases", coalesce(ari, lit(1.0)).alias("agreement"))


def cluster_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 1, 2, 4, 8 and 16 clusters, so that k can be chosen from the costs with the elbow method."""
    return run_k_sweep(spark, data_dir, SWEEP_K_VALUES, FeatureSelection.of())


def cluster_best_of_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit eight clusters with five random restarts and keep the fit with the lowest cost."""
    model_dir = scratch.new_folder(spark, "model")
    return run_restarts(
        spark, data_dir, model_dir, DEFAULT_K, RESTART_SEEDS, FeatureSelection.of()
    )


def cluster_silhouettes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each release's silhouette score (-1 to 1), comparing its own cluster with the next nearest."""
    model, vectors = fit_model(spark, data_dir, FeatureSelection.of())
    return kmeans.silhouettes(
        vectors.select("id_release", "indices", "numbers"), model.fit
    )


def cluster_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the eight-cluster fit from seed 0 with those from four other seeds, using the adjusted Rand index.

    Agreement near 1 means the clusters reflect structure in the data; near 0, they are initialization artefacts.
    """
    space, vectors = fit_feature_space(spark, data_dir, FeatureSelection.of())
    fits = prepare_points(space, vectors).fit_many(
        [(DEFAULT_K, seed) for seed in RESTART_SEEDS]
    )
    assignments = kmeans.clusters_under_each(vectors.select("indices", "numbers"), fits)
    cluster_by_seed = map_from_arrays(lit(list(RESTART_SEEDS)), "clusters")
    cluster_pairs = assignments.select(
        col("clusters")[0].alias("first"),
        explode(cluster_by_seed).alias("seed", "second"),
    )
    return adjusted_rand_index(
        cluster_pairs.filter(col("seed") != RESTART_SEEDS[0]), "seed", "first", "second"
    )


def single_cluster_centre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean release vector, which is the fit for k = 1, and each feature's contribution to its cost.

    Both are derived from each feature's sum and sum of squares, so zero entries can be skipped.
    The sums use fixed-point arithmetic (integer millionths), so subtracting them loses no precision.
    """
    space, vectors = fit_feature_space(spark, data_dir, FeatureSelection.of())
    sums = (
        space.entries(vectors)
        .withColumn(
            "units", rint(col("value") * FIXED_POINT_SCALE).cast("decimal(9,0)")
        )
        .groupBy("feature_index")
        .agg(
            F.sum("units").alias("total"),
            F.sum(col("units") * col("units")).alias("squares"),
        )
    )
    n, total = lit(vectors.count()), col("total")
    return sums.join(space.feature_names(), "feature_index").select(
        "feature",
        (total.cast("double") / n / FIXED_POINT_SCALE).alias("centre"),
        (
            (n * col("squares") - total * total).cast("double")
            / n
            / FIXED_POINT_SCALE**2
        ).alias("cost"),
    )
