"""Fit, save, refresh and apply release clustering models."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, posexplode

from waxledger.operators.combine import run_concurrently, union_all
from waxledger.plans.clustering.model import (
    BASELINE_CENTRES,
    ClusterModel,
    build_centre_table,
    prepare_points,
    read_assignments,
)
from waxledger.plans.features.choice import FEATURES, NUMERIC_FEATURES, FeatureSelection
from waxledger.plans.features.labels import with_terms
from waxledger.plans.features.vectors import fit_feature_space, releases_with_terms
from waxledger.plans.harvest import entities
from waxledger.plans.harvest.loading import harvest_pages
from waxledger.plans.pages import site
from waxledger.plans.pages.parsing import parse_records
from waxledger.sources import scratch
from waxledger.sources.schemas import (
    CRAWL_PAGES,
    RELEASE_GENRES,
    RELEASE_STYLES,
    RELEASES,
)
from waxledger.sources.store import Store
from waxledger.sources.tables import read_path, read_table, read_tables

DEFAULT_K = 8
REFRESH_ITERATIONS = 10
FEATURE_TABLES = (RELEASES, RELEASE_GENRES, RELEASE_STYLES)


def fit_model(
    spark: SparkSession,
    data_dir: str,
    selection: FeatureSelection,
    k: int = DEFAULT_K,
    seeds: Sequence[int] = (0,),
) -> tuple[ClusterModel, DataFrame]:
    """Fit ``k`` clusters once per seed. Return the lowest-cost model and the release vectors it was trained on."""
    if k < 1 or not seeds:
        raise ValueError(
            f"k and the number of fits must be at least 1, not {k} and {len(seeds)}"
        )
    space, vectors = fit_feature_space(spark, data_dir, selection)
    fits = prepare_points(space, vectors).fit_many([(k, seed) for seed in seeds])
    return ClusterModel(space, min(fits, key=lambda fit: fit.cost)), vectors


def run_clustering(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    k: int = DEFAULT_K,
    features: Iterable[str] = FEATURES,
    *,
    seed: int = 0,
    restarts: int = 1,
    whole_labels: bool = False,
) -> DataFrame:
    """Cluster the stored releases on any of year, rating, genre and style, and save the model in ``model_dir``.

    Only releases with every selected label type are included. Returns the saved assignments:
    each release with its cluster and its squared distance to the cluster mean.
    """
    selection = FeatureSelection.of(features, whole_labels)
    model, vectors = fit_model(
        spark, data_dir, selection, k, range(seed, seed + restarts)
    )
    model.save(spark, model_dir, model.assign(vectors))
    return read_assignments(spark, model_dir)


def run_refresh(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    iterations: int = REFRESH_ITERATIONS,
) -> DataFrame:
    """Refit on the stored releases, warm-starting from the latest model in ``model_dir``, and save a new version.

    The vocabulary, year bounds and cluster IDs are preserved, so old and new assignments can
    be compared. Returns the new assignments.
    """
    previous_model = ClusterModel.load(spark, model_dir)
    space = previous_model.space
    vectors = scratch.materialize(
        space.vectors(releases_with_terms(spark, data_dir, space.choice)), "vectors"
    )
    model = ClusterModel(
        space,
        prepare_points(space, vectors).iterate(previous_model.fit.centres, iterations),
    )
    model.save(spark, model_dir, model.assign(vectors))
    return read_assignments(spark, model_dir)


def parse_release_pages(pages: DataFrame) -> DataFrame:
    """Parse the fields needed for feature vectors from valid release pages into a scratch table."""
    records = parse_records(
        pages, entities.get_required_elements(FEATURE_TABLES), [site.RELEASE]
    )
    return scratch.materialize(
        records.drop("url", "final_url", "fetched_at"), "release-pages"
    )


def assign_new_releases(
    release_pages: DataFrame, stored_releases: DataFrame, model: ClusterModel
) -> DataFrame:
    """Assign clusters to parsed releases that are not stored yet. Out-of-vocabulary terms are ignored."""
    harvested = entities.releases(release_pages).select("id_release", "year", "rating")
    new_releases = harvested.join(stored_releases, "id_release", "left_anti")
    labels = entities.label_links(release_pages).withColumnRenamed(
        "id_record", "id_release"
    )
    return model.assign(
        model.space.vectors(with_terms(new_releases, labels, model.space.choice))
    )


def run_assignment(
    spark: SparkSession, pages_path: str, data_dir: str, model_dir: str
) -> DataFrame:
    """Apply the latest model in ``model_dir`` to the releases at ``pages_path`` that are not in ``data_dir``."""
    model = ClusterModel.load(spark, model_dir)
    release_pages = parse_release_pages(read_path(spark, pages_path, CRAWL_PAGES))
    return assign_new_releases(
        release_pages, read_table(spark, data_dir, RELEASES), model
    )


def cluster_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group releases that have a genre and a style into eight clusters by label terms, year and rating."""
    return run_clustering(spark, data_dir, scratch.new_folder(spark, "model"))


def cluster_releases_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all releases into eight clusters by year and rating, without reading labels."""
    return run_clustering(
        spark, data_dir, scratch.new_folder(spark, "model"), features=NUMERIC_FEATURES
    )


def cluster_releases_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group releases that have a genre into eight clusters by genre terms only."""
    return run_clustering(
        spark, data_dir, scratch.new_folder(spark, "model"), features=["genre"]
    )


def cluster_releases_by_style(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group releases that have a style into eight clusters by style terms only."""
    return run_clustering(
        spark, data_dir, scratch.new_folder(spark, "model"), features=["style"]
    )


def cluster_harvested_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save eight clusters from raw pages alone, as for an initial crawl with no existing catalogue."""
    store = Store(spark, scratch.new_folder(spark, "store"))
    harvest_pages(read_table(spark, data_dir, CRAWL_PAGES), store, FEATURE_TABLES)
    return run_clustering(spark, store.folder, f"{store.folder}/model")


def cluster_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved eight-cluster model's centre coordinates by feature name, with cluster size and cost."""
    model_dir = scratch.new_folder(spark, "model")
    model, _ = fit_model(spark, data_dir, FeatureSelection.of())
    model.save(spark, model_dir)
    saved_model = ClusterModel.load(spark, model_dir)
    coordinates = build_centre_table(spark, saved_model.fit).select(
        "*", posexplode("centre").alias("feature_index", "value")
    )
    named_coordinates = coordinates.join(
        saved_model.space.feature_names(), "feature_index"
    )
    return named_coordinates.select("cluster", "feature", "value", "n_releases", "cost")


def cluster_from_given_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the baseline year and rating clusters on the current releases, keeping cluster IDs stable."""
    space, vectors = fit_feature_space(
        spark, data_dir, FeatureSelection.of(NUMERIC_FEATURES)
    )
    centres = build_centre_table(
        spark,
        prepare_points(space, vectors).iterate(BASELINE_CENTRES, REFRESH_ITERATIONS),
    )
    return centres.selectExpr(
        "cluster",
        "centre[0] AS centre_year",
        "centre[1] AS centre_rating",
        "n_releases",
        "cost",
    )


def assign_harvested_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the stored releases, then assign newly crawled releases with the saved model, without refitting."""
    model_dir = scratch.new_folder(spark, "model")
    pages, releases = read_tables(spark, data_dir, CRAWL_PAGES, RELEASES)
    stored_assignments, release_pages = run_concurrently(
        spark,
        lambda: run_clustering(spark, data_dir, model_dir),
        lambda: parse_release_pages(pages),
    )
    new_assignments = assign_new_releases(
        release_pages, releases, ClusterModel.load(spark, model_dir)
    )
    assignments = union_all(
        [
            stored_assignments.withColumn("is_new", lit(False)),
            new_assignments.withColumn("is_new", lit(True)),
        ]
    )
    return assignments.select("id_release", "is_new", "cluster", "sq_distance")
