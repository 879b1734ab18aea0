"""Assign streaming releases to clusters using a fixed model."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from waxledger.plans.clustering.model import (
    BASELINE_BOUNDS,
    BASELINE_CENTRES,
    ClusterModel,
)
from waxledger.plans.features.labels import with_terms
from waxledger.sources.schemas import RELEASES
from waxledger.streaming import feeds


def assigned_releases(releases: DataFrame, model: ClusterModel) -> DataFrame:
    """Return the cluster and distance for each incoming release. This is stateless and needs no shuffle."""
    if model.space.choice.label_types:
        raise ValueError("release rows carry no labels; use a model of year and rating")
    return model.assign(
        model.space.vectors(with_terms(releases, None, model.space.choice))
    )


def stream_assign_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each release in a stream to the nearest baseline cluster by year and rating.

    The cluster centres are fixed, so the result does not depend on how the releases are batched.
    """
    model = ClusterModel.of_year_and_rating(spark, BASELINE_CENTRES, BASELINE_BOUNDS)
    return feeds.backfill_table(
        spark,
        data_dir,
        RELEASES,
        partial(assigned_releases, model=model),
        "assignments",
    )
