"""A fitted clustering model with the state needed to assign new releases, and its storage format.

A saved model is a version directory containing ``model.json`` (features, year bounds, total cost)
and the tables ``centres``, ``vocabulary`` and, optionally, ``assignments``.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from waxledger.operators import kmeans
from waxledger.operators.combine import map_concurrently, run_concurrently
from waxledger.operators.kmeans import Fit, Points
from waxledger.operators.vocabulary import VOCABULARY_SCHEMA, Vocabulary
from waxledger.plans.features.choice import NUMERIC_FEATURES, FeatureSelection
from waxledger.plans.features.scaling import YearBounds
from waxledger.plans.features.vectors import FeatureSpace
from waxledger.sources import files, versions
from waxledger.sources.tables import create_local_dataframe

CENTRES_SCHEMA = "cluster int, centre array<double>, mean array<double>, n_releases bigint, cost double"
ASSIGNMENTS_SCHEMA = "id_release bigint, cluster int, sq_distance double"

# The baseline year and rating model that the named queries refresh and apply: its year
# bounds and its centres as (scaled year, scaled rating).
BASELINE_BOUNDS = YearBounds(1890, 2008)
BASELINE_CENTRES = (
    (-1, -1),
    (-1, 0.761),
    (0.613, -1),
    (0.311, 0.907),
    (0.523, 0.557),
    (0.709, 0.853),
)


def prepare_points(space: FeatureSpace, vectors: DataFrame) -> Points:
    """Prepare the vectors of a feature space for fitting."""
    return Points(vectors, space.vocabulary.size, len(space.choice.numbers))


def build_centre_table(spark: SparkSession, fit: Fit) -> DataFrame:
    """Return one row per cluster, following ``CENTRES_SCHEMA``."""
    columns = [
        values.tolist() for values in (fit.centres, fit.means, fit.sizes, fit.costs)
    ]
    return create_local_dataframe(
        spark, zip(range(len(fit.centres)), *columns), CENTRES_SCHEMA
    )


@dataclass(frozen=True)
class ClusterModel:
    """Cluster centres and their feature space."""

    space: FeatureSpace
    fit: Fit

    @classmethod
    def of_year_and_rating(
        cls, spark: SparkSession, centres: Sequence[Sequence[float]], bounds: YearBounds
    ) -> ClusterModel:
        """Build a model from known (scaled year, scaled rating) centres."""
        return cls(
            FeatureSpace(
                FeatureSelection.of(NUMERIC_FEATURES), bounds, Vocabulary.empty(spark)
            ),
            Fit.of_centres(centres),
        )

    def assign(self, vectors: DataFrame) -> DataFrame:
        """Assign batch or streaming release vectors to clusters. The result follows ``ASSIGNMENTS_SCHEMA``."""
        return kmeans.assign(
            vectors.select("id_release", "indices", "numbers"), self.fit
        )

    def save(
        self, spark: SparkSession, model_dir: str, assignments: DataFrame | None = None
    ) -> None:
        """Publish the model as the next version in ``model_dir``."""
        tables = {
            "centres": build_centre_table(spark, self.fit),
            "vocabulary": self.space.vocabulary.table,
        }
        if assignments is not None:
            tables["assignments"] = assignments
        metadata = {
            "features": self.space.choice.features,
            "whole_labels": self.space.choice.whole_labels,
            "year_bounds": self.space.bounds,
            "total_cost": self.fit.cost,
        }
        with versions.new_version(spark, model_dir) as path:
            files.write_text(
                spark, f"{path}/model.json", json.dumps(metadata, indent=2)
            )
            map_concurrently(
                spark, lambda name: tables[name].write.parquet(f"{path}/{name}"), tables
            )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> ClusterModel:
        """Load the latest version in ``model_dir``."""
        path = versions.latest_version(spark, model_dir)
        metadata = json.loads(files.read_text(spark, f"{path}/model.json"))
        vocabulary, clusters = run_concurrently(
            spark,
            lambda: Vocabulary.of_counts(
                spark.read.schema(VOCABULARY_SCHEMA).parquet(f"{path}/vocabulary")
            ),
            lambda: spark.read.schema(CENTRES_SCHEMA)
            .parquet(f"{path}/centres")
            .toArrow()
            .sort_by("cluster"),
        )
        selection = FeatureSelection.of(metadata["features"], metadata["whole_labels"])
        space = FeatureSpace(
            selection, YearBounds(*metadata["year_bounds"]), vocabulary
        )
        columns = {
            name: np.array(values) for name, values in clusters.to_pydict().items()
        }
        centres, means = (
            columns[name].reshape(clusters.num_rows, space.width)
            for name in ("centre", "mean")
        )
        return cls(space, Fit(centres, columns["n_releases"], means, columns["cost"]))


def read_assignments(spark: SparkSession, model_dir: str) -> DataFrame:
    """Read the assignments saved with the latest model in ``model_dir``."""
    return spark.read.schema(ASSIGNMENTS_SCHEMA).parquet(
        f"{versions.latest_version(spark, model_dir)}/assignments"
    )
