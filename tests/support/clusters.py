"""Dense NumPy reference implementations of feature vectorization and k-means, used to validate the Spark jobs."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pyarrow.parquet as pq

from tests.support.compare import collect_sorted_rows

ALL_FEATURES = ("year", "rating", "genre", "style")


def words_by_release(release_labels: Iterable[tuple]) -> dict[int, set[str]]:
    words = defaultdict(set)
    for release_id, label in release_labels:
        words[release_id].update(re.findall(r"\w\w+", label.lower()))
    return dict(words)


class DenseCatalog:
    """The ``ids`` and dense feature ``matrix`` of the releases eligible for clustering on the given features."""

    def __init__(self, data_dir: str, features: Iterable[str] = ALL_FEATURES):
        self.numbers = [name for name in ("year", "rating") if name in features]
        self.releases = {
            row[0]: row[3:]
            for row in collect_sorted_rows(
                pq.read_table(f"{data_dir}/releases.parquet")
            )
        }
        text_features = [name for name in ("genre", "style") if name in features]
        label_words = [
            words_by_release(
                collect_sorted_rows(
                    pq.read_table(f"{data_dir}/release_{name}s.parquet")
                )
            )
            for name in text_features
        ]
        self.ids = [
            release_id
            for release_id in self.releases
            if all(release_id in words for words in label_words)
        ]
        word_sets = [
            set().union(*[words[release_id] for words in label_words])
            for release_id in self.ids
        ]
        years = [year for year, _ in self.releases.values() if year is not None]
        self.lowest = min(years, default=0)
        self.highest = max(years, default=0)
        self.words = sorted(set().union(*word_sets))
        self.names = [*[f"word:{word}" for word in self.words], *self.numbers]
        self.matrix = np.array(
            [
                self.vector(word_set, *self.releases[release_id])
                for release_id, word_set in zip(self.ids, word_sets)
            ]
        )

    def vector(
        self, word_set: set[str], year: int | None, rating: Decimal | None
    ) -> list[float]:
        scaled = {"year": -1, "rating": -1 if rating is None else rating / 5}
        if year is not None and self.highest > self.lowest:
            unrounded = Decimal(year - self.lowest) / (self.highest - self.lowest)
            scaled["year"] = unrounded.quantize(Decimal("0.000001"), ROUND_HALF_UP)
        return [
            *[float(word in word_set) for word in self.words],
            *[float(scaled[name]) for name in self.numbers],
        ]


def sq_distances(matrix: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    differences = (matrix - centroid for centroid in centroids)
    return np.stack(
        [np.einsum("ij,ij->i", difference, difference) for difference in differences],
        axis=1,
    )


def compute_centroids(matrix: np.ndarray, assignments: np.ndarray) -> np.ndarray:
    return np.array(
        [
            matrix[assignments == cluster].mean(axis=0)
            for cluster in range(assignments.max() + 1)
        ]
    )


def run_lloyd_kmeans(
    matrix: np.ndarray,
    centroids: np.ndarray,
    max_iterations: int,
    weights: np.ndarray | int = 1,
) -> np.ndarray:
    for _ in range(max_iterations):
        assignments, prev_centroids = (
            sq_distances(matrix, centroids).argmin(axis=1),
            centroids,
        )
        member_weights = [
            (assignments == cluster) * weights for cluster in range(len(centroids))
        ]
        centroids = np.array(
            [
                w @ matrix / w.sum() if w.any() else prev
                for w, prev in zip(member_weights, prev_centroids)
            ]
        )
        if np.array_equal(centroids, prev_centroids):
            break
    return centroids


def best_kmeans_cost(
    matrix: np.ndarray, k: int, weights: np.ndarray | int = 1
) -> float:
    rng, costs = np.random.default_rng(99), []
    for _ in range(10):
        centroids = matrix[[rng.integers(len(matrix))]]
        while len(centroids) < k:
            sampling_weights = sq_distances(matrix, centroids).min(axis=1) * weights
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(matrix, p=sampling_weights / sampling_weights.sum()),
                ]
            )
        costs.append(
            (
                sq_distances(
                    matrix, run_lloyd_kmeans(matrix, centroids, 100, weights)
                ).min(axis=1)
                * weights
            ).sum()
        )
    return min(costs)


def assert_valid_clustering(
    matrix: np.ndarray, assignments: Iterable[int], k: int
) -> np.ndarray:
    """Check k-means invariants and clustering quality; return each row's squared distance to its centroid."""
    assignments = np.array(assignments)
    n_distinct = len(np.unique(matrix, axis=0))
    assert set(assignments) == set(range(min(k, n_distinct)))
    assert len(np.unique(np.column_stack([matrix, assignments]), axis=0)) == n_distinct
    distances = sq_distances(matrix, compute_centroids(matrix, assignments))
    assigned_distances = distances[np.arange(len(matrix)), assignments]
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.99
    assert (
        assigned_distances.sum()
        <= 1.1 * best_kmeans_cost(matrix, min(k, n_distinct)) + 1e-12
    )
    return assigned_distances


def assert_valid_centroids(
    matrix: np.ndarray, centroids: Iterable, sizes: Iterable, costs: Iterable, k: int
) -> np.ndarray:
    """Check cluster sizes, costs and centroid convergence; return each row's cluster assignment."""
    distances = sq_distances(matrix, np.array(centroids))
    assignments = distances.argmin(axis=1)
    assert (
        len(set(assignments))
        == len(centroids)
        == min(k, len(np.unique(matrix, axis=0)))
    )
    assert list(sizes) == np.bincount(assignments).tolist()
    np.testing.assert_allclose(
        costs, np.bincount(assignments, distances.min(axis=1)), atol=1e-9
    )
    assert (
        np.square(matrix - compute_centroids(matrix, assignments)[assignments]).sum()
        >= 0.998 * sum(costs) - 1e-12
    )
    return assignments
