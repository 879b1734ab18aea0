"""NumPy routines for k-means on a single block of vectors."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Dense features are summed in fixed point (integer millionths). These sums are exact up to 2**53,
# so means do not depend on row order or partitioning.
FIXED_POINT_SCALE = 1e6

# Column indices of the cluster statistics from ``VectorBlock.tally``; coordinate sums start at SUMS.
SIZE, COST, MOVED, SUMS = range(4)


class VectorBlock(NamedTuple):
    """Weighted vectors: sparse binary features set at (``rows``, ``indices``), followed by the dense ``numbers``."""

    rows: np.ndarray
    indices: np.ndarray
    numbers: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> VectorBlock:
        """Build a block from the ``indices``, ``numbers`` and optional ``weight`` columns of a non-empty batch."""
        indices, n_rows = batch["indices"], batch.num_rows
        return cls(
            np.repeat(np.arange(n_rows), indices.value_lengths().to_numpy()),
            indices.flatten().to_numpy().astype(np.intp),
            batch["numbers"].flatten().to_numpy().reshape(n_rows, -1),
            (
                batch["weight"].to_numpy().astype(float)
                if "weight" in batch.column_names
                else np.ones(n_rows)
            ),
        )

    def dense(self, row: int, n_features: int) -> np.ndarray:
        """Return one row as a dense vector."""
        sparse = np.zeros(n_features - self.numbers.shape[1])
        sparse[self.indices[self.rows == row]] = 1
        return np.concatenate([sparse, self.numbers[row]])

    def sq_distances(self, centres: np.ndarray) -> np.ndarray:
        """Return squared Euclidean distances, one row per centre. Cost scales with non-zeros, not dimensionality."""
        n_rows, n_dense = self.numbers.shape
        distances = np.empty((len(centres), n_rows))
        for row, centre in zip(distances, centres):
            sparse, dense = np.split(centre, [len(centre) - n_dense])
            row[:] = (
                np.bincount(self.rows, (1 - 2 * sparse)[self.indices], n_rows)
                + np.square(sparse).sum()
            )
            for column, coordinate in zip(self.numbers.T, dense):
                row += np.square(column - coordinate)
        return np.maximum(distances, 0, out=distances)

    def nearest(self, centres: np.ndarray) -> np.ndarray:
        """Return the index of each vector's nearest centre, breaking ties by lowest index."""
        return self.sq_distances(centres).argmin(axis=0)

    def priorities(
        self, centres: np.ndarray, hashes: np.ndarray, seed: tuple[int, ...] | None
    ) -> np.ndarray:
        """Return keys for top-k sampling by weight times squared distance; without a seed, rank by distance alone.

        Uses weighted reservoir sampling keys (Efraimidis and Spirakis, 2006). Randomness is derived
        from the seed and the vectors' hashes, so the sample does not depend on partitioning.
        """
        distances = self.sq_distances(centres).min(axis=0) if len(centres) else 1.0
        if seed is None:
            return distances
        mixed = hashes.view(np.uint64)
        for multiplier in np.random.SeedSequence(seed).generate_state(
            3, np.uint64
        ) | np.uint64(1):
            mixed = (mixed ^ (mixed >> np.uint64(32))) * multiplier
        return (
            self.weights * distances / -np.log(((mixed >> np.uint64(12)) + 0.5) / 2**52)
        )

    def tally(
        self, centres: np.ndarray, previous_centres: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each cluster's total weight, cost, weight reassigned since ``previous_centres``, and coordinate sums.

        These statistics are additive across blocks.
        """
        k = len(centres)
        n_sparse = centres.shape[1] - self.numbers.shape[1]
        distances = self.sq_distances(centres)
        clusters = distances.argmin(axis=0)
        is_reassigned = (
            False
            if previous_centres is None
            else clusters != self.nearest(previous_centres)
        )

        def sum_by_cluster(values) -> np.ndarray:
            return np.bincount(clusters, self.weights * values, k)

        sparse_sums = np.bincount(
            clusters[self.rows] * n_sparse + self.indices,
            self.weights[self.rows],
            k * n_sparse,
        )
        dense_sums = [
            sum_by_cluster(np.rint(column * FIXED_POINT_SCALE))
            for column in self.numbers.T
        ]
        stats = [
            sum_by_cluster(1),
            sum_by_cluster(distances.min(axis=0)),
            sum_by_cluster(is_reassigned),
        ]
        return np.column_stack([*stats, sparse_sums.reshape(k, n_sparse), *dense_sums])

    def placements(
        self, centres: np.ndarray, means: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's cluster assignment and its squared distance to that cluster's mean."""
        clusters = self.nearest(centres)
        return clusters, self.sq_distances(means)[clusters, np.arange(len(clusters))]

    def silhouettes(
        self,
        centres: np.ndarray,
        means: np.ndarray,
        sizes: np.ndarray,
        variances: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's cluster assignment and silhouette score without computing pairwise distances.

        The mean squared distance to the members of a cluster equals the squared distance to the
        cluster mean plus the cluster's variance (its members' mean squared distance to that mean).
        """
        clusters = self.nearest(centres)
        own_cluster = clusters, np.arange(len(clusters))
        mean_distances = self.sq_distances(means) + variances[:, None]
        n_other_members = sizes[clusters] - 1
        intra_dist = (
            mean_distances[own_cluster]
            * sizes[clusters]
            / np.maximum(n_other_members, 1)
        )
        mean_distances[own_cluster] = np.inf
        inter_dist = mean_distances.min(axis=0)
        max_dist = np.maximum(intra_dist, inter_dist)
        is_defined = (n_other_members > 0) & np.isfinite(inter_dist) & (max_dist > 0)
        return clusters, np.divide(
            inter_dist - intra_dist,
            max_dist,
            out=np.zeros(len(clusters)),
            where=is_defined,
        )
