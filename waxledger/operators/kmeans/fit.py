"""Model state and convergence checks for a single k-means fit."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from waxledger.functions.vector_math import COST, FIXED_POINT_SCALE, SIZE, SUMS

# Convergence thresholds for a centre update: the relative cost reduction and the fraction of rows reassigned.
COST_TOLERANCE = 0.001
MOVED_TOLERANCE = 0.005


@dataclass(frozen=True, eq=False)
class Fit:
    """Cluster centres, with the count, mean and sum of squared distances of the vectors assigned to each."""

    centres: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    costs: np.ndarray

    @classmethod
    def of_tally(cls, centres: np.ndarray, stats: np.ndarray, n_dense: int) -> Fit:
        """Build a fit from per-cluster statistics. An empty cluster uses its centre as its mean."""
        sizes = stats[:, SIZE]
        scales = np.repeat(
            [1, FIXED_POINT_SCALE], [centres.shape[1] - n_dense, n_dense]
        )
        means = np.divide(
            stats[:, SUMS:],
            np.outer(sizes, scales),
            out=centres.copy(),
            where=sizes[:, None] > 0,
        )
        return cls(centres, sizes.astype(np.int64), means, stats[:, COST])

    @classmethod
    def of_centres(cls, centres: Sequence[Sequence[float]] | np.ndarray) -> Fit:
        """Build a fit from initial centres, with no vectors assigned."""
        centres = np.array(centres, dtype=float)
        return cls(
            centres, np.zeros(len(centres), np.int64), centres, np.zeros(len(centres))
        )

    @property
    def cost(self) -> float:
        """The sum of squared distances from all vectors to their nearest centres."""
        return math.fsum(self.costs)

    @property
    def savings(self) -> np.ndarray:
        """The per-cluster cost reduction from moving each centre to its cluster mean."""
        return self.sizes * np.square(self.means - self.centres).sum(axis=1)

    @property
    def is_fixed_point(self) -> bool:
        """Whether no cluster is empty and every centre is the mean of its members."""
        return self.sizes.all() and np.array_equal(self.means, self.centres)

    def has_settled(self, reassigned_weight: float) -> bool:
        """Return whether the fit has converged, given the total weight of vectors nearer to another cluster's mean."""
        cost_converged = self.savings.sum() <= COST_TOLERANCE * self.cost
        return (
            self.sizes.all()
            and cost_converged
            and reassigned_weight <= MOVED_TOLERANCE * self.sizes.sum()
        )
