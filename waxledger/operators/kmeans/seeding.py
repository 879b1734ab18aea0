"""Centre initialization using k-means|| (Bahmani et al., VLDB 2012).

Candidates are sampled from all vectors over a few passes, with probability proportional to weight times
squared distance to the nearest existing candidate, so small, distant clusters are found quickly. Each
candidate is then weighted by the vectors nearest to it, and the initial centres are chosen from the candidates.
"""

from __future__ import annotations

import math

import numpy as np

from waxledger.functions.vector_math import VectorBlock

# Number of distance-weighted sampling passes, candidates per cluster in each pass, and initializations per fit.
SAMPLING_PASSES = 3
OVERSAMPLING = 4
SEEDING_TRIALS = 8


def starting_centres(
    candidates: VectorBlock, k: int, n_features: int, seed: int, tries: int
) -> list[np.ndarray]:
    """Return the initial centres for each trial: ``k`` distinct candidates, or all of them if there are fewer."""
    rng = np.random.default_rng(seed)
    n_centres = min(k, len(candidates.weights))
    return [
        _greedy_kmeans_plus_plus(candidates, n_centres, n_features, rng)
        for _ in range(tries if n_centres > 1 else 1)
    ]


def _greedy_kmeans_plus_plus(
    candidates: VectorBlock, k: int, n_features: int, rng: np.random.Generator
) -> np.ndarray:
    """Choose each centre by sampling a few candidates by squared distance and keeping the one with the lowest cost."""
    centres = []
    min_sq_distances = np.full(len(candidates.weights), np.inf)
    for _ in range(k):
        weights = (
            candidates.weights * min_sq_distances if centres else candidates.weights
        )
        indices = rng.choice(
            len(weights),
            2 + int(math.log(k)) if centres else 1,
            p=weights / weights.sum(),
        )
        samples = np.array([candidates.dense(idx, n_features) for idx in indices])
        sq_distances = np.minimum(candidates.sq_distances(samples), min_sq_distances)
        best_idx = (sq_distances * candidates.weights).sum(axis=1).argmin()
        centres.append(samples[best_idx])
        min_sq_distances = sq_distances[best_idx]
    return np.array(centres)
