"""Distributed k-means initialization and Lloyd's algorithm, run as full passes over the vectors."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, xxhash64

from waxledger.functions.vector_math import MOVED, SIZE, SUMS, VectorBlock
from waxledger.operators.counting import top_per_group
from waxledger.operators.kmeans import seeding
from waxledger.operators.kmeans.fit import Fit
from waxledger.sources import scratch

log = logging.getLogger(__name__)

# Centres are broadcast with the tasks of each pass. Fits beyond this many coordinates are deferred to the next pass.
COORDINATES_PER_PASS = 1 << 23

# Up to this many partial values across all tasks are merged on the driver, as a shuffle is not worth the extra job.
FEW_PARTIAL_VALUES = 1 << 18

# A trial is pruned if, at its current rate of improvement, it would not reach the best cost in this many iterations.
CATCH_UP_ITERATIONS = 10

# Identifies one initialization trial as (run index, trial index).
Start = tuple[int, int]


class Points:
    """The distinct vectors of a DataFrame, weighted by frequency.

    A few combinations of labels, year and rating are very common in catalogues. Iterating over the
    deduplicated vectors gives the same fit as iterating over all rows, and avoids hot keys.
    """

    def __init__(self, vectors: DataFrame, n_sparse: int, n_dense: int):
        weighted_df = vectors.groupBy("indices", "numbers").agg(
            F.count("*").alias("weight")
        )
        self._points = scratch.materialize(
            weighted_df.withColumn("hash", xxhash64("indices", "numbers")), "points"
        )
        self._n_tasks = self._points.rdd.getNumPartitions()
        self._n_numbers = n_dense
        self._width = n_sparse + n_dense

    def fit(self, k: int, seed: int = 0) -> Fit:
        """Fit ``k`` clusters, or one per distinct vector if there are fewer. No cluster is empty."""
        return self.fit_many([(k, seed)])[0]

    def fit_many(
        self, runs: Sequence[tuple[int, int]], tries: int = seeding.SEEDING_TRIALS
    ) -> list[Fit]:
        """Return the lowest-cost converged fit of ``tries`` trials for each (k, seed). All trials share data passes."""
        if any(k < 1 for k, _ in runs):
            raise ValueError("k must be at least 1")
        if not (candidates := self._candidates(runs)):
            return [Fit.of_centres(np.empty((0, self._width))) for _ in runs]
        initial_centres = {
            (run_idx, trial_idx): centres
            for run_idx, (k, seed) in enumerate(runs)
            for trial_idx, centres in enumerate(
                seeding.starting_centres(
                    candidates[run_idx], k, self._width, seed, tries
                )
            )
        }
        return _select_best_fits(self._settled(initial_centres))

    def iterate(
        self, centres: Sequence[Sequence[float]] | np.ndarray, iterations: int
    ) -> Fit:
        """Run Lloyd's algorithm from the given centres, preserving their order. Empty clusters keep their centres."""
        fit = Fit.of_centres(centres)
        if not len(fit.centres) or fit.centres.shape[1:] != (self._width,):
            raise ValueError(
                f"give at least one centre, each with {self._width} coordinates"
            )
        for _ in range(iterations + 1):
            fit = Fit.of_tally(
                fit.means, self._tally([(fit.means, None)])[0], self._n_numbers
            )
            if np.array_equal(fit.means, fit.centres):
                break
        return fit

    def _candidates(self, runs: Sequence[tuple[int, int]]) -> list[VectorBlock]:
        """Sample candidate centres per run, weighted by the vectors nearest to them. Return [] for empty input."""
        samples = self._draw(
            [(np.empty((0, self._width)), 1, (seed, 0)) for _, seed in runs]
        )
        if not any(samples):
            return []
        for step in range(1, seeding.SAMPLING_PASSES + 1):
            requests = [
                (self._dense(sample), seeding.OVERSAMPLING * k, (seed, step))
                for sample, (k, seed) in zip(samples, runs)
            ]
            samples = [
                pa.concat_tables(pair)
                for pair in zip(samples, _evaluate_in_passes(self._draw, requests))
            ]
        run_stats = _evaluate_in_passes(
            self._tally, [(self._dense(sample), None) for sample in samples]
        )
        return [
            _to_block(sample)._replace(weights=stats[:, SIZE])
            for sample, stats in zip(samples, run_stats)
        ]

    def _settled(self, initial_centres: dict[Start, np.ndarray]) -> dict[Start, Fit]:
        """Iterate until every trial converges or is pruned. Each iteration lowers the cost, so this terminates."""
        fits, updates = {}, {
            trial: (centres, None) for trial, centres in initial_centres.items()
        }
        for iteration in count():
            active_trials = []
            for (trial, (centres, _)), stats in zip(
                updates.items(),
                _evaluate_in_passes(self._tally, list(updates.values())),
            ):
                if iteration < 2 or not fits[trial].has_settled(stats[:, MOVED].sum()):
                    fits[trial] = Fit.of_tally(centres, stats, self._n_numbers)
                    active_trials.append(trial)
            best_fits = _select_best_fits(fits)
            log.info(
                "k-means costs after %d iterations: %s",
                iteration,
                [fit.cost for fit in best_fits],
            )
            fits = {
                trial: fit
                for trial, fit in fits.items()
                if fit.cost - CATCH_UP_ITERATIONS * fit.savings.sum()
                <= best_fits[trial[0]].cost
            }
            active_trials = [
                trial
                for trial in active_trials
                if trial in fits and not fits[trial].is_fixed_point
            ]
            if not active_trials:
                return fits
            updates = {
                trial: (self._next_centres(fits[trial]), fits[trial].centres)
                for trial in active_trials
            }

    def _next_centres(self, fit: Fit) -> np.ndarray:
        """Return the cluster means, reinitializing empty clusters at the vectors farthest from their nearest mean."""
        centres = fit.means.copy()
        is_empty = fit.sizes == 0
        if is_empty.any():
            centres[is_empty] = self._dense(
                self._draw([(centres[~is_empty], int(is_empty.sum()), None)])[0]
            )
        return centres

    def _dense(self, vectors: pa.Table) -> np.ndarray:
        block = _to_block(vectors)
        return np.array([block.dense(row, self._width) for row in range(len(vectors))])

    def _draw(
        self, requests: Sequence[tuple[np.ndarray, int, tuple[int, int] | None]]
    ) -> list[pa.Table]:
        """Select the top n points by ``VectorBlock.priorities`` for each (centres, n, seed), in a single pass."""

        def sample_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in (batch for batch in batches if batch.num_rows):
                block = VectorBlock.of(batch)
                hashes = batch["hash"].to_numpy()
                for request_idx, (centres, n, seed) in enumerate(requests):
                    priorities = block.priorities(centres, hashes, seed)
                    top = np.lexsort((hashes, -priorities))[
                        : min(n, np.count_nonzero(priorities))
                    ]
                    new_cols = [
                        pa.array(np.full(len(top), request_idx)),
                        pa.array(priorities[top]),
                    ]
                    yield pa.record_batch(
                        [*batch.take(top).columns, *new_cols],
                        [*batch.column_names, "draw", "priority"],
                    )

        max_sample_size = max(n for _, n, _ in requests)
        schema = f"{self._points.schema.toDDL()}, draw bigint, priority double"
        candidates = self._points.mapInArrow(sample_partition, schema)
        if self._n_tasks * len(requests) * max_sample_size > FEW_PARTIAL_VALUES:
            candidates = top_per_group(
                candidates, ["draw"], [desc("priority"), "hash"], max_sample_size
            )
        ranked = candidates.toArrow().sort_by(
            [("priority", "descending"), ("hash", "ascending")]
        )
        return [
            ranked.filter(pc.field("draw") == request_idx).select(
                ["indices", "numbers"]
            )[:n]
            for request_idx, (_, n, _) in enumerate(requests)
        ]

    def _tally(
        self, requests: Sequence[tuple[np.ndarray, np.ndarray | None]]
    ) -> list[np.ndarray]:
        """Aggregate the ``VectorBlock.tally`` statistics for each (centres, previous centres), in a single pass."""
        end_offsets = np.cumsum([len(centres) for centres, _ in requests])
        n_cells = int(end_offsets[-1]) * (SUMS + self._width)

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(n_cells)
            for block in (VectorBlock.of(batch) for batch in batches if batch.num_rows):
                sums += np.vstack(
                    [block.tally(*request) for request in requests]
                ).ravel()
            cell_indices = np.flatnonzero(sums)
            yield pa.record_batch({"cell": cell_indices, "amount": sums[cell_indices]})

        partial_sums = self._points.mapInArrow(
            aggregate_partition, "cell bigint, amount double"
        )
        if self._n_tasks * n_cells > FEW_PARTIAL_VALUES:
            partial_sums = partial_sums.groupBy("cell").sum("amount")
        cell_indices, sums = partial_sums.toArrow().columns
        totals = np.bincount(cell_indices.to_numpy(), sums.to_numpy(), n_cells).astype(
            float
        )
        return np.split(totals.reshape(end_offsets[-1], -1), end_offsets[:-1])


def _to_block(vectors: pa.Table) -> VectorBlock:
    return VectorBlock.of(vectors.combine_chunks().to_batches()[0])


def _select_best_fits(fits: dict[Start, Fit]) -> list[Fit]:
    """Return each run's lowest-cost fit. Costs are compared as float32 so summation order does not affect the choice."""
    runs = sorted({run for run, _ in fits})
    fits_by_run = [
        [fit for trial, fit in fits.items() if trial[0] == run] for run in runs
    ]
    return [
        min(run_fits, key=lambda fit: np.float32(fit.cost)) for run_fits in fits_by_run
    ]


def _evaluate_in_passes(
    evaluate: Callable[[list], list], requests: Sequence[tuple]
) -> list:
    """Evaluate requests in batches limited by ``COORDINATES_PER_PASS``. Each request's first item is its centres."""
    batches, n_coordinates = [[]], 0
    for request in requests:
        if batches[-1] and n_coordinates + request[0].size > COORDINATES_PER_PASS:
            batches.append([])
            n_coordinates = 0
        batches[-1].append(request)
        n_coordinates += request[0].size
    return [result for batch in batches for result in evaluate(batch)]
