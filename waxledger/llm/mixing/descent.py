"""Bounded least-squares fit of per-document sampling rates using projected gradient descent.

The loss is the sum of squared residuals between each stratum's expected and target token counts,
normalized by stratum size. Source cardinality can match the document count, so per-source totals stay
in a DataFrame. Each iteration joins them to the narrow document table, computes per-document rate
updates, and aggregates the updates by source. The step size is derived from the curvature along the
previous step (Birgin, Martínez and Raydan, 2000).

When posteriors are nearly identical, strata overlap almost fully and the problem is ill-conditioned
at any step size. If descent stalls, it continues with decorrelated residuals, whose loss is zero at
the same rates. The two losses have different minima when the targets are infeasible, so a final pass
minimizes the original loss again.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import cache, cached_property
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from waxledger.operators.skew import salted_join, salts_by_key_hash
from waxledger.sources import scratch
from waxledger.sources.tables import create_local_dataframe

log = logging.getLogger(__name__)

# Stopping criteria: maximum residual relative to stratum size, and minimum achievable relative loss reduction.
TOLERANCE = 0.005
MIN_IMPROVEMENT = 0.02

# A document's memberships sum to 2, which bounds the curvature so that any step size below 1 is stable.
FIRST_STEP, LONGEST_STEP = 0.8, 1e6

# Nonmonotone line search: accept a full step if it improves on the highest recent loss by MIN_DECREASE * |slope|.
LOSS_HISTORY_SIZE = 8
MIN_DECREASE = 1e-4

CHECKPOINT_INTERVAL = 6

# Up to this many sources are collected to the driver between steps; larger tables are materialized. Results are the same.
FEW_SOURCES = 1000


class Fit(NamedTuple):
    """Solver result: documents with their ``rate``, and ``expected`` token counts per source and domain."""

    state: DataFrame
    sources: DataFrame
    source_gaps: Row
    expected: np.ndarray
    has_stalled: bool = False


class QuadraticLoss(NamedTuple):
    """Loss defined as the source loss plus ``residuals @ weights @ residuals``, minus the ``unavoidable`` loss.

    ``residuals`` are the domain residuals minus ``coupling`` times the component explained by the source residuals.
    """

    weights: np.ndarray
    coupling: float = 0.0
    unavoidable: float = 0.0


def source_totals(memberships: DataFrame, n_domains: int) -> DataFrame:
    """Sum tokens per non-empty ``source_key``, in total (``found``) and by domain (``found0``, ``found1``, ...)."""
    by_domain = [
        _token_weighted_sum(f"posteriors[{i}]").alias(f"found{i}")
        for i in range(n_domains)
    ]
    return (
        memberships.groupBy("source_key")
        .agg(_token_weighted_sum("1D").alias("found"), *by_domain)
        .filter("found > 0")
    )


def _token_weighted_sum(expression: str) -> Column:
    return F.expr(f"sum(n_tokens * n_rows * ({expression}))")


def _has_plateaued(losses: Sequence[float]) -> bool:
    """Return whether the relative loss reduction over the recent steps is at most ``MIN_IMPROVEMENT``."""
    earlier_losses = losses[:-LOSS_HISTORY_SIZE]
    return bool(earlier_losses) and min(losses) >= (1 - MIN_IMPROVEMENT) * min(
        earlier_losses
    )


@dataclass(frozen=True)
class SamplingRateProblem:
    """Optimize sampling rates between 0 and ``most_rate`` to meet domain and source token targets.

    ``members`` has ``source_key``, ``posteriors``, ``n_tokens`` and ``n_rows``. ``sources`` is its
    ``source_totals`` plus a ``target`` column. ``found`` and ``targets`` are per-domain token counts.
    """

    members: DataFrame
    sources: DataFrame
    found: np.ndarray
    targets: np.ndarray
    most_rate: float
    _find_salts: Callable = field(
        default_factory=lambda: cache(salts_by_key_hash), init=False
    )

    def solve(self, initial_rate: float, workspace: scratch.Workspace) -> Fit:
        """Return ``members`` with a fitted ``rate`` column, along with the expected token counts."""
        sources = self.sources.withColumn("expected", initial_rate * col("found"))
        excess_expr = f"greatest(target - {self.most_rate}D * found, 0D)"
        source_residuals, unavoidable_loss, max_excess = sources.selectExpr(
            self._source_gaps("expected"),
            f"sum(pow({excess_expr}, 2) / found)",
            f"max({excess_expr} / found)",
        ).first()
        # Subtract the loss from sources too small to reach their targets, so it does not mask the other residuals.
        base_loss = QuadraticLoss(
            np.diag(self._inverse_sizes()), unavoidable=unavoidable_loss or 0.0
        )
        start = Fit(
            self.members.withColumn("rate", lit(initial_rate)),
            sources,
            source_residuals,
            initial_rate * self.found,
        )
        fit = refined = self._descend(start, base_loss, workspace)
        if fit.has_stalled:
            for objective in (self._decorrelation(), base_loss):
                refined = self._descend(
                    refined._replace(state=workspace.materialize(refined.state)),
                    objective,
                    workspace,
                )
            fit = min(fit, refined, key=self._shortfall)
        if (
            not self._is_met(fit.expected, fit.source_gaps)
            or (max_excess or 0.0) > TOLERANCE
        ):
            log.warning(
                "the targets were not all met with rates up to %g", self.most_rate
            )
        return fit

    def _descend(
        self, start: Fit, objective: QuadraticLoss, workspace: scratch.Workspace
    ) -> Fit:
        """Minimize the loss until the targets are met or proven infeasible, or the loss plateaus.

        ``sources`` keeps one gradient column per step since the last checkpoint, so one join can replay all those steps.
        """
        state, sources, source_residuals, expected, _ = start
        steps, losses, step_size = [], [], FIRST_STEP
        while not self._is_met(expected, source_residuals):
            residuals = (
                expected
                - self.targets
                - objective.coupling * np.array(source_residuals.by_domain)
            )
            domain_grads = objective.weights @ residuals
            losses.append(
                max(
                    source_residuals.loss
                    - objective.unavoidable
                    + domain_grads @ residuals,
                    0.0,
                )
            )
            log.info("mixing step %d: loss %.6g", len(losses), losses[-1])
            if _has_plateaued(losses):
                return Fit(
                    self._after(steps, state, sources),
                    sources,
                    source_residuals,
                    expected,
                    has_stalled=True,
                )

            grad_col = f"pull{len(steps)}"
            explained = self._weighted("found{}", objective.coupling * domain_grads)
            sources = sources.withColumn(
                grad_col, F.expr(f"(expected - target - {explained}) / found")
            )
            gradient = f"(coalesce({grad_col}, 0D) + {self._weighted('posteriors[{}]', domain_grads)})"
            rate_delta = f"(least(greatest(rate - {step_size}D * {gradient}, 0D), {self.most_rate}D) - rate)"
            trial = self._joined(steps, state, sources).selectExpr(
                "*", f"{gradient} AS gradient", f"{rate_delta} AS move"
            )
            source_updates = self._computed(
                self._moves_by_source(trial, sources.columns), workspace
            )
            totals = self._sums_of_moves(source_updates, grad_col)
            domain_deltas = np.array(totals.shifts)
            residual_deltas = domain_deltas - objective.coupling * np.array(
                totals.explained_shifts
            )
            slope = totals.slope + domain_grads @ domain_deltas
            curvature = (
                totals.curvature + residual_deltas @ objective.weights @ residual_deltas
            )
            if totals.most_gain < MIN_IMPROVEMENT * losses[-1] or curvature <= 0:
                break

            accept_full_step = (
                losses[-1] + 2 * slope + curvature
                <= max(losses[-LOSS_HISTORY_SIZE:]) + MIN_DECREASE * slope
            )
            step_fraction = 1.0 if accept_full_step else min(-slope / curvature, 1.0)
            steps.append(f"rate + {step_fraction}D * {rate_delta}")
            sources = source_updates.withColumn(
                "expected", F.expr(f"expected + {step_fraction}D * shift")
            ).selectExpr(*sources.columns)
            source_residuals = (
                totals.gaps
                if accept_full_step
                else sources.selectExpr(self._source_gaps("expected")).first()[0]
            )
            expected = expected + step_fraction * domain_deltas
            step_size = min(totals.sq_length / curvature, LONGEST_STEP)
            if len(steps) == CHECKPOINT_INTERVAL:
                state = workspace.materialize(self._after(steps, state, sources))
                steps = []
        return Fit(
            self._after(steps, state, sources), sources, source_residuals, expected
        )

    @cached_property
    def _has_few_sources(self) -> bool:
        return self.sources.count() <= FEW_SOURCES

    def _computed(
        self, by_source: DataFrame, workspace: scratch.Workspace
    ) -> DataFrame:
        if self._has_few_sources:
            return create_local_dataframe(
                by_source.sparkSession, by_source.collect(), by_source.schema
            ).coalesce(1)
        return workspace.materialize(by_source)

    def _joined(
        self, steps: Sequence[str], state: DataFrame, sources: DataFrame
    ) -> DataFrame:
        """Join documents to their sources and apply the pending rate updates in ``steps``."""
        joined = salted_join(
            state,
            sources,
            "source_key",
            "left",
            keys_from=self.members,
            find_salts=self._find_salts,
        )
        for step in steps:
            joined = joined.withColumn("rate", F.expr(step))
        return joined

    def _after(
        self, steps: Sequence[str], state: DataFrame, sources: DataFrame
    ) -> DataFrame:
        return (
            self._joined(steps, state, sources).selectExpr(*state.columns)
            if steps
            else state
        )

    def _moves_by_source(
        self, trial: DataFrame, passthrough_cols: Sequence[str]
    ) -> DataFrame:
        """Aggregate a trial step by source. ``gradient`` is half the loss derivative with respect to a rate, per token."""
        # The loss is convex, so its tangent plane at the best corner of the feasible box bounds the possible improvement.
        gain_bound = f"2 * gradient * (rate - if(gradient < 0, {self.most_rate}D, 0D))"
        sum_exprs = {
            "shift": "move",
            "sq_length": "move * move",
            "most_gain": gain_bound,
        }
        sum_exprs |= dict(
            zip(self._each("shift{}"), self._each("move * posteriors[{}]"))
        )
        by_source = trial.filter("found > 0").groupBy("source_key")
        return by_source.agg(
            *[
                F.expr(f"first({name}) AS {name}")
                for name in passthrough_cols
                if name != "source_key"
            ],
            *[
                _token_weighted_sum(expr).alias(name)
                for name, expr in sum_exprs.items()
            ],
        )

    def _sums_of_moves(self, source_updates: DataFrame, grad_col: str) -> Row:
        """Aggregate a trial step globally. ``slope``, ``curvature`` and the post-step ``gaps`` cover source terms only."""
        return source_updates.selectExpr(
            f"{self._sums('shift{}')} AS shifts",
            f"{self._sums('shift * found{} / found')} AS explained_shifts",
            f"sum({grad_col} * shift) AS slope",
            "sum(shift * shift / found) AS curvature",
            "sum(sq_length) AS sq_length",
            "sum(most_gain) AS most_gain",
            f"{self._source_gaps('expected + shift')} AS gaps",
        ).first()

    def _source_gaps(self, tokens_expr: str) -> str:
        """Build a SQL aggregate of source residuals: ``loss``, largest reducible residual (``widest``) and ``by_domain``."""
        return f"""struct(
            coalesce(sum(pow({tokens_expr} - target, 2) / found), 0D) AS loss,
            coalesce(max(abs({tokens_expr} - least(target, {self.most_rate}D * found)) / found), 0D) AS widest,
            {self._sums("found{} / found * (" + tokens_expr + " - target)")} AS by_domain
        )"""

    def _decorrelation(self) -> QuadraticLoss:
        """Build the decorrelated loss from the inverse of the token overlap matrix between strata.

        Sources are disjoint, so only their domain-by-domain Schur complement needs to be inverted.
        """
        domain_ids = range(len(self.found))
        domain_overlaps = [
            self._sums(f"n_tokens * n_rows * posteriors[{i}] * posteriors[{{}}]")
            for i in domain_ids
        ]
        source_corrections = [
            self._sums(f"found{i} * found{{}} / found") for i in domain_ids
        ]
        schur_complement = np.zeros((len(domain_ids), len(domain_ids)))
        if domain_ids:
            schur_complement += self.members.selectExpr(*domain_overlaps).first()[:]
            schur_complement -= self.sources.selectExpr(*source_corrections).first()[:]
        scale = np.outer(np.sqrt(self._inverse_sizes()), np.sqrt(self._inverse_sizes()))
        eigenvalues, eigenvectors = np.linalg.eigh(schur_complement * scale)
        inv_eigenvalues = np.divide(
            1, eigenvalues, out=np.zeros_like(eigenvalues), where=eigenvalues > 1e-10
        )
        return QuadraticLoss(
            (eigenvectors * inv_eigenvalues) @ eigenvectors.T * scale, coupling=1.0
        )

    def _each(self, template: str) -> list[str]:
        """Return one expression per domain, substituting the domain index for ``{}``."""
        return [template.format(i) for i in range(len(self.found))]

    def _sums(self, template: str) -> str:
        return "array(" + ", ".join(self._each(f"coalesce(sum({template}), 0D)")) + ")"

    def _weighted(self, template: str, weights: np.ndarray) -> str:
        return (
            "(0D"
            + "".join(
                f" + {expr} * {weight}D"
                for expr, weight in zip(self._each(template), weights)
            )
            + ")"
        )

    def _inverse_sizes(self) -> np.ndarray:
        return np.divide(
            1, self.found, out=np.zeros_like(self.found), where=self.found > 0
        )

    def _shortfall(self, fit: Fit) -> tuple[bool, float]:
        loss = (
            fit.source_gaps.loss
            + (fit.expected - self.targets) ** 2 @ self._inverse_sizes()
        )
        return not self._is_met(fit.expected, fit.source_gaps), loss

    def _is_met(self, expected: np.ndarray, source_residuals: Row) -> bool:
        return source_residuals.widest <= TOLERANCE and all(
            np.abs(expected - self.targets) <= TOLERANCE * self.found
        )
