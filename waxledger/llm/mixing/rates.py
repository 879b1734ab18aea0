"""Fit per-document sampling rates and use them to resample the corpus.

At rate r, a document with t tokens contributes an expected r * t * p tokens to a domain with
posterior p, and r * t tokens to its source. Rates are fitted so these totals match their targets.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    floor,
    lit,
    map_from_arrays,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from waxledger.llm.documents import row_key
from waxledger.llm.mixing.classifier import DomainClassifier
from waxledger.llm.mixing.descent import SamplingRateProblem, source_totals
from waxledger.llm.selection import with_unique_locators, replicate_rows
from waxledger.operators.skew import salted_join
from waxledger.sources import scratch
from waxledger.sources.tables import create_local_dataframe

# A domain or source, identified by (kind, name).
Stratum = tuple[str, str | None]
DOMAIN, SOURCE = "domain", "source"
STRATA_SCHEMA = "kind string, name string, found double, target double, expected double"
WEIGHT_SCHEMA = "name string, weight double"

MAX_RATE = 4.0


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates and per-stratum token counts.

    ``strata`` has columns ``kind``, ``name``, ``found``, ``target`` and ``expected``. Each property collects and
    caches one value per stratum on the driver. For high-cardinality sources, query ``strata`` instead.
    """

    fitted: DataFrame
    strata: DataFrame

    @cached_property
    def found(self) -> dict[Stratum, float]:
        """Token count per stratum in the input corpus."""
        return self._by_stratum("found")

    @cached_property
    def targets(self) -> dict[Stratum, float]:
        """Target token count per stratum."""
        return self._by_stratum("target")

    @cached_property
    def expected(self) -> dict[Stratum, float]:
        """Expected token count per stratum at the fitted rates."""
        return self._by_stratum("expected")

    def rates(self) -> DataFrame:
        """Return ``doc_id``, ``source``, ``n_rows``, ``n_tokens``, ``posteriors``, ``rate`` and ``n_copies`` per row."""
        return self.fitted.select(
            "row_key.doc_id",
            "source",
            "n_rows",
            "n_tokens",
            "posteriors",
            "rate",
            "n_copies",
        )

    def resample(self, docs: DataFrame) -> DataFrame:
        """Replicate each fitted document row ``n_copies`` times (possibly zero), preserving all columns."""
        rows = with_unique_locators(docs)
        join_key = struct(row_key(), "source").alias("key")
        locators = rows.select(
            "doc.doc_id", "doc.text", "doc.source", "locator"
        ).select(join_key, "locator")
        copy_counts = self.fitted.filter("n_copies > 0").selectExpr(
            "struct(row_key, source) AS key", "n_copies"
        )
        sampled_locators = salted_join(
            scratch.materialize(locators, "places"),
            copy_counts.hint("shuffle_hash"),
            "key",
        )
        return replicate_rows(rows, sampled_locators).select("doc.*")

    def _by_stratum(self, column: str) -> dict[Stratum, float]:
        rows = (
            self.strata.select("kind", "name", column).orderBy("kind", "name").collect()
        )
        return {(kind, name): n_tokens for kind, name, n_tokens in rows}


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    domain_weights: Mapping[str, float],
    source_weights: Mapping[str, float] | None = None,
    *,
    source_temperature: float = 1.0,
    token_budget: float | None = None,
    most_rate: float = MAX_RATE,
    seed: int = 0,
) -> Mixture:
    """Fit rates between 0 and ``most_rate`` to ``docs`` (``doc_id``, ``source``, ``text``) and sample copy counts.

    Weights are relative. Unweighted domains or sources keep their token share, and weighted ones split
    the remainder. Weights for empty strata are ignored. Before weighting, source shares are scaled by
    raising them to the power ``1 / source_temperature``. ``token_budget`` defaults to the corpus token
    count. Infeasible targets are approximated as closely as possible. Every source gets its own
    target regardless of cardinality, and null is treated as a regular source.

    Rates are stochastically rounded using a seeded row hash, so no tie-breaking order is needed.
    Duplicate rows each count toward the totals and get the same copy count. Null and empty texts have
    zero tokens and fall back to the priors. Other columns are ignored.
    """
    if not 0 < most_rate < float("inf"):
        raise ValueError("most_rate must be positive and finite")
    source_weights = source_weights or {}
    if any(
        not weight >= 0
        for weight in (*domain_weights.values(), *source_weights.values())
    ):
        raise ValueError("weights must not be negative")
    memberships = scratch.materialize(
        classifier.memberships(docs, "source"), "memberships"
    )
    # Wrap the join key in a struct to make it null-safe: structs with null fields compare equal.
    memberships = memberships.withColumn("source_key", struct("source"))
    domains = classifier.domains
    sources = scratch.materialize(source_totals(memberships, len(domains)), "sources")

    totals = sources.agg(
        F.sum("found"), *[F.sum(f"found{i}") for i in range(len(domains))]
    ).first()
    total_tokens, *domain_tokens = (n_tokens or 0.0 for n_tokens in totals)
    budget = total_tokens if token_budget is None else token_budget
    targets = _compute_domain_targets(
        dict(zip(domains, domain_tokens)), domain_weights, budget
    )
    sources = _with_source_targets(sources, source_weights, source_temperature, budget)

    initial_rate = float(min(budget / total_tokens, most_rate)) if total_tokens else 1.0
    uniform_sample = shiftrightunsigned(xxhash64("row_key", lit(seed)), 11) / float(
        1 << 53
    )
    output_cols = {
        "n_copies": floor(col("rate") + uniform_sample).cast("int"),
        "posteriors": map_from_arrays(
            lit(list(classifier.domains)).cast("array<string>"), "posteriors"
        ),
    }
    problem = SamplingRateProblem(
        memberships,
        sources,
        np.array(domain_tokens),
        np.array(targets),
        float(most_rate),
    )
    with scratch.workspace(docs.sparkSession, "rates") as workspace:
        fit = problem.solve(initial_rate, workspace)
        fitted = scratch.materialize(
            fit.state.drop("source_key").withColumns(output_cols), "mixture"
        )
        by_source = scratch.materialize(
            fit.sources.select("source_key.*", "found", "target", "expected"), "strata"
        )
    by_domain = [
        (DOMAIN, *row)
        for row in zip(domains, domain_tokens, targets, fit.expected.tolist())
        if row[1] > 0
    ]
    domain_strata = create_local_dataframe(docs.sparkSession, by_domain, STRATA_SCHEMA)
    source_strata = by_source.selectExpr(
        f"'{SOURCE}' AS kind", "string(source) AS name", "found", "target", "expected"
    )
    return Mixture(fitted, domain_strata.unionByName(source_strata))


def _compute_domain_targets(
    sizes: Mapping[str, float], weights: Mapping[str, float], budget: float
) -> list[float]:
    shares = {
        name: size / sum(sizes.values()) for name, size in sizes.items() if size > 0
    }
    active_weights = {name: weights[name] for name in shares if name in weights}
    scale = sum(shares[name] for name in active_weights) / (
        sum(active_weights.values()) or 1
    )
    return [
        budget
        * (
            active_weights[name] * scale
            if name in active_weights
            else shares.get(name, 0.0)
        )
        for name in sizes
    ]


def _with_source_targets(
    sources: DataFrame, weights: Mapping[str, float], temperature: float, budget: float
) -> DataFrame:
    """Add a ``target`` column by applying the domain weighting rule to temperature-scaled source sizes."""
    weighted = sources.withColumn("weight", lit(None).cast("double"))
    if weights:
        weights_df = create_local_dataframe(
            sources.sparkSession,
            zip(weights, map(float, weights.values())),
            WEIGHT_SCHEMA,
        )
        join_condition = col("source_key.source").cast("string").eqNullSafe(col("name"))
        weighted = sources.join(broadcast(weights_df), join_condition, "left")
    scaled_size = F.pow("found", 1 / temperature)
    weight = col("weight")
    totals = weighted.agg(
        F.sum(scaled_size), F.sum(when(weight.isNotNull(), scaled_size)), F.sum(weight)
    ).first()
    total_size, weighted_size, total_weight = (total or 1.0 for total in totals)
    share = coalesce(weight * (weighted_size / total_weight), scaled_size) / total_size
    return weighted.select(*sources.columns, (share * float(budget)).alias("target"))
