"""A naive Bayes domain classifier over hashed word features."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    explode_outer,
    greatest,
    lit,
    log,
    pmod,
    posexplode_outer,
    regexp_replace,
    split,
    sqrt,
    when,
)

from waxledger.llm.documents import row_key, text_or_empty
from waxledger.llm.labelled import sample_labelled_documents
from waxledger.operators.sizing import repartition_small_input
from waxledger.sources import scratch

MAX_EXAMPLES = 10_000

# The model has one row per bucket and one weight column per domain, so these limits cap its broadcast size.
N_BUCKETS = 1 << 16
MAX_DOMAINS = 64

SMOOTHING = 0.5


def _split_words() -> Column:
    """Split ``text`` on whitespace. The result may contain empty strings."""
    return split(regexp_replace(text_or_empty(), r"[\t-\r]", " "), " ")


def _word_bucket() -> Column:
    """Return the hash bucket of the ``word`` column, or null if the word is empty."""
    return when(col("word") != "", pmod(F.hash("word"), N_BUCKETS)).alias("bucket")


@dataclass(frozen=True)
class DomainClassifier:
    """A fitted model. ``weights`` holds the per-domain log-likelihoods (``w0``, ``w1``...) of each word ``bucket``."""

    domains: Sequence[str]
    log_priors: Sequence[float]
    weights: DataFrame

    def memberships(self, docs: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return ``row_key``, ``passthrough_cols``, ``n_rows``, ``n_tokens`` and ``posteriors`` per distinct document.

        Tokens are words. Naive Bayes assumes they are independent, which makes it overconfident, so the
        log-likelihood is divided by the square root of the word count. Documents without words get the priors.
        Word weights are aggregated map-side, so only one narrow row per document is shuffled.
        """
        domain_indices = range(len(self.domains))
        texts = repartition_small_input(
            docs.select(row_key(), *passthrough_cols, "text")
        )
        words = texts.select(
            "row_key.*",
            *passthrough_cols,
            posexplode_outer(_split_words()).alias("position", "word"),
        )
        weighted_words = words.withColumn("bucket", _word_bucket()).join(
            broadcast(self.weights), "bucket", "left"
        )
        doc_totals = weighted_words.groupBy("doc_id", "hash", *passthrough_cols).agg(
            count_if(col("position") == 0).alias("n_rows"),
            F.count("bucket").alias("n_words"),
            *[F.sum(f"w{i}").alias(f"w{i}") for i in domain_indices],
        )
        damping = sqrt(
            greatest(col("n_words").cast("double") * col("n_rows"), lit(1.0))
        )
        logits = [
            coalesce(col(f"w{i}") / damping, lit(0.0)) + self.log_priors[i]
            for i in domain_indices
        ]
        odds = doc_totals.withColumn(
            "logits", array(*logits).cast("array<double>")
        ).selectExpr(
            "*", "transform(logits, logit -> exp(logit - array_max(logits))) AS odds"
        )
        return odds.selectExpr(
            "struct(doc_id, hash) AS row_key",
            *passthrough_cols,
            "n_rows",
            "n_words div n_rows AS n_tokens",
            "transform(odds, one -> one / aggregate(odds, 0D, (total, other) -> total + other)) AS posteriors",
        )


def train_domain_classifier(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DomainClassifier:
    """Train a classifier on up to ``max_examples`` rows of ``labels`` (``doc_id``, ``domain``).

    Null labels are ignored. If there are no training examples, the classifier has no domains.
    """
    valid_labels = labels.select("doc_id", col("domain").cast("string")).dropna()
    with scratch.workspace(docs.sparkSession, "domain-examples") as workspace:
        sample = workspace.materialize(
            sample_labelled_documents(docs, valid_labels, max_examples)
        )
        doc_counts = dict(
            sample.groupBy("domain").count().orderBy("domain").take(MAX_DOMAINS + 1)
        )
        if len(doc_counts) > MAX_DOMAINS:
            raise ValueError(f"there may be at most {MAX_DOMAINS} domains")
        words = repartition_small_input(sample).select(
            "domain", explode_outer(_split_words()).alias("word")
        )
        bucket_counts = workspace.materialize(
            words.groupBy("domain", _word_bucket()).count().dropna()
        )
        word_totals = dict(bucket_counts.groupBy("domain").sum("count").collect())

        def log_likelihood(domain: str) -> Column:
            frequency = F.sum(when(col("domain") == domain, col("count")).otherwise(0))
            return log(
                (frequency + SMOOTHING)
                / (word_totals.get(domain, 0) + SMOOTHING * N_BUCKETS)
            )

        weight_cols = [
            log_likelihood(domain).alias(f"w{i}") for i, domain in enumerate(doc_counts)
        ]
        bucket_weights = bucket_counts.groupBy("bucket").agg(
            F.sum("count").alias("n_uses"), *weight_cols
        )
        weights = scratch.materialize(bucket_weights, "domain-model")
    return DomainClassifier(
        list(doc_counts),
        [math.log(count / sum(doc_counts.values())) for count in doc_counts.values()],
        weights,
    )
