"""Learn abusive terms and the weights of all terms from labelled documents."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    explode_outer,
    expr,
    length,
    log,
    lower,
    split,
)

from waxledger.llm.documents import (
    to_arrow_batch_schema,
    rows_to_batches,
    batches_to_rows,
)
from waxledger.llm.labelled import sample_labelled_documents
from waxledger.llm.toxicity.grammar import build_attack_grammar
from waxledger.llm.toxicity.lexicon import SEED_CLASSES, SEED_WEIGHTS, STEM_WILDCARD
from waxledger.llm.toxicity.scoring import ClauseMatcher, ToxicityModel
from waxledger.operators.sizing import repartition_small_input
from waxledger.sources import scratch

MAX_EXAMPLES = 30_000
MAX_LEARNED_TERMS = 1000

# Stems let the model generalize to unseen forms of a word.
STEM_LENGTHS = (5, 7)
MAX_WORD_LENGTH = 40

# Minimum toxic document count and lift (toxic over clean document rate) for a candidate term.
MIN_TOXIC_DOCUMENTS = 2
MIN_LIFT = 4

# These caps keep a negated or reported attack, and a text without attacks, below the threshold.
MAX_WEIGHT = 2.0
MAX_BACKGROUND_WEIGHT = 0.1

# L1 and L2 regularization strengths.
SPARSITY, SHRINKAGE = 0.5, 0.1
FITTING_STEPS = 200


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_LEARNED_TERMS,
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` rows of ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    Spark counts words and stems by label, and the ``max_terms`` most discriminative are added to the
    lexicon. Their grammar matches are then used as features to fit the term weights to the labels.
    Words that only co-occur with real insults add no predictive value and are dropped.

    Null labels are ignored and duplicate texts count once. Returns the untrained model unless
    both classes are present.
    """
    valid_labels = labels.filter(col("toxic").isNotNull()).select(
        "doc_id", (col("toxic").cast("int") > 0).alias("toxic")
    )
    with scratch.workspace(docs.sparkSession, "toxicity-examples") as workspace:
        sample = workspace.materialize(
            sample_labelled_documents(docs, valid_labels, max_examples)
            .select("toxic", "text")
            .distinct()
        )
        class_counts = dict(sample.groupBy("toxic").count().collect())
        if len(class_counts) < 2:
            return ToxicityModel()
        examples = repartition_small_input(sample)
        terms = [
            *SEED_WEIGHTS,
            *_select_discriminative_terms(
                examples, class_counts[True], class_counts[False], max_terms
            ),
        ]
        features = _build_term_features(examples, terms).toArrow()
    *weights, background = _fit_weights(
        features, [SEED_WEIGHTS.get(term, 0.0) for term in terms], class_counts
    )
    return ToxicityModel(
        {term: weight for term, weight in zip(terms, weights) if weight >= 0.01},
        background,
    )


def _select_discriminative_terms(
    examples: DataFrame, n_toxic: int, n_clean: int, max_terms: int
) -> list[str]:
    """Select the words and stems most overrepresented in toxic documents relative to clean ones."""
    words = array_distinct(split(lower("text"), r"[^\p{L}\p{N}]+"))
    stems = [
        expr(
            f"array_distinct(transform(filter(words, w -> length(w) >= {n}), w -> left(w, {n}) || '{STEM_WILDCARD}'))"
        )
        for n in STEM_LENGTHS
    ]
    occurrences = examples.select("toxic", words.alias("words")).select(
        "toxic", explode_outer(concat("words", *stems)).alias("term")
    )
    counts = occurrences.groupBy("term").agg(
        expr("count_if(toxic) AS in_toxic"), expr("count_if(NOT toxic) AS in_clean")
    )
    lift = (col("in_toxic") / n_toxic) / ((col("in_clean") + 0.25) / n_clean)
    is_new = length("term").between(1, MAX_WORD_LENGTH) & ~col("term").isin(
        *SEED_CLASSES
    )
    candidates = counts.filter(
        (col("in_toxic") >= MIN_TOXIC_DOCUMENTS) & (lift >= MIN_LIFT) & is_new
    )
    top_terms = candidates.orderBy((col("in_toxic") * log(lift)).desc(), "term").limit(
        max_terms
    )
    return [row.term for row in top_terms.collect()]


def _build_term_features(examples: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Build a sparse feature row for each example with attacks: label, term indices and total ``force`` per term."""
    schema = "toxic boolean, terms array<int>, forces array<double>"
    grammar = build_attack_grammar()
    batch_schema = to_arrow_batch_schema(schema)
    term_to_index = {term: index for index, term in enumerate(terms)}

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        matcher = ClauseMatcher(grammar, terms)
        for toxic, text in batches_to_rows(batches):
            features = Counter()
            for attack in matcher.attacks(text):
                features[term_to_index[attack.term]] += attack.force
            if features:
                yield toxic, list(features), list(features.values())

    return examples.mapInArrow(
        lambda batches: rows_to_batches(extract_features(batches), batch_schema), schema
    )


def _fit_weights(
    features: pa.Table, priors: Sequence[float], class_counts: dict[bool, int]
) -> list[float]:
    """Fit a noisy-OR model, P(toxic) = 1 - exp(-evidence), and return the term weights followed by the background.

    The penalised log-likelihood is concave. Each multiplicative update uses the ratio of the gradient's
    positive part (toxic examples) to its negative part (clean examples), which keeps weights positive.
    Seed weights act as priors and are retained for terms with no matches in the training data.
    """
    priors, n_terms = np.array(priors), len(priors)
    example_ids = pc.list_parent_indices(features["terms"].combine_chunks()).to_numpy()
    term_ids, feature_values = (
        pc.list_flatten(features[name]).to_numpy() for name in ("terms", "forces")
    )
    is_toxic = features["toxic"].to_numpy()
    grad_neg = (
        np.bincount(term_ids, feature_values * ~is_toxic[example_ids], n_terms)
        + SPARSITY
    )
    prior_strength = priors * (SPARSITY + SHRINKAGE * priors)
    n_unmatched_toxic = class_counts[True] - is_toxic.sum()

    weights, background = np.full(n_terms, 0.3), 0.01
    for _ in range(FITTING_STEPS):
        evidence = background + np.bincount(
            example_ids, feature_values * weights[term_ids], len(is_toxic)
        )
        evidence_grad = is_toxic / np.expm1(np.minimum(evidence, 50))
        grad_pos = (
            np.bincount(term_ids, feature_values * evidence_grad[example_ids], n_terms)
            + prior_strength / weights
        )
        weights = np.clip(
            weights * (grad_pos / (grad_neg + SHRINKAGE * weights)) ** 0.2,
            1e-9,
            MAX_WEIGHT,
        )
        background_grad_pos = evidence_grad.sum() + n_unmatched_toxic / np.expm1(
            background
        )
        background = np.clip(
            background * (background_grad_pos / class_counts[False]) ** 0.2,
            1e-4,
            MAX_BACKGROUND_WEIGHT,
        )
    return np.append(weights, background).round(6).tolist()
