from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, expr

from tests.llm.support import (
    kept_clashing_columns,
    random_text,
    has_no_python_udfs,
    with_conflicting_columns,
)
from waxledger.llm import queries
from waxledger.llm.documents import read
from waxledger.llm.mixing import descent, fit_mixture, train_domain_classifier
from waxledger.sources.tables import create_local_dataframe

SCHEMA = "doc_id bigint, source string, text string"


def make_mixed_domain_text(seed, n_law, n_code):
    return f"{random_text(seed, n_law, 'ab')}\n{random_text(seed, n_code, 'xy')}"


@pytest.fixture(scope="module")
def classifier(spark):
    docs = create_local_dataframe(
        spark,
        [
            (n, "s", make_mixed_domain_text(n, 60 * (n % 2), 60 - 60 * (n % 2)))
            for n in range(41)
        ],
        SCHEMA,
    )
    labels = [(n, ["code", "law"][n % 2]) for n in range(40)] + [
        (40, None),
        (None, "law"),
        (99, "unseen"),
    ]
    return train_domain_classifier(
        docs, create_local_dataframe(spark, labels, "doc_id bigint, domain string")
    )


@pytest.fixture(scope="module")
def corpus(spark):
    word_counts = [(30, 0), (25, 0), (40, 1), (0, 20), (3, 3)]
    rows = [
        (
            n,
            "hot" if n % 3 else f"s{n % 2}",
            make_mixed_domain_text(n, *word_counts[n % 5]),
        )
        for n in range(1500)
    ]
    return create_local_dataframe(spark, rows, SCHEMA)


def test_expected_and_sampled_token_counts_meet_targets(classifier, corpus):
    mixture = fit_mixture(
        corpus,
        classifier,
        {"law": 1, "code": 1, "absent": 5},
        {"hot": 2, "s0": 1, "s1": 1},
    )
    rows = mixture.rates().collect()
    total = sum(row.n_tokens for row in rows)
    assert total == 300 * 122 and all(0 <= row.rate <= 4 for row in rows)
    assert any(0.1 < row.posteriors["law"] < 0.9 for row in rows)
    for weight_col, tolerance in (("rate", 0.01), ("n_copies", 0.05)):
        for domain in ("law", "code"):
            domain_tokens = sum(
                row[weight_col] * row.n_tokens * row.posteriors[domain] for row in rows
            )
            assert domain_tokens == pytest.approx(total / 2, rel=tolerance)
        hot_source_tokens = sum(
            row[weight_col] * row.n_tokens for row in rows if row.source == "hot"
        )
        assert hot_source_tokens == pytest.approx(total / 2, rel=tolerance)
    resampled = mixture.resample(corpus)
    assert Counter(row.doc_id for row in resampled.collect()) == {
        r.doc_id: r.n_copies for r in rows if r.n_copies
    }
    assert has_no_python_udfs(resampled) and has_no_python_udfs(
        classifier.memberships(corpus)
    )


def tokens_by_source(mixture, rate_expr):
    return dict(
        mixture.rates()
        .groupBy("source")
        .agg(expr(f"sum({rate_expr} * n_tokens * n_rows)"))
        .collect()
    )


@pytest.mark.parametrize("is_large", [False, True])
def test_meets_per_source_targets_with_many_sources(
    spark, classifier, request, monkeypatch, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr(descent, "FEW_SOURCES", -1)
    names = [None, "", *[f"s{n}" for n in range(248)]]
    sources = [name for n, name in enumerate(names) for _ in range(1 + n % 3)] + [
        "hot"
    ] * 300
    docs = create_local_dataframe(
        spark,
        [
            (n, source, make_mixed_domain_text(n, 10, 10))
            for n, source in enumerate(sources)
        ],
        SCHEMA,
    )
    mixture = fit_mixture(
        docs,
        replace(classifier, domains=["code"], log_priors=[0.0]),
        {},
        source_temperature=2,
    )
    weights = {name: n_docs**0.5 for name, n_docs in Counter(sources).items()}
    targets = {
        name: 20 * len(sources) * weight / sum(weights.values())
        for name, weight in weights.items()
    }
    assert tokens_by_source(mixture, "rate") == pytest.approx(targets, rel=0.01)


def test_meets_source_and_domain_targets_jointly_with_many_sources(spark, classifier):
    rows = [
        (n, f"s{n // 4}", make_mixed_domain_text(n, *[(30, 0), (0, 10)][n % 2]))
        for n in range(800)
    ]
    mixture = fit_mixture(
        create_local_dataframe(spark, rows, SCHEMA),
        classifier,
        {"law": 1, "code": 1},
        source_temperature=2,
    )
    assert tokens_by_source(mixture, "rate") == pytest.approx(
        {f"s{n}": 80 for n in range(200)}, rel=0.006
    )
    assert sum(
        tokens_by_source(mixture, "rate * posteriors['code']").values()
    ) == pytest.approx(8000, rel=0.006)


def test_other_sources_converge_when_one_target_is_infeasible(
    spark, classifier, caplog
):
    sizes = {"tiny": 1, "small": 300, "large": 899}
    docs = create_local_dataframe(
        spark,
        [(size, name, random_text(size, size)) for name, size in sizes.items()],
        SCHEMA,
    )
    mixture = fit_mixture(
        docs,
        replace(classifier, domains=[], log_priors=[]),
        {},
        dict.fromkeys(sizes, 1),
    )
    assert tokens_by_source(mixture, "rate") == pytest.approx(
        {"tiny": 4, "small": 400, "large": 400}, rel=0.012
    )
    assert "not all met" in caplog.text


def test_meets_targets_with_near_uniform_posteriors(classifier, corpus):
    scaled_weights = {name: col(name) / 500 for name in ("w0", "w1")}
    low_confidence_classifier = replace(
        classifier, weights=classifier.weights.withColumns(scaled_weights)
    )
    mixture = fit_mixture(
        corpus, low_confidence_classifier, {"law": 0.497, "code": 0.503}
    )
    assert all(0.47 < row.posteriors["law"] < 0.53 for row in mixture.rates().collect())
    assert mixture.found != pytest.approx(mixture.targets, rel=0.01)
    assert mixture.expected == pytest.approx(mixture.targets, rel=0.006)


def test_fit_terminates_with_near_uniform_posteriors_and_infeasible_targets(
    classifier, corpus
):
    scaled_weights = {name: col(name) / 500 for name in ("w0", "w1")}
    low_confidence_classifier = replace(
        classifier, weights=classifier.weights.withColumns(scaled_weights)
    )
    mixture = fit_mixture(
        corpus, low_confidence_classifier, {"law": 0.48, "code": 0.52}
    )
    law_key = ("domain", "law")
    assert (
        mixture.targets[law_key]
        < mixture.expected[law_key]
        < 0.99 * mixture.found[law_key]
    )
    assert mixture.expected["source", "hot"] == pytest.approx(
        mixture.targets["source", "hot"], rel=0.01
    )
    assert all(0 <= row.rate <= 4 for row in mixture.rates().collect())


def test_infeasible_targets_yield_bounded_least_squares_solution(classifier, corpus):
    mixture = fit_mixture(corpus, classifier, {"law": 0, "code": 1}, most_rate=2)
    rows = mixture.rates().collect()
    memberships = np.array(
        [
            [r.posteriors.get(name, r.source == name) for _, name in mixture.found]
            for r in rows
        ],
        float,
    )
    token_counts = np.array([row.n_tokens for row in rows])
    sizes, targets = (
        np.array([totals[key] for key in mixture.found])
        for totals in (mixture.found, mixture.targets)
    )

    def compute_residuals(rates):
        return ((rates * token_counts) @ memberships - targets) / sizes

    reference_rates = np.ones(len(rows))
    for _ in range(3000):
        reference_rates = np.clip(
            reference_rates - 0.5 * memberships @ compute_residuals(reference_rates),
            0,
            2,
        )
    fitted_rates = np.array([row.rate for row in rows])
    assert fitted_rates.max() == 2 and compute_residuals(
        fitted_rates
    ) ** 2 @ sizes <= 1.02 * (compute_residuals(reference_rates) ** 2 @ sizes)


def test_handles_edge_case_rows_and_conflicting_columns(spark, classifier):
    rows = [
        (1, None, None),
        (2, "", " "),
        (None, "s", "ab ab"),
        *[(3, None, "xy")] * 2,
        (4, "s", "ab " * 200_000),
    ]
    docs = with_conflicting_columns(create_local_dataframe(spark, rows, SCHEMA))
    mixture = fit_mixture(docs, classifier, {}, token_budget=2 * 200_004)
    assert {
        row.doc_id: (row.n_rows, row.n_tokens, row.n_copies)
        for row in mixture.rates().collect()
    } == {
        1: (1, 0, 2),
        2: (1, 0, 2),
        None: (1, 2, 2),
        3: (2, 1, 2),
        4: (1, 200_000, 2),
    }
    doubled = mixture.resample(docs).collect()
    assert Counter(row[:3] for row in doubled) == Counter(rows * 2) and all(
        map(kept_clashing_columns, doubled)
    )
    assert (
        fit_mixture(docs.limit(0), classifier, {"law": 1})
        .resample(docs.limit(0))
        .collect()
        == []
    )


def test_meets_source_targets_without_labels(spark, corpus):
    untrained = train_domain_classifier(
        corpus, create_local_dataframe(spark, [], "doc_id bigint, domain string")
    )
    mixture = fit_mixture(corpus, untrained, {"law": 1}, {"hot": 1, "s0": 1, "s1": 1})
    assert list(mixture.expected.values()) == pytest.approx([100 * 122] * 3, rel=0.01)


def test_training_mixture_meets_targets_and_predicts_language_of_unlabelled_documents(
    spark, sample_dir
):
    docs = read(spark, sample_dir, "documents")
    mixture = queries.fit_training_mixture(spark, docs, sample_dir)
    assert mixture.expected == pytest.approx(mixture.targets, rel=0.05)
    assert (
        mixture.targets["domain", queries.LOW_QUALITY]
        < mixture.found["domain", queries.LOW_QUALITY]
    )
    unlabelled = docs.join(
        read(spark, sample_dir, "labels"), "doc_id", "left_anti"
    ).select("doc_id", "lang")
    is_correct = expr("int(posteriors[lang] + posteriors['low_quality'] > 0.5)")
    assert (
        mixture.rates().join(unlabelled, "doc_id").agg(avg(is_correct)).first()[0]
        > 0.95
    )
