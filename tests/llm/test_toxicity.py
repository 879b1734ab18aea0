"""Tests for toxicity scoring. All insults and threats are synthetic test data."""

import itertools

import pytest
from pyspark.sql.functions import col, when

from tests.llm.support import (
    make_documents,
    kept_clashing_columns,
    random_text,
    with_conflicting_columns,
)
from waxledger.llm import queries
from waxledger.llm.documents import read
from waxledger.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    score_toxicity,
    train_toxicity,
    without_toxic,
)
from waxledger.llm.toxicity.transducers import (
    DONE,
    Transducer,
    compose,
    find_rewrites,
    compile_transducer,
)
from waxledger.sources.tables import create_local_dataframe

TOXIC_EXAMPLES = {
    "You are an idiot.": "insult",
    "What an utter moron!": "insult",
    "I said you are an idiot": "insult",
    "No, you’re a LOSER": "insult",
    "She said hello. You are an idiot.": "insult",
    "It is not funny but you are pathetic": "insult",
    "I will kill you": "threat",
    "I'll find and hurt your family": "threat",
    "Kill yourself.": "threat",
    "I hope you die": "curse",
    "Your brother is a little coward": "insult",
    "You two boys are losers": "insult",
    "She said hello but you are an idiot": "insult",
    'He said "hello." You are an idiot.': "insult",
    '"You are an idiot," I said.': "insult",
    '"You are an idiot"': "insult",
    '"I will kill you': "threat",
}
NON_TOXIC_EXAMPLES = [
    "You are not an idiot.",
    "You aren't stupid",
    'He said, "you are an idiot"',
    "The witness testified that the man shouted: I will kill you",
    "I will never hurt you",
    "I will kill the process",
    "Smoking can kill you",
    "The battery will die",
    "Take out the trash",
    "Die Katze will die Maus",
    "A foolproof plan for Scunthorpe",
    "They take out the trash",
    "Empty your trash",
    "You know it is useless",
    "I will kill it for you",
    '"You are an idiot," she said.',
    "“I will kill you!” the man shouted.",
    'He wrote "nice try, but you are a loser"',
]


def test_toxicity_depends_on_clause_context(spark):
    scored = dict(
        score_toxicity(
            make_documents(spark, [*TOXIC_EXAMPLES, *NON_TOXIC_EXAMPLES]),
            ToxicityModel(),
        )
        .drop("doc_id")
        .collect()
    )
    assert {
        text: toxicity.worst_kind
        for text, toxicity in scored.items()
        if toxicity.score >= THRESHOLD
    } == TOXIC_EXAMPLES


def test_filters_long_documents_only_for_targeted_attacks(spark):
    clauses = [
        "I will kill you",
        "You are an idiot",
        "Take out the trash. " * 10,
        'He said "you are an idiot"',
    ]
    docs_df = make_documents(
        spark,
        [
            f"{random_text(1, 20_000)}. {clause}. {random_text(2, 20_000)}"
            for clause in clauses
        ],
    )
    assert sorted(
        row.doc_id for row in without_toxic(docs_df, ToxicityModel()).collect()
    ) == [2, 3]


def test_targeted_learned_term_score_is_independent_of_document_length(spark):
    targeted = [
        "You are a grumbla",
        "Du bist ein Grumbler",
        "Tu es un grumbleur",
        "Eres un grumblo",
    ]
    non_toxic = [
        "The grumbla",
        "Du bist kein Grumbler",
        "No eres un grumblo",
        'Er sagte "du bist ein Grumbler"',
    ]
    prefix = random_text(1, 20_000)
    suffix = random_text(2, 20_000)
    docs_df = make_documents(
        spark,
        [
            *targeted,
            *[f"{prefix}. {clause}. {suffix}" for clause in targeted + non_toxic],
        ],
    )
    scored_df = score_toxicity(docs_df, ToxicityModel({"grumbl*": 2.0})).select(
        "doc_id", "toxicity.score"
    )
    scores = [score for _, score in sorted(scored_df.collect())]
    assert [score >= THRESHOLD for score in scores] == [True] * 8 + [False] * 4
    assert scores[4:8] == scores[:4]


def test_transducer_composition_matches_sequential_application():
    def mark_a(state, symbol):
        return [(symbol, 1.0, state)] + [("A", 2.0, DONE)] * (symbol == "a")

    def weight_by_b_count(b_count, symbol):
        return [
            (
                (symbol, 1.0 + b_count, DONE)
                if symbol == "A"
                else (symbol, 1.0, min(b_count + (symbol == "b"), 2))
            )
        ]

    composed = compile_transducer(
        compose(Transducer([0], mark_a), Transducer([0], weight_by_b_count)), "ab"
    )
    for word in itertools.product("ab", repeat=6):
        expected = [
            (pos, "A", 2.0 * (1 + min(word[:pos].count("b"), 2)))
            for pos in range(6)
            if word[pos] == "a"
        ]
        assert list(find_rewrites(composed, word)) == expected


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    trailing_attack = random_text(1, 100_000) + ". You are scum." * 40
    rows = [
        (1, None),
        (2, ""),
        (None, "you idiot"),
        *[(3, "you idiot")] * 2,
        (4, trailing_attack),
        (5, "x" * 10**6),
    ]
    docs_df = with_conflicting_columns(make_documents(spark, rows), "toxicity")
    scored_rows = score_toxicity(docs_df, ToxicityModel()).collect()
    assert sorted(
        (row.doc_id or 0, row.toxicity.score >= THRESHOLD) for row in scored_rows
    ) == [
        (0, True),
        (1, False),
        (2, False),
        (3, True),
        (3, True),
        (4, True),
        (5, False),
    ]
    assert all(
        0 < row.toxicity.score <= 1 and kept_clashing_columns(row)
        for row in scored_rows
    )
    non_toxic_rows = without_toxic(docs_df, ToxicityModel()).collect()
    assert sorted((row.doc_id, row.toxicity) for row in non_toxic_rows) == [
        (1, "toxicity"),
        (2, "toxicity"),
        (5, "toxicity"),
    ]
    assert score_toxicity(docs_df.limit(0), ToxicityModel()).collect() == []


def test_training_learns_toxic_stem_and_ignores_context_words(spark):
    suffixes = ["a", "en", "ich", "um", "os"]
    toxic = [
        f"{random_text(n, 20)} grumbl{suffixes[n % 5]} {random_text(-n, 9)}"
        for n in range(40)
    ]
    near_duplicates = [f"lighthouse keeper grumbla grumblen {n}" for n in range(30)]
    non_toxic = [random_text(n, 30) for n in range(100, 400)]
    labels = [1] * 70 + [0] * 299 + [None]
    labels_df = create_local_dataframe(
        spark, enumerate(labels), "doc_id bigint, toxic int"
    )
    model = train_toxicity(
        make_documents(spark, toxic + near_duplicates + non_toxic), labels_df
    )
    eval_texts = [
        "a grumbleth day",
        "not grumbla",
        "the lighthouse keeper",
        "you idiot",
        "take out the trash",
    ]
    assert sorted(
        row.doc_id
        for row in without_toxic(make_documents(spark, eval_texts), model).collect()
    ) == [1, 2, 4]
    assert all(
        train_toxicity(make_documents(spark, texts), labels_df) == ToxicityModel()
        for texts in (toxic, [])
    )


def test_held_out_recall_and_precision(spark, large_dir):
    scored_df = queries.toxicity_scores(spark, large_dir).join(
        read(spark, large_dir, "labels"), "doc_id"
    )
    counts = {
        (t, p): n
        for t, p, n in scored_df.filter("held_out")
        .groupBy("toxic", "predicted")
        .count()
        .collect()
    }
    assert counts[1, 1] / (counts[1, 1] + counts.get((1, 0), 0)) > 0.85
    assert counts[1, 1] / (counts[1, 1] + counts.get((0, 1), 0)) > 0.9


@pytest.mark.parametrize("flipped", [0, 1])
def test_held_out_labels_do_not_leak_into_training(spark, tiny_dir, tmp_path, flipped):
    read(spark, tiny_dir, "documents").write.parquet(f"{tmp_path}/documents.parquet")
    modified_label = when(queries.is_held_out(), flipped).otherwise(col("toxic"))
    read(spark, tiny_dir, "labels").withColumn("toxic", modified_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert queries.train_toxicity_model(
        spark, str(tmp_path)
    ) == queries.train_toxicity_model(spark, tiny_dir)
