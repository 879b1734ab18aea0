"""Match the grammar against document clauses and aggregate the matches into a toxicity score."""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import chain
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from waxledger.llm.documents import to_arrow_batch_schema, text_or_empty
from waxledger.llm.toxicity.grammar import (
    ABUSIVE,
    TARGETED_WEIGHT,
    END,
    OTHER,
    build_attack_grammar,
)
from waxledger.llm.toxicity.lexicon import SEED_CLASSES, SEED_WEIGHTS, STEM_WILDCARD
from waxledger.llm.toxicity.transducers import Transducer, find_rewrites
from waxledger.operators.sizing import repartition_small_input

THRESHOLD = 0.3

# Punctuation at the end of a quote does not end the clause, so the quote stays with a trailing "she said".
CLAUSE_END = re.compile(r'\n|[.!?;](?![.!?]{0,2}["“”»])')
TOKEN = re.compile(r"""(?<=\w)'(?:t|ll|re|s)\b|[^\W_]+|[,:"“”„«»()—]""")

# Longer texts get square-root length normalization, so an isolated word cannot flag a long document.
# Targeted attacks are exempt and keep their full weight at any length, for both seed and learned terms.
SHORT_TEXT_CHARS = 500

EXCERPT_TOKENS = 8
VERDICT_SCHEMA = "score double, n_attacks int, worst_kind string, worst_clause string"


@dataclass(frozen=True)
class ToxicityModel:
    """Weights for attack terms, plus the background evidence applied to every text.

    The defaults give the untrained model. Terms without a seed word class are treated as abusive.
    """

    weights: Mapping[str, float] = field(default_factory=SEED_WEIGHTS.copy)
    background: float = 0.01


class Attack(NamedTuple):
    """A single grammar match. ``force`` is its path weight, length-normalized if below ``TARGETED_WEIGHT``."""

    term: str
    kind: str
    force: float
    excerpt: str


class ClauseMatcher:
    """Runs the grammar on the clauses that contain at least one of the given terms."""

    def __init__(self, grammar: Transducer, terms: Collection[str]):
        self._grammar = grammar
        self._terms = set(terms)
        self._stem_lengths = sorted(
            {len(term) - 1 for term in terms if term.endswith(STEM_WILDCARD)}
        )
        self._finder = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for term in terms:
            self._finder.add_word(term.removesuffix(STEM_WILDCARD))
        self._finder.make_automaton()

    def attacks(self, text: str) -> Iterator[Attack]:
        """Yield all attacks in ``text``. A word matching several terms yields one attack per term."""
        length_norm = math.sqrt(max(1.0, len(text) / SHORT_TEXT_CHARS))
        for clause in self._clauses_with_terms(text.lower().replace("’", "'")):
            tokens = TOKEN.findall(clause)
            classes = (
                SEED_CLASSES.get(token) or (ABUSIVE if self._terms_of(token) else OTHER)
                for token in tokens
            )
            for position, kind, weight in find_rewrites(
                self._grammar, chain(classes, [END])
            ):
                excerpt = " ".join(
                    tokens[
                        max(0, position - EXCERPT_TOKENS) : position + EXCERPT_TOKENS
                    ]
                )
                for term in self._terms_of(tokens[position]):
                    yield Attack(
                        term,
                        kind,
                        weight if weight >= TARGETED_WEIGHT else weight / length_norm,
                        excerpt,
                    )

    def _terms_of(self, word: str) -> list[str]:
        forms = [
            word,
            *[
                word[:length] + STEM_WILDCARD
                for length in self._stem_lengths
                if length <= len(word)
            ],
        ]
        return [form for form in forms if form in self._terms]

    def _clauses_with_terms(self, text: str) -> Iterator[str]:
        match_starts = [
            last + 1 - length
            for last, length in (self._finder.iter(text) if self._terms else ())
            if last < length or not text[last - length].isalnum()
            if not text[last + 1 : last + 2].isalnum()
            or text[last + 1 - length : last + 1] + STEM_WILDCARD in self._terms
        ]
        if match_starts:
            bounds = [
                0,
                *[match.end() for match in CLAUSE_END.finditer(text)],
                len(text),
            ]
            for end_index in sorted(
                {bisect_right(bounds, start) for start in match_starts}
            ):
                yield text[bounds[end_index - 1] : bounds[end_index]]


def _score_attacks(attacks: Iterator[Attack], model: ToxicityModel) -> tuple:
    evidence = model.background
    n_attacks = 0
    worst = (0.0, None, None)
    for attack in attacks:
        weight = attack.force * model.weights[attack.term]
        evidence = evidence + weight
        n_attacks = n_attacks + 1
        if weight > worst[0]:
            worst = (weight, attack.kind, attack.excerpt)
    return -math.expm1(-evidence), n_attacks, *worst[1:]


def _toxicity_column(model: ToxicityModel) -> Column:
    grammar = build_attack_grammar()
    result_type = pa.struct(to_arrow_batch_schema(VERDICT_SCHEMA))

    @arrow_udf(VERDICT_SCHEMA)
    def toxicity_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = ClauseMatcher(grammar, model.weights)
        for texts in batches:
            yield pa.array(
                [
                    _score_attacks(matcher.attacks(text.as_py()), model)
                    for text in texts
                ],
                result_type,
            )

    return toxicity_udf(text_or_empty())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` struct column with ``score``, ``n_attacks``, ``worst_kind`` and ``worst_clause``.

    The score is the probability, from 0 to 1, that at least one matched clause is toxic. It depends
    only on the full text, so duplicate rows get the same score. Null and empty texts get the model's
    background score and a null worst clause. Ties for the worst clause go to the first match.
    All other columns pass through, and large inputs are not shuffled.
    """
    return repartition_small_input(docs).withColumn("toxicity", _toxicity_column(model))


def without_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged. Null and empty texts are kept."""
    return repartition_small_input(docs).filter(
        _toxicity_column(model)["score"] < threshold
    )
