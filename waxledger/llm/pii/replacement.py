"""Spark job that detects PII entities, assigns collision-free surrogates and rewrites the texts."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    arrow_udf,
    col,
    collect_set,
    count_if,
    explode,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from waxledger.llm.documents import (
    to_arrow_batch_schema,
    rows_to_batches,
    row_key,
    text_or_empty,
    join_by_row_key,
)
from waxledger.llm.pii.detection import may_hold_mentions, detect_mentions
from waxledger.llm.pii.names import FEMALE, MALE
from waxledger.llm.pii.surrogates import (
    ATTEMPTS_PER_LENGTH,
    generate_surrogate,
    match_format,
)
from waxledger.operators.sizing import repartition_small_input
from waxledger.operators.skew import salted_join
from waxledger.sources import scratch

MIN_KEY_LENGTH = 16

SPANS_TYPE = "array<struct<start: int, end: int, kind: string>>"


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Pseudonymize ``text`` and add ``surrogates``: each replacement's ``start``, ``end`` and ``kind`` in the new text.

    Replaces names, street, e-mail and IP addresses, phone, card, account and social security numbers,
    and credentials. All mentions of an entity across the corpus map to the same surrogate, formatted
    to match each mention. Surrogates are unique per entity and never equal a real entity in the
    corpus. The result is deterministic for a given ``key`` and corpus; keep the key secret.

    Null, empty and PII-free texts are unchanged and have no surrogates. Duplicate rows are rewritten
    identically, and all other columns pass through. Only texts that may contain PII are shuffled for the rewrite.
    """
    if len(key) < MIN_KEY_LENGTH:
        raise ValueError(f"the key must have at least {MIN_KEY_LENGTH} bytes")
    # Intermediate tables containing raw PII are deleted when this block exits.
    with scratch.workspace(docs.sparkSession, "personal-data") as workspace:
        mentions = workspace.materialize(_extract_mentions(docs))
        assignments = assign_surrogates(_aggregate_entities(mentions), key, workspace)
        edits = salted_join(mentions, assignments, ["kind", "value"]).groupBy("row_key")
        edit = struct("start", "end", "kind", "surrogate")
        edits = scratch.materialize(
            edits.agg(array_sort(collect_set(edit)).alias("surrogates")), "edits"
        )

    result_schema = f"text string, spans {SPANS_TYPE}"
    result_type = pa.struct(to_arrow_batch_schema(result_schema))

    @arrow_udf(result_schema)
    def rewrite(texts: pa.Array, edits: pa.Array) -> pa.Array:
        return pa.array(
            [
                _apply_edits(text.as_py(), row_edits.as_py() or [])
                for text, row_edits in zip(texts, edits)
            ],
            result_type,
        )

    may_contain_pii = arrow_udf(may_hold_mentions, "boolean")(text_or_empty())
    clean_docs = (
        docs.drop("surrogates")
        .filter(~may_contain_pii)
        .withColumn("surrogates", array().cast(SPANS_TYPE))
    )
    candidate_docs = join_by_row_key(docs.filter(may_contain_pii), edits, "surrogates")
    rewritten_docs = candidate_docs.withColumn(
        "surrogates", rewrite("text", "surrogates")
    )
    output_columns = {
        "text": col("surrogates.text"),
        "surrogates": col("surrogates.spans"),
    }
    return clean_docs.union(rewritten_docs.withColumns(output_columns))


def _extract_mentions(docs: DataFrame) -> DataFrame:
    schema = "row_key struct<doc_id: bigint, hash: bigint>, start int, end int, kind string, value string, gender string"
    batch_schema = to_arrow_batch_schema(schema)

    def iter_mention_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for row_index, mentions in detect_mentions(batch["text"]):
                doc_key = batch["row_key"][row_index].as_py()
                yield from ((doc_key, *mention) for mention in mentions)

    texts = repartition_small_input(docs.select(row_key(), text_or_empty()))
    return texts.mapInArrow(
        lambda batches: rows_to_batches(iter_mention_rows(batches), batch_schema),
        schema,
    )


def _aggregate_entities(mentions: DataFrame) -> DataFrame:
    """Return one row per ``kind`` and ``value``, with the majority ``gender`` of its titles across the corpus."""
    margin = count_if(col("gender") == FEMALE) - count_if(col("gender") == MALE)
    return mentions.groupBy("kind", "value").agg(
        when(margin > 0, FEMALE).when(margin < 0, MALE).alias("gender")
    )


def assign_surrogates(
    entities: DataFrame, key: bytes, workspace: scratch.Workspace
) -> DataFrame:
    """Assign a unique surrogate to each of the distinct ``entities`` (``kind``, ``value``, ``gender``).

    The first round generates one candidate per entity and rejects any that equal a real value or an
    assigned surrogate. Collisions between entities go to the lowest (attempt, kind, value). Unassigned
    entities retry with several candidates per round until none remain. Returns ``kind``, ``value``
    and ``surrogate``.
    """

    @arrow_udf("string")
    def generate_candidates(
        kinds: pa.Array, values: pa.Array, attempts: pa.Array, genders: pa.Array
    ) -> pa.Array:
        rows = zip(
            kinds.to_pylist(),
            values.to_pylist(),
            attempts.to_pylist(),
            genders.to_pylist(),
        )
        return pa.array([generate_surrogate(key, *row) for row in rows], pa.string())

    pending = workspace.materialize(entities)
    reserved, assignments, attempts = (
        pending.select(col("value").alias("surrogate")),
        None,
        range(1),
    )
    while True:
        entity_attempts = pending.withColumn(
            "attempt", explode(sequence(lit(attempts[0]), lit(attempts[-1])))
        )
        candidates = entity_attempts.withColumn(
            "surrogate", generate_candidates("kind", "value", "attempt", "gender")
        )
        available = candidates.join(reserved, "surrogate", "left_anti")
        deduplicated = available.groupBy("surrogate").agg(
            F.min(struct("attempt", "kind", "value")).alias("winner")
        )
        first_surrogate = min_by("surrogate", "winner.attempt").alias("surrogate")
        new_assignments = workspace.materialize(
            deduplicated.groupBy("winner.kind", "winner.value").agg(first_surrogate)
        )
        assignments = (
            new_assignments
            if assignments is None
            else assignments.union(new_assignments)
        )
        pending = workspace.materialize(
            pending.join(new_assignments, ["kind", "value"], "left_anti")
        )
        if pending.isEmpty():
            return assignments
        reserved = reserved.union(new_assignments.select("surrogate"))
        attempts = range(attempts.stop, attempts.stop + ATTEMPTS_PER_LENGTH)


def _apply_edits(
    text: str, edits: Sequence[Mapping]
) -> tuple[str, list[tuple[int, int, str]]]:
    segments, spans, cursor, shift = [], [], 0, 0
    for start, end, kind, surrogate in map(dict.values, edits):
        replacement = match_format(kind, text[start:end], surrogate)
        segments += [text[cursor:start], replacement]
        spans.append((start + shift, start + shift + len(replacement), kind))
        cursor = end
        shift = shift + len(replacement) - (end - start)
    return "".join([*segments, text[cursor:]]), spans
