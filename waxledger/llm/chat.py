"""Convert multi-party conversations into one training sample per speaker.

In each sample, the target speaker takes the assistant role, the other speakers become named users,
and the loss mask covers only the target speaker's turns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_set,
    length,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from waxledger.llm.documents import (
    to_arrow_batch_schema,
    rows_to_batches,
    batches_to_rows,
    text_or_empty,
)
from waxledger.llm.tokens import Tokenizer, Vocabulary
from waxledger.operators.sizing import shuffle_partitions
from waxledger.operators.skew import salted_join
from waxledger.sources import scratch

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
CHATML_MARKER_PATTERN = re.compile(r"<\|(im_start|im_end)\|>")

SYSTEM, UNKNOWN_SPEAKER = "system", "unknown"

# Longer conversations are split into parts of this size. Each turn adds a fixed overhead for its markup.
PART_CHARS = 1 << 18
MARKUP_OVERHEAD_CHARS = 32

SAMPLE_SCHEMA = (
    "conv_id bigint, part bigint, speaker string, n_turns int, n_speakers int, text string, "
    "loss_spans array<struct<start: int, end: int>>, input_ids array<int>, loss_mask array<boolean>"
)


def build_speaker_samples(
    turns: DataFrame,
    vocabulary: Vocabulary,
    *,
    speaker: str = "role",
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Build one sample per speaker per conversation from ``turns`` (``conv_id``, ``turn``, speaker, ``text``).

    Each sample contains the dialogue as ChatML ``text``, character-level ``loss_spans`` covering the speaker's
    messages and end markers, and their token-level equivalents, ``input_ids`` and ``loss_mask``. The two markers
    use the first ids after the vocabulary. The ``system`` speaker keeps its role and gets no sample.

    Rows are deduplicated. Turns are ordered by number (nulls last), then by speaker and text hash.
    A null speaker becomes ``unknown``, null text is treated as empty, and null ids form one conversation.
    Pipes are stripped from markers inside a message so they cannot inject a turn. Other columns are ignored.

    Conversations longer than ``part_chars`` are split at turn boundaries, so no task collects one in full. Each
    ``part`` yields a sample for every speaker in it, so every turn contributes to the loss exactly once.
    """
    turn_struct = struct(
        col("turn").isNull().alias("unnumbered"),
        "turn",
        coalesce(col(speaker).cast("string"), lit(UNKNOWN_SPEAKER)).alias("speaker"),
        xxhash64(text_or_empty()).alias("hash"),
        text_or_empty(),
    )
    keyed_turns = turns.select(
        struct(col("conv_id").cast("bigint").alias("conv_id")).alias("talk"),
        turn_struct.alias("said"),
    )
    parts = (
        _with_part_index(keyed_turns, part_chars)
        .groupBy("talk.conv_id", "part")
        .agg(array_sort(collect_set("said")))
    )
    schema = to_arrow_batch_schema(SAMPLE_SCHEMA)

    def generate_samples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        tokenizer = vocabulary.tokenizer()
        for conv_id, part, dialogue in batches_to_rows(batches):
            for sample in _build_dialogue_samples(dialogue, tokenizer, vocabulary.size):
                yield conv_id, part, *sample

    return parts.mapInArrow(
        lambda batches: rows_to_batches(generate_samples(batches), schema, size=64),
        SAMPLE_SCHEMA,
    )


def _turn_length() -> Column:
    return length("said.text").cast("bigint") + MARKUP_OVERHEAD_CHARS


def _with_part_index(turns: DataFrame, part_chars: int) -> DataFrame:
    """Add ``part``: each turn's character offset in its conversation, integer-divided by ``part_chars``."""
    conv_sizes = turns.groupBy("talk").agg(F.sum(_turn_length()).alias("chars"))
    long_conv_keys = scratch.materialize(
        conv_sizes.filter(col("chars") > part_chars).select("talk"),
        "long-conversations",
    )
    default_part = lit(0).cast("bigint")
    if long_conv_keys.isEmpty():
        return turns.withColumn("part", default_part)
    short_convs, long_convs = (
        salted_join(turns, long_conv_keys, "talk", how)
        for how in ("left_anti", "left_semi")
    )

    # Compute the cumulative sum in two stages: within each range partition, and across the partition totals.
    sort_cols = ["said.unnumbered", "said.turn", "said.speaker", "said.hash"]
    partitioned = long_convs.distinct().repartitionByRange(
        shuffle_partitions(turns.sparkSession), "talk", *sort_cols
    )
    partitioned = scratch.materialize(
        partitioned.withColumn("range", spark_partition_id()), "ranges-of-turns"
    )
    preceding_window = Window.rowsBetween(Window.unboundedPreceding, -1)
    partition_totals = partitioned.groupBy("talk", "range").agg(
        F.sum(_turn_length()).alias("chars")
    )
    partition_offsets = partition_totals.withColumn(
        "chars",
        F.sum("chars").over(preceding_window.partitionBy("talk").orderBy("range")),
    )
    local_offset = F.sum(_turn_length()).over(
        preceding_window.partitionBy("talk", "range").orderBy(*sort_cols)
    )
    with_offsets = partitioned.withColumn("within", local_offset).join(
        partition_offsets, ["talk", "range"]
    )
    split_convs = with_offsets.selectExpr(
        "talk",
        "said",
        f"(coalesce(chars, 0) + coalesce(within, 0)) div {part_chars} AS part",
    )
    return short_convs.withColumn("part", default_part).unionByName(split_convs)


def _format_turn_header(speaker: str, assistant: str) -> str:
    if speaker in (assistant, SYSTEM):
        return "assistant\n" if speaker == assistant else "system\n"
    return (
        "user name="
        + re.sub(r"[\s%<>|]", lambda match: quote(match[0]), speaker)
        + "\n"
    )


def _build_dialogue_samples(
    dialogue: Sequence[Mapping], tokenizer: Tokenizer, start_id: int
) -> Iterator[tuple]:
    """Yield one sample per speaker in a dialogue. Each message is tokenized once and reused across samples."""
    texts = [CHATML_MARKER_PATTERN.sub(r"<\1>", turn["text"]) for turn in dialogue]
    bodies = [
        (text + TURN_END, [*tokenizer.encode(text), start_id + 1]) for text in texts
    ]
    speakers = sorted({turn["speaker"] for turn in dialogue} - {SYSTEM})
    newline_ids = tokenizer.encode("\n")
    for assistant in speakers:
        text_segments = []
        loss_spans = []
        input_ids = []
        loss_mask = []
        position = 0
        for turn, body in zip(dialogue, bodies):
            header = _format_turn_header(turn["speaker"], assistant)
            prefix = (TURN_START + header, [start_id, *tokenizer.encode(header)])
            segments = [
                (*prefix, False),
                (*body, turn["speaker"] == assistant),
                ("\n", newline_ids, False),
            ]
            for text, tokens, is_target in segments:
                if is_target:
                    loss_spans.append((position, position + len(text)))
                text_segments.append(text)
                position += len(text)
                input_ids += tokens
                loss_mask += [is_target] * len(tokens)
        yield assistant, len(dialogue), len(speakers), "".join(
            text_segments
        ), loss_spans, input_ids, loss_mask
