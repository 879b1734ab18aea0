"""Pack documents into variable-length training sequences using best-fit decreasing bin packing.

Chunks are processed longest first, and each goes to the open sequence with the tightest fit. If none
has room, a new sequence is opened at the allowed length with the lowest cost per token. Finally, each
sequence is resized to the cheapest length that fits its contents (Crainic, Perboli, Rei and Tadei, 2011).

Chunks are hash-partitioned into shards, so each shard reflects the corpus's length distribution. Shards
are packed in parallel, and the final resize handles the one partially filled sequence each may leave.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    pmod,
    struct,
    xxhash64,
)

from waxledger.llm.documents import (
    to_arrow_batch_schema,
    rows_to_batches,
    batches_to_rows,
    text_or_empty,
)
from waxledger.llm.tokens import Vocabulary
from waxledger.operators.sizing import shuffle_partitions, repartition_small_input
from waxledger.operators.skew import salted_join
from waxledger.sources import scratch

PIECES_PER_SHARD = 50_000

PLACEMENT_SCHEMA = (
    "doc_id bigint, copy bigint, token_start bigint, n_tokens int, "
    "sequence_id bigint, offset int, capacity int, used int"
)


def training_cost(length: int) -> float:
    """Return the cost of one sequence in tokens: fixed overhead, a linear term and a quadratic attention term."""
    return 512 + length + length**2 / 65_536


SEQUENCE_COSTS = {
    length: training_cost(length) for length in (512, 1024, 2048, 4096, 8192)
}


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int], list[int]]:
    """Pack ``sizes``, given in descending order. Return each item's bin and offset, and each bin's capacity and load."""
    bins, offsets, loads, remaining_tokens = [], [], [], sum(sizes)
    free_sizes, bins_by_free_size = [], {}
    for size in sizes:
        best_fit_idx = bisect_left(free_sizes, size)
        if best_fit_idx < len(free_sizes):
            free_size = free_sizes[best_fit_idx]
            bin_id = bins_by_free_size[free_size].pop()
            if not bins_by_free_size[free_size]:
                del free_sizes[best_fit_idx], bins_by_free_size[free_size]
        else:
            # Cost per token only counts the capacity that the remaining chunks can fill.
            _, free_size = min(
                (cost / min(length, remaining_tokens), length)
                for length, cost in costs.items()
                if length >= size
            )
            bin_id = len(loads)
            loads.append(0)
        bins.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += size
        remaining_tokens -= size
        if new_free_size := free_size - size:
            if new_free_size not in bins_by_free_size:
                insort(free_sizes, new_free_size)
            bins_by_free_size.setdefault(new_free_size, []).append(bin_id)
    capacities = [
        min((cost, length) for length, cost in costs.items() if length >= load)[1]
        for load in loads
    ]
    return bins, offsets, capacities, loads


def count_document_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` per row. Counts include the end-of-text token, so an empty text has one."""

    @arrow_udf("bigint")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = vocabulary.tokenizer()
        for texts in batches:
            yield pa.array(
                [tokenizer.count(text.as_py()) + 1 for text in texts], pa.int64()
            )

    return repartition_small_input(docs.select("doc_id", "text")).select(
        "doc_id", count_tokens(text_or_empty()).alias("n_tokens")
    )


def pack_lengths(
    lengths: DataFrame,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign all tokens in ``lengths`` (``doc_id``, ``n_tokens``) to sequences. ``costs`` is keyed by allowed length.

    Each output row maps ``n_tokens`` tokens of a document, starting at ``token_start``, to ``offset``
    in sequence ``sequence_id``, which has ``used`` of its ``capacity`` tokens filled. Only documents
    exceeding the maximum length are split, into full-length chunks plus a remainder. Duplicate rows are
    all packed and numbered by ``copy``. Ties in chunk length are broken by copy and id, so the result is
    independent of input order and partitioning. Rows with a null or zero length are skipped.
    """
    if not costs or min(costs) < 1:
        raise ValueError("name at least one length, and only positive ones")
    costs, max_length, schema = (
        dict(costs),
        max(costs),
        to_arrow_batch_schema(PLACEMENT_SCHEMA),
    )
    grouped = lengths.groupBy(
        *[col(name).cast("bigint").alias(name) for name in ("doc_id", "n_tokens")]
    )
    copy_counts = scratch.materialize(
        grouped.agg(count("*").alias("n_copies")), "lengths"
    ).filter("n_tokens > 0")
    n_chunks = (
        copy_counts.agg(
            F.sum(col("n_copies") * ceil(col("n_tokens") / max_length))
        ).first()[0]
        or 1
    )
    n_shards = math.ceil(n_chunks / shard_pieces)

    # Distribute copies round-robin across shards, and explode them into individual rows only after the shuffle.
    chunks = copy_counts.selectExpr(
        "*", f"explode(sequence(0L, n_tokens - 1, {max_length})) AS token_start"
    )
    salted = chunks.selectExpr(
        "*", f"explode(sequence(0L, least(n_copies, {n_shards}) - 1)) AS lane"
    )
    shard_id = (
        pmod(xxhash64("doc_id", "n_tokens", "token_start"), n_shards) + col("lane")
    ) % n_shards
    partitioned = salted.withColumn("shard", shard_id).repartition(
        shuffle_partitions(lengths.sparkSession), "shard"
    )
    exploded = partitioned.selectExpr(
        "shard",
        "doc_id",
        f"explode(sequence(lane, n_copies - 1, {n_shards})) AS copy",
        "token_start",
        f"int(least(n_tokens - token_start, {max_length})) AS n_tokens",
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        tie_breakers = [
            (name, "ascending") for name in ("copy", "doc_id", "token_start")
        ]
        shard = shard.sort_by([("n_tokens", "descending"), *tie_breakers])
        bins, offsets, capacities, loads = map(
            np.array, pack_best_fit(shard["n_tokens"].to_pylist(), costs)
        )
        sequence_ids = bins * n_shards + shard["shard"][0].as_py()
        placement_cols = [sequence_ids, offsets, capacities[bins], loads[bins]]
        return pa.table(
            [*shard.drop(["shard"]).columns, *placement_cols], schema=schema
        )

    return exploded.groupBy("shard").applyInArrow(pack_shard, PLACEMENT_SCHEMA)


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, costs: Mapping[int, float] = SEQUENCE_COSTS
) -> DataFrame:
    """Count each document's tokens and apply ``pack_lengths``.

    Null and empty texts occupy a single end-of-text token. Other columns are ignored.
    """
    return pack_lengths(count_document_tokens(docs, vocabulary), costs)


def build_token_sequences(
    docs: DataFrame, vocabulary: Vocabulary, costs: Mapping[int, float] = SEQUENCE_COSTS
) -> DataFrame:
    """Tokenize and pack documents into sequences with ``sequence_id``, ``input_ids`` and ``segments``.

    Token id ``vocabulary.size`` is both the end-of-text and the padding token. Each segment holds the
    ``doc_id``, ``offset`` and ``n_tokens`` of one chunk, which can be used to build attention masks.
    """
    keyed = docs.select(
        xxhash64("doc_id", text_or_empty()).alias("key"),
        col("doc_id").cast("bigint"),
        text_or_empty(),
    )
    placements = pack_documents(
        keyed.selectExpr("key AS doc_id", "text"), vocabulary, costs
    )
    placements = scratch.materialize(
        placements.withColumnRenamed("doc_id", "key"), "placements"
    )
    schema = (
        "key bigint, doc_id bigint, token_start bigint, n_tokens int, ids array<int>"
    )
    max_length = max(costs)
    batch_schema = to_arrow_batch_schema(schema)

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        tokenizer = vocabulary.tokenizer()
        for key, doc_id, text in batches_to_rows(batches):
            ids = [*tokenizer.encode(text), vocabulary.size]
            for start in range(0, len(ids), max_length):
                yield key, doc_id, start, min(max_length, len(ids) - start), ids[
                    start : start + max_length
                ]

    encoded = keyed.distinct().mapInArrow(
        lambda batches: rows_to_batches(encode_chunks(batches), batch_schema, 256),
        schema,
    )
    joined = salted_join(
        placements, encoded.hint("merge"), ["key", "token_start", "n_tokens"]
    )
    sorted_chunks = array_sort(
        collect_list(struct("offset", "doc_id", "n_tokens", "ids"))
    ).alias("pieces")
    return (
        joined.groupBy("sequence_id", "capacity", "used")
        .agg(sorted_chunks)
        .selectExpr(
            "sequence_id",
            f"concat(flatten(pieces.ids), array_repeat({vocabulary.size}, capacity - used)) AS input_ids",
            "transform(pieces, piece -> struct(piece.doc_id, piece.offset, piece.n_tokens)) AS segments",
        )
    )
