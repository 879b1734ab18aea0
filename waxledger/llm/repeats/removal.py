"""Spark job for substring deduplication using run-length indexes.

1. Split texts into chunks, shuffling only their anchors, digests and locations. A chunk whose
   anchor occurs once cannot contain a duplicate, which prunes most of a corpus.
2. Deduplicate the remaining chunks and fetch the bytes of each distinct chunk once.
3. Pack chunks with the same anchor into one block. Index each block and stream its chunks
   through the index to find long matches.
4. Join the matched spans back to every occurrence of their chunk.

A skewed anchor can have more chunks than fit in a block, such as a licence line in many different
contexts. Those chunks are processed recursively with longer anchors to split the group. Recursion ends
at the latest when an anchor spans a whole window, so nothing is truncated and no task gets an unbounded group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    least,
    lit,
    struct,
)

from waxledger.llm.documents import (
    to_arrow_batch_schema,
    rows_to_batches,
    row_key,
    batches_to_rows,
    text_or_empty,
    join_by_row_key,
)
from waxledger.llm.repeats.pieces import split_into_chunks
from waxledger.llm.repeats.run_index import RunLengthIndex
from waxledger.operators.sizing import shuffle_partitions, repartition_small_input
from waxledger.operators.skew import salted_join
from waxledger.sources import scratch

MIN_REPEAT_BYTES = 400

# Blocks are flushed at this size. Anchor groups that exceed it are split using longer anchors.
BLOCK_BYTES = 1 << 18

# Initial anchor length as a fraction of the window. Each later pass scales the uncovered remainder by FREE_FRACTION.
FIRST_ANCHOR_FRACTION = 1 / 6
FREE_FRACTION = 1 / 8

REMOVAL_SCHEMA = "kept binary, removed array<struct<start: int, end: int>>"


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_REPEAT_BYTES) -> DataFrame:
    """Add a ``repeats`` struct with the ``removed`` byte spans (``start``, ``end``) and the ``kept`` bytes.

    A byte of the UTF-8 text is removed if it is part of a substring of ``min_bytes`` that also occurs
    elsewhere, in another row or in the same one (overlaps included). All occurrences are removed, so
    no tie-breaking is needed, and duplicate rows lose all their text unless it is shorter than
    ``min_bytes``. Matches never cross document boundaries. Null text is treated as empty. The kept
    bytes may start or end inside a multi-byte character. All other columns pass through.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    texts = repartition_small_input(
        docs.select(
            row_key().alias("owner"), text_or_empty().cast("binary").alias("bytes")
        )
    )
    with scratch.workspace(docs.sparkSession, "repeats") as workspace:
        anchor_bytes = max(1, round(min_bytes * FIRST_ANCHOR_FRACTION))
        duplicate_spans = _find_duplicate_spans(
            texts.withColumn("copies", lit(1)), min_bytes, anchor_bytes, workspace
        )
        spans = collect_set(array("start", "end")).alias("repeats")
        spans_by_doc = duplicate_spans.groupBy(col("owner").alias("row_key")).agg(spans)
        docs_with_spans = join_by_row_key(
            docs, scratch.materialize(spans_by_doc, "marks"), "repeats"
        )
    result_type = pa.struct(to_arrow_batch_schema(REMOVAL_SCHEMA))

    @arrow_udf(REMOVAL_SCHEMA)
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                _remove_spans(text.as_py(), spans.as_py() or [])
                for text, spans in zip(texts, span_lists)
            ],
            result_type,
        )

    return docs_with_spans.withColumn(
        "repeats", remove_spans_udf(text_or_empty().cast("binary"), "repeats")
    )


def _remove_spans(
    text: bytes, spans: list[list[int]]
) -> tuple[bytes, list[tuple[int, int]]]:
    """Merge overlapping or adjacent spans, and return the bytes outside them along with the merged spans."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    gaps = zip(
        [0, *[end for _, end in merged]], [*[start for start, _ in merged], len(text)]
    )
    return b"".join(text[start:end] for start, end in gaps), merged


def _find_duplicate_spans(
    texts: DataFrame, window_bytes: int, anchor_bytes: int, workspace: scratch.Workspace
) -> DataFrame:
    """Return the duplicate spans (``owner``, ``start``, ``end``) in ``texts`` (``owner``, ``bytes``, ``copies``)."""
    locations = _locate_candidate_chunks(texts, window_bytes, anchor_bytes, workspace)
    chunks = workspace.materialize(
        _with_chunk_bytes(_deduplicate_chunks(locations, workspace), texts)
    )
    is_skewed = (col("anchor_load") > BLOCK_BYTES) & lit(anchor_bytes < window_bytes)

    indexable_chunks = chunks.filter(~is_skewed).select(
        "anchor", "digest", "copies", "bytes"
    )
    partitioned_chunks = indexable_chunks.repartition(
        shuffle_partitions(texts.sparkSession), "anchor"
    )
    sorted_chunks = partitioned_chunks.sortWithinPartitions("anchor", "digest")
    matches = _map_partitions(
        sorted_chunks,
        lambda rows: _find_long_matches(rows, window_bytes),
        "digest binary, first int, last int",
    )

    skewed_chunks = chunks.filter(is_skewed).select(
        col("digest").alias("owner"), "bytes", "copies"
    )
    if not skewed_chunks.isEmpty():
        next_anchor_bytes = window_bytes - int(
            (window_bytes - anchor_bytes) * FREE_FRACTION
        )
        matches = matches.union(
            _find_duplicate_spans(
                skewed_chunks, window_bytes, next_anchor_bytes, workspace
            )
        )
    located_matches = salted_join(locations, workspace.materialize(matches), "digest")
    return located_matches.selectExpr(
        "owner", "start + first AS start", "start + last AS end"
    )


def _locate_candidate_chunks(
    texts: DataFrame, window_bytes: int, anchor_bytes: int, workspace: scratch.Workspace
) -> DataFrame:
    """Return the locations of chunks that may contain a duplicate substring.

    A chunk can also contain an internal duplicate, but only if its anchor substring recurs within it.
    """

    def iter_chunk_locations(rows: Iterable[tuple]) -> Iterator[tuple]:
        for owner, text, copies in rows:
            for anchor, start, end, recurs in split_into_chunks(
                text, window_bytes, anchor_bytes
            ):
                digest = hashlib.blake2b(text[start:end], digest_size=16).digest()
                yield owner, start, end, anchor, digest, copies, recurs

    schema = (
        "start int, end int, anchor bigint, digest binary, copies int, recurs boolean"
    )
    with scratch.workspace(texts.sparkSession, "pieces") as temp_workspace:
        locations = temp_workspace.materialize(
            _map_partitions(
                texts,
                iter_chunk_locations,
                f"owner {dict(texts.dtypes)['owner']}, {schema}",
            )
        )
        anchor_counts = locations.groupBy("anchor").agg(
            F.sum(col("copies") + col("recurs").cast("int")).alias("uses")
        )
        repeated_anchors = anchor_counts.filter("uses > 1").select("anchor")
        return workspace.materialize(
            salted_join(
                locations.drop("recurs"), repeated_anchors, "anchor", "left_semi"
            )
        )


def _deduplicate_chunks(
    locations: DataFrame, workspace: scratch.Workspace
) -> DataFrame:
    """Return one location per distinct chunk, with its ``copies`` (capped at 2) and its anchor group's total bytes."""
    deduplicated = locations.groupBy("anchor", "digest").agg(
        least(F.sum("copies"), lit(2)).cast("int").alias("copies"),
        F.min(struct("owner", "start", "end")).alias("place"),
    )
    chunks = workspace.materialize(
        deduplicated.select("anchor", "digest", "copies", "place.*")
    )
    bytes_per_anchor = chunks.groupBy("anchor").agg(
        F.sum(col("end") - col("start")).alias("anchor_load")
    )
    return salted_join(chunks, bytes_per_anchor, "anchor")


def _with_chunk_bytes(chunks: DataFrame, texts: DataFrame) -> DataFrame:
    """Fetch the ``bytes`` of each chunk, joining each source text once for all of its chunks."""

    def extract_chunks(rows: Iterable[tuple]) -> Iterator[tuple]:
        seen_digests = set()
        for text, text_chunks in rows:
            # Skip duplicate rows, which would emit the same chunks again.
            if text_chunks[0]["digest"] not in seen_digests:
                seen_digests.add(text_chunks[0]["digest"])
                for start, end, *metadata in map(dict.values, text_chunks):
                    yield *metadata, text[start:end]

    chunk_struct = struct("start", "end", "anchor", "anchor_load", "digest", "copies")
    chunks_by_owner = chunks.groupBy("owner").agg(
        collect_list(chunk_struct).alias("wanted")
    )
    joined = texts.join(chunks_by_owner.hint("shuffle_hash"), "owner").select(
        "bytes", "wanted"
    )
    return _map_partitions(
        joined,
        extract_chunks,
        "anchor bigint, anchor_load bigint, digest binary, copies int, bytes binary",
    )


def _pack_blocks(rows: Iterable[tuple]) -> Iterator[list[tuple[bytes, bytes]]]:
    """Pack sorted chunks into blocks of whole anchor groups. Duplicates are added twice, which is enough to match."""
    block, size = [], 0
    for _, chunks in groupby(rows, itemgetter(0)):
        for (_, digest, copies, content), _ in groupby(chunks):
            block += [(digest, content)] * copies
            size += len(content)
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def _find_long_matches(
    rows: Iterable[tuple], window_bytes: int
) -> Iterator[tuple[bytes, int, int]]:
    """Yield the chunk digest, start and end of each span covered by matches of at least ``window_bytes``."""
    for block in _pack_blocks(rows):
        digests, contents = zip(*block)
        index = RunLengthIndex(contents)
        boundaries = np.flatnonzero(
            np.diff(index.matching_statistics() >= window_bytes, prepend=False)
        )
        run_starts = boundaries[0::2]
        run_ends = boundaries[1::2]
        chunk_indices = index.starts.searchsorted(run_starts, "right") - 1
        starts = run_starts - index.starts[chunk_indices]
        ends = run_ends - 1 + window_bytes - index.starts[chunk_indices]
        yield from dict.fromkeys(
            zip([digests[i] for i in chunk_indices], starts.tolist(), ends.tolist())
        )


def _map_partitions(
    df: DataFrame, func: Callable[[Iterable[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    batch_schema = to_arrow_batch_schema(schema)
    return df.mapInArrow(
        lambda batches: rows_to_batches(func(batches_to_rows(batches)), batch_schema),
        schema,
    )
