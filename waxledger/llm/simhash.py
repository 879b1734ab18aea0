"""Group near-duplicate documents using SimHash fingerprints and multi-index hashing.

Each fingerprint is split into two segments, each used as a hash table key. Two fingerprints within
the maximum distance are very close in at least one segment, so probing a small Hamming ball around
each segment finds every pair (Norouzi, Punjani and Fleet, CVPR 2012). With 32-bit segments, a bucket
holds only a handful of fingerprints, even among tens of billions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain, combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    struct,
)

from waxledger.llm.documents import row_key, text_or_empty
from waxledger.llm.selection import filter_by_locator, with_unique_locators
from waxledger.operators.graph import connected_components
from waxledger.operators.sizing import repartition_small_input
from waxledger.operators.skew import salted_join
from waxledger.sources import scratch
from waxledger.sources.tables import create_local_dataframe

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

SEGMENT_BITS = 32
MAX_SUPPORTED_DISTANCE = 4

# Long texts are hashed in chunks of roughly this size, split at whitespace.
SLICE_BYTES = 1 << 18
WHITESPACE_PATTERN = re.compile(rb"\s|\Z")


def _iter_word_batches(text: bytes) -> Iterator[list[bytes]]:
    start = 0
    while start < len(text):
        end = WHITESPACE_PATTERN.search(text, start + SLICE_BYTES).end()
        yield text[start:end].lower().split()
        start = end


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash fingerprint of UTF-8 bytes as a signed 64-bit integer."""
    bit_counts, n_shingles, words = np.zeros(64, np.int64), 0, []
    for batch in _iter_word_batches(text):
        words += batch
        shingles = map(
            b" ".join,
            zip(*[islice(words, offset, None) for offset in range(shingle_words)]),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
        del words[: len(hashes)]
    if words and not n_shingles:
        return int.from_bytes(
            xxhash.xxh64_digest(b" ".join(words), HASH_SEED), signed=True
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def fingerprint(shingle_words: int) -> Column:
    """Return a ``fingerprint`` column with the SimHash of the ``text`` column.

    Words are split on ASCII whitespace and A to Z are lowercased. A bit is 1 if it is set in
    more than half of the shingles' XXH64 hashes, including duplicates. A text shorter than one
    shingle is treated as a single shingle, and a text without words has fingerprint 0.
    """

    @arrow_udf("bigint")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash_udf(text_or_empty().cast("binary")).alias("fingerprint")


def _hamming_ball_masks(radius: int) -> list[int]:
    """Return all segment-width bitmasks with at most ``radius`` bits set."""
    bit_combinations = chain.from_iterable(
        combinations(range(SEGMENT_BITS), n_bits) for n_bits in range(radius + 1)
    )
    return [sum(1 << bit for bit in bits) for bits in bit_combinations]


def _generate_probes(fingerprints: DataFrame, radii: tuple[int, int]) -> DataFrame:
    """Generate one row per bucket in the Hamming ball around each segment.

    Distance is symmetric, so a pair only needs to be probed from the fingerprint with the lower bucket.
    """
    flips = ", ".join(
        f"({segment}, {mask}L)"
        for segment, radius in enumerate(radii)
        for mask in _hamming_ball_masks(radius)
    )
    exploded = fingerprints.selectExpr(
        "fingerprint", f"inline(array({flips})) AS (segment, flip)"
    )
    base_bucket = expr(
        f"shiftleft(bigint(segment), {SEGMENT_BITS})"
        f" | shiftrightunsigned(fingerprint, segment * {SEGMENT_BITS}) & {(1 << SEGMENT_BITS) - 1}L"
    )
    return exploded.withColumn("bucket", base_bucket.bitwiseXOR(col("flip"))).filter(
        col("bucket") >= base_bucket
    )


def find_hamming_pairs(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return every (``fingerprint``, ``other``) pair within ``max_distance`` at least once. Input must be distinct.

    A probe's full fingerprint is normally compared with every entry in its bucket. If the bucket has
    more entries than there are possible matches, those candidates are enumerated and looked up instead.
    This bounds the work per probe regardless of bucket skew, without missing any pairs.
    """
    if not 0 <= max_distance <= MAX_SUPPORTED_DISTANCE:
        raise ValueError(
            f"max_distance must lie between 0 and {MAX_SUPPORTED_DISTANCE}"
        )
    table = _generate_probes(fingerprints, (0, 0)).select(
        "bucket", col("fingerprint").alias("other")
    )
    probes = _generate_probes(
        fingerprints, (max_distance // 2, (max_distance - 1) // 2)
    )
    bucket_sizes = table.groupBy("bucket").count()
    hot_buckets = scratch.materialize(
        bucket_sizes.filter(
            col("count") > len(_hamming_ball_masks(max_distance))
        ).select("bucket"),
        "crowded",
    )
    if hot_buckets.isEmpty():
        return _match_by_comparison(probes, table, max_distance)
    hot_probes, regular_probes = (
        salted_join(probes, hot_buckets, "bucket", how)
        for how in ("left_semi", "left_anti")
    )
    regular_pairs = _match_by_comparison(
        regular_probes,
        salted_join(table, hot_buckets, "bucket", "left_anti"),
        max_distance,
    )
    return regular_pairs.union(_match_by_lookup(hot_probes, fingerprints, max_distance))


def _match_by_comparison(
    probes: DataFrame, table: DataFrame, max_distance: int
) -> DataFrame:
    candidates = probes.select(
        "bucket", "fingerprint", (col("flip") == 0).alias("at_home")
    ).join(table, "bucket")
    is_match = f"bit_count(fingerprint ^ other) <= {max_distance} AND (fingerprint < other OR NOT at_home)"
    return candidates.filter(is_match).select("fingerprint", "other")


def _match_by_lookup(
    probes: DataFrame, fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Enumerate variants of each probe's other segment within the remaining distance, keeping existing fingerprints."""
    mask_rows = [
        (n_flipped, mask)
        for n_flipped in range(max_distance // 2 + 1)
        for mask in _hamming_ball_masks(max_distance - n_flipped)
    ]
    masks = broadcast(
        create_local_dataframe(probes.sparkSession, mask_rows, "spent int, mask bigint")
    )
    candidates = probes.join(masks, bit_count("flip") == col("spent")).selectExpr(
        "fingerprint",
        f"fingerprint ^ shiftleft(flip, segment * {SEGMENT_BITS})"
        f" ^ shiftleft(mask, (1 - segment) * {SEGMENT_BITS}) AS other",
        "flip",
    )
    pruned_candidates = candidates.filter("fingerprint < other OR flip != 0")
    return pruned_candidates.join(
        fingerprints.toDF("other"), "other", "left_semi"
    ).select("fingerprint", "other")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id``, ``component_size`` and ``is_first`` for each document.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and each
    component is identified by its smallest id. Null texts and texts without words have fingerprint 0 and
    are matched like any other. Duplicate rows produce identical output rows. ``is_first`` marks the document
    with the smallest id, with nulls last and ties broken by a hash of the text. Other columns are ignored.

    Fingerprints are deduplicated before the search, so exact duplicates add nothing to its cost.
    """
    doc_fingerprints = scratch.materialize(
        _compute_fingerprints(docs.select(row_key(), "text"), shingle_words),
        "fingerprints",
    )
    components = scratch.materialize(
        _find_fingerprint_components(doc_fingerprints, max_distance), "components"
    )
    component_stats = components.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("size").alias("component_size")
    )
    component_lookup = salted_join(
        components.select("fingerprint", "component"), component_stats, "component"
    )
    return salted_join(doc_fingerprints, component_lookup, "fingerprint").select(
        "row_key.doc_id",
        "fingerprint",
        col("first.row_key.doc_id").alias("component_id"),
        "component_size",
        (col("row_key") == col("first.row_key")).alias("is_first"),
    )


def _compute_fingerprints(texts: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return repartition_small_input(texts).select("row_key", fingerprint(shingle_words))


def _find_fingerprint_components(
    doc_fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its ``component``, ``first`` document and document count (``size``)."""
    sort_key = struct(col("row_key.doc_id").isNull().alias("lacks_id"), "row_key")
    distinct_fingerprints = doc_fingerprints.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first"), count("*").alias("size")
    )
    nodes = scratch.materialize(distinct_fingerprints, "distinct-fingerprints")
    components = connected_components(
        find_hamming_pairs(nodes.select("fingerprint"), max_distance)
    )
    joined = nodes.join(
        components.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    return joined.withColumn("component", coalesce("component", "fingerprint"))


def remove_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the first row per ``find_near_duplicate_groups`` group, with all columns. Exact duplicates are kept once."""
    rows = with_unique_locators(docs)
    key = row_key().withField("locator", col("locator")).alias("row_key")
    doc_fingerprints = _compute_fingerprints(
        rows.select("doc.doc_id", "doc.text", "locator").select(key, "text"),
        shingle_words,
    )
    representatives = (
        _find_fingerprint_components(doc_fingerprints, max_distance)
        .groupBy("component")
        .agg(F.min("first").alias("first"))
    )
    return filter_by_locator(
        rows, representatives.select("first.row_key.locator")
    ).select("doc.*")
