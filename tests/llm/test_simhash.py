import random
import re
from itertools import combinations

import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    make_documents,
    kept_clashing_columns,
    random_text,
    with_conflicting_columns,
)
from tests.support.compare import sort_rows, collect_sorted_rows
from waxledger.llm import queries, simhash
from waxledger.llm.documents import read
from waxledger.sources.tables import create_local_dataframe

UINT64_MASK = (1 << 64) - 1


def reference_simhash(text, n=3):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + n]
        for start in range(max(len(words) - n + 1, min(len(words), 1)))
    ]
    hashes = [
        f"{xxhash.xxh64(' '.join(shingle).encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in zip(*hashes)),
        2,
    )


@given(
    st.text("aBÉ\u00a0\x1c \t\n\x0b", max_size=60),
    st.integers(1, 5),
    st.integers(1, 70),
)
def test_chunked_fingerprints_match_reference(text, n, slice_bytes):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(simhash, "SLICE_BYTES", slice_bytes)
        assert simhash.simhash(text.encode(), n) & UINT64_MASK == reference_simhash(
            text, n
        )


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_hamming_pairs_match_brute_force_with_skewed_buckets(
    spark, as_if_large, max_distance
):
    rng = random.Random(max_distance)
    base_fingerprint = rng.getrandbits(64) | 1 << 63

    def sample_neighbours(bit_positions, n):
        return {
            base_fingerprint
            ^ sum(1 << bit for bit in rng.sample(bit_positions, rng.randint(0, 4)))
            for _ in range(n)
        }

    unsigned = (
        sample_neighbours(range(32), 1400)
        | sample_neighbours(range(32, 64), 1400)
        | sample_neighbours(range(64), 500)
        | {0, UINT64_MASK}
    )
    fingerprints = sorted(value - (value >> 63 << 64) for value in unsigned)
    pairs_df = simhash.find_hamming_pairs(
        create_local_dataframe(spark, zip(fingerprints), "fingerprint bigint"),
        max_distance,
    )
    expected = {
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) & UINT64_MASK).bit_count() <= max_distance
    }
    assert {tuple(sorted(pair)) for pair in collect_sorted_rows(pairs_df)} == expected


def test_components_match_brute_force_on_sample_and_sliding_window_documents(
    spark, sample_dir, tmp_path
):
    words = random_text(0, 900).split()
    sliding_window_rows = [
        (-1 - step, " ".join(words[step : step + 600])) for step in range(300)
    ]
    rows = [
        *read(spark, sample_dir, "documents").select("doc_id", "text").collect(),
        *sliding_window_rows,
    ]
    make_documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2:
            merged = groups[a] | groups[b]
            groups |= dict.fromkeys(merged, merged)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", min(group), len(group))
        for doc_id, group in sorted(groups.items())
    ]
    assert (
        collect_sorted_rows(queries.simhash_components(spark, str(tmp_path)))
        == expected
    )
    assert any(
        len({fingerprints[member] for member in group}) > 10
        for group in groups.values()
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, as_if_large):
    long_text = random_text(1, 150_000)
    duplicates = [
        (2, ""),
        (3, " \n"),
        (None, "two words"),
        (4, "Two  words"),
        (6, long_text + " end"),
    ]
    expected = [
        (1, None),
        (4, "Two  words"),
        (4, "same id but other words"),
        (None, "no id"),
        (5, long_text),
    ]
    docs = with_conflicting_columns(make_documents(spark, duplicates + expected))
    rows = simhash.remove_near_duplicates(docs).collect()
    assert sort_rows(row[:2] for row in rows) == sort_rows(expected) and all(
        map(kept_clashing_columns, rows)
    )
    assert simhash.find_near_duplicate_groups(docs.limit(0)).collect() == []
