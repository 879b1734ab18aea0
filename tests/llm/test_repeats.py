import hashlib
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    make_documents,
    kept_clashing_columns,
    random_text,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted_rows
from waxledger.llm import queries
from waxledger.llm.documents import read
from waxledger.llm.repeats import pieces, removal, remove_repeats
from waxledger.llm.repeats.run_index import RunLengthIndex

byte_strings = st.text("ab\0é", max_size=25).map(str.encode)


def brute_force_remove_repeats(texts, window):
    """Yield the retained bytes and removed spans for each text."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        text[offset : offset + window]
        for text in encoded
        for offset in range(len(text) - window + 1)
    )
    for text in encoded:
        repeat_mask = bytearray(len(text))
        for offset in range(len(text) - window + 1):
            if window_counts[text[offset : offset + window]] > 1:
                repeat_mask[offset : offset + window] = b"x" * window
        retained = bytes(
            byte for byte, is_repeated in zip(text, repeat_mask) if not is_repeated
        )
        yield retained, [match.span() for match in re.finditer(b"x+", repeat_mask)]


def assert_equals_brute_force(docs, window):
    rows = remove_repeats(docs, window).collect()
    assert len(rows) == docs.count()
    assert [tuple(row.repeats) for row in rows] == list(
        brute_force_remove_repeats([row.text for row in rows], window)
    )
    return rows


@given(st.lists(byte_strings, min_size=1, max_size=5))
def test_matching_statistics_equal_brute_force(block):
    index = RunLengthIndex(block)
    statistics = index.matching_statistics()
    substring_counts = Counter(
        text[a:b] for text in block for b in range(len(text) + 1) for a in range(b)
    )
    for start, text in zip(index.starts, block):
        for offset in range(len(text)):
            assert statistics[start + offset] == sum(
                substring_counts[text[offset:end]] > 1
                for end in range(offset + 1, len(text) + 1)
            )


def test_duplicate_texts_add_few_index_runs():
    text = random_text(0, 400).encode()
    assert RunLengthIndex([text] * 50).n_runs <= RunLengthIndex([text]).n_runs + 50


@given(byte_strings, st.integers(1, 9), st.integers(1, 9), st.integers(1, 30))
def test_each_window_is_in_one_chunk_and_equal_windows_share_an_anchor(
    text, window, anchor_bytes, slice_windows
):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(pieces, "SLICE_WINDOWS", slice_windows)
        chunks = list(pieces.split_into_chunks(text, window, min(anchor_bytes, window)))
    anchors, starts = {}, []
    for anchor, start, end, may_repeat in chunks:
        chunk_windows = [
            text[offset : offset + window] for offset in range(start, end - window + 1)
        ]
        assert all(
            anchors.setdefault(content, anchor) == anchor for content in chunk_windows
        )
        assert may_repeat or len(set(chunk_windows)) == len(chunk_windows)
        starts += range(start, end - window + 1)
    assert starts == list(range(len(text) - window + 1))


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    shared = random_text(1, 30)
    long_text = random_text(2, 40_000)
    texts = [
        None,
        "",
        "short",
        "short",
        "a" * 40,
        "b" * 41,
        "é" * 21,
        f"<{shared[:40]}>",
        f"[{shared[:40]}]",
    ]
    texts += [
        f"<{shared[60:99]}>",
        f"[{shared[60:99]}]",
        f"{long_text}|{long_text[70_000:70_100]}",
        "xyz" * 500,
        *["q" * 25] * 2,
    ]
    rows = [
        *enumerate(texts),
        (None, random_text(3, 20)),
        (50, random_text(4, 20)),
        (50, random_text(4, 20)),
        (50, random_text(5, 20)),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, rows), "repeats", "bytes", "copies"
    )
    assert all(map(kept_clashing_columns, assert_equals_brute_force(docs, 40)))
    assert remove_repeats(docs.limit(0)).collect() == []


def test_splitting_skewed_anchors_preserves_results(spark, monkeypatch, as_if_large):
    monkeypatch.setattr(removal, "BLOCK_BYTES", 400)
    passages = [random_text(1, 40)[:length] for length in (20, 38, 39, 90)]
    texts = [
        random_text(n, 9, "ab") + passages[n % 4] + random_text(-n, 9, "ab")
        for n in range(150)
    ]
    assert_equals_brute_force(
        make_documents(
            spark, texts + texts[:1] * 80 + ["w" * n for n in range(35, 60)]
        ),
        40,
    )


def test_query_matches_brute_force(spark, tiny_dir):
    docs = sorted(read(spark, tiny_dir, "documents").select("doc_id", "text").collect())
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for (doc_id, text), (retained, spans) in zip(
            docs, brute_force_remove_repeats([text for _, text in docs], 400)
        )
    ]
    assert (
        any(row[2] for row in expected)
        and collect_sorted_rows(queries.repeated_spans(spark, tiny_dir)) == expected
    )
