import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import make_documents, random_text, with_conflicting_columns
from tests.support.compare import collect_sorted_rows
from waxledger.llm import queries, tokens
from waxledger.llm.documents import read
from waxledger.llm.packing import (
    SEQUENCE_COSTS,
    pack_best_fit,
    pack_documents,
    pack_lengths,
    build_token_sequences,
)
from waxledger.sources.tables import create_local_dataframe


def assert_valid_packing(rows, lengths, costs):
    """Assert each token is packed once, with no overlap, overflow or oversized sequence. Return the fill ratio."""
    sequences = defaultdict(list)
    copies = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id, row.capacity, row.used].append(
            (row.offset, row.n_tokens)
        )
        copies[row.doc_id, row.copy].append((row.token_start, row.n_tokens))
    for segments in (*sequences.values(), *copies.values()):
        starts, sizes = zip(*sorted(segments))
        assert list(starts) == list(accumulate(sizes[:-1], initial=0))
    for (_, capacity, used), segments in sequences.items():
        assert used == sum(size for _, size in segments) and capacity == min(
            size for size in costs if size >= used
        )
    assert len(sequences) == len({row.sequence_id for row in rows})
    assert Counter(
        (doc_id, sum(size for _, size in doc_segments))
        for (doc_id, _), doc_segments in copies.items()
    ) == Counter(lengths)
    return sum(used for _, _, used in sequences) / sum(
        capacity for _, capacity, _ in sequences
    )


@given(
    st.lists(st.integers(1, 16), max_size=40),
    st.dictionaries(st.integers(1, 15), st.integers(1, 30)),
)
def test_best_fit_matches_brute_force(sizes, costs):
    sizes, costs, free_space = sorted(sizes, reverse=True), costs | {16: 20}, []
    assignments, _, capacities, loads = pack_best_fit(sizes, costs)
    for index, (size, bin_id) in enumerate(zip(sizes, assignments)):
        if candidate_spaces := [space for space in free_space if space >= size]:
            assert free_space[bin_id] == min(candidate_spaces)
        else:
            candidate_lengths = [length for length in sorted(costs) if length >= size]
            free_space.append(
                min(
                    candidate_lengths,
                    key=lambda length: costs[length] / min(length, sum(sizes[index:])),
                )
            )
            assert bin_id == len(free_space) - 1
        free_space[bin_id] -= size
    min_costs = [
        min(cost for size, cost in costs.items() if size >= load) for load in loads
    ]
    assert [costs[size] for size in capacities] == min_costs


def test_opens_lowest_cost_bin_then_shrinks_to_fit():
    assert pack_best_fit([7, 3, 3, 3, 3], {4: 4, 8: 12}) == (
        [0, 1, 2, 3, 4],
        [0] * 5,
        [8, 4, 4, 4, 4],
        [7, 3, 3, 3, 3],
    )
    assert pack_best_fit([5, 5, 5, 3], {6: 9, 8: 10}) == (
        [0, 1, 2, 2],
        [0, 0, 0, 5],
        [6, 6, 8],
        [5, 5, 8],
    )


def test_shards_are_balanced_and_densely_packed_with_skewed_doc_ids(spark):
    rng = random.Random(0)
    lengths = [(n, int(rng.lognormvariate(6, 1.2)) + 1) for n in range(4000)] + [
        (-1, 300)
    ] * 2000
    lengths_df = create_local_dataframe(
        spark, [*lengths, (-2, 0), (-3, None)], "doc_id bigint, n_tokens int"
    )
    rows = pack_lengths(lengths_df, shard_pieces=1600).collect()
    assert assert_valid_packing(rows, lengths, SEQUENCE_COSTS) > 0.98
    assert max(Counter(row.sequence_id % 4 for row in rows).values()) < 1600
    assert collect_sorted_rows(
        pack_lengths(lengths_df.repartition(5), shard_pieces=1600)
    ) == sorted(map(tuple, rows))


def test_handles_edge_case_rows_and_conflicting_columns(spark, vocabulary):
    rows = [
        (1, None),
        (2, ""),
        (None, "one two"),
        (3, "one"),
        (3, "one"),
        (4, "one" + " one" * 49_999),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows), "n_tokens", "shard")
    lengths = [(1, 1), (2, 1), (None, 3), (3, 2), (3, 2), (4, 50_001)]
    assert_valid_packing(
        pack_documents(docs, vocabulary).collect(), lengths, SEQUENCE_COSTS
    )
    assert pack_documents(docs.limit(0), vocabulary).collect() == []


def test_sequences_contain_all_input_tokens(spark, vocabulary):
    rows = [
        (1, None),
        (None, "one two"),
        (3, "one"),
        (3, "one"),
        (3, "two"),
        (4, random_text(1, 40)),
        (5, random_text(2, 3)),
    ]
    expected, actual = Counter(), Counter()
    for doc_id, text in rows:
        token_ids = (*vocabulary.tokenizer().encode(text or ""), vocabulary.size)
        expected.update(
            (doc_id, token_ids[start : start + 32])
            for start in range(0, len(token_ids), 32)
        )
    for _, token_ids, segments in build_token_sequences(
        make_documents(spark, rows), vocabulary, {8: 10, 32: 34}
    ).collect():
        assert len(token_ids) in (8, 32) and set(
            token_ids[sum(size for *_, size in segments) :]
        ) <= {vocabulary.size}
        actual.update(
            (doc_id, tuple(token_ids[offset : offset + size]))
            for doc_id, offset, size in segments
        )
    assert actual == expected


def test_chunked_encoding_preserves_tokens_and_handles_long_whitespace_runs(vocabulary):
    tokenizer = vocabulary.tokenizer()
    text = "It's  a test,\n\n of 12 naïve\tslices <|endoftext|> !\n" * 40
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tokens, "SLICE_CHARS", 23)
        assert tokenizer.encode(text) == tokenizer.encoding.encode_ordinary(text)
    assert tokenizer.count(" " * 2_000_000) == 2_000_000


def test_query_packs_sample_documents_with_high_fill_ratio(
    spark, sample_dir, vocabulary
):
    encode = vocabulary.tokenizer().encoding.encode_ordinary
    lengths = [
        (row.doc_id, len(encode(row.text)) + 1)
        for row in read(spark, sample_dir, "documents").collect()
    ]
    assert (
        assert_valid_packing(
            queries.packed_sequences(spark, sample_dir).collect(),
            lengths,
            SEQUENCE_COSTS,
        )
        > 0.99
    )
