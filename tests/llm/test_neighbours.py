import numpy as np
import pytest

from tests.llm.support import with_conflicting_columns
from tests.support.compare import collect_sorted_rows
from waxledger.llm import neighbours, queries
from waxledger.llm.documents import read
from waxledger.llm.neighbours import InvertedIndex, PermutationIndex
from waxledger.sources.tables import create_local_dataframe


def vectors(spark, rows):
    return create_local_dataframe(spark, rows, "vec_id bigint, embedding array<double>")


def compute_recall(results, embeddings, query_ids, k):
    scores = embeddings[query_ids] @ embeddings.T
    scores[np.arange(len(query_ids)), query_ids] = -np.inf
    ground_truth = {
        (query, int(neighbour))
        for query, row in zip(query_ids, np.argsort(-scores, axis=1))
        for neighbour in row[:k]
    }
    assert [row[:2] for row in results] == [
        (query, rank) for query in query_ids for rank in range(1, k + 1)
    ]
    assert results == sorted(results, key=lambda row: (row[0], -row[3], row[2]))
    assert [row[3] for row in results] == pytest.approx(
        [embeddings[row[0]] @ embeddings[row[2]] for row in results], rel=1e-12
    )
    return len(ground_truth & {(row[0], row[2]) for row in results}) / len(ground_truth)


def test_inverted_index_computes_footrule_distance():
    rng = np.random.default_rng(0)
    permutations = np.array([rng.permutation(30)[:6] for _ in range(50)])
    positions = np.full((50, 30), 6)
    np.put_along_axis(positions, permutations, np.arange(6), axis=1)
    expected = np.abs(positions - positions[7]).sum(axis=1)
    assert (
        InvertedIndex(permutations, 30).footrule(permutations[7]).tolist()
        == expected.tolist()
    )


def test_recall_on_embeddings_table(spark, large_dir):
    embeddings = np.array(
        [
            row.embedding
            for row in read(spark, large_dir, "embeddings").orderBy("vec_id").collect()
        ]
    )
    results = collect_sorted_rows(queries.nearest_embeddings(spark, large_dir))
    assert (
        compute_recall(results, embeddings, list(range(0, len(embeddings), 20)), 20)
        >= 0.9
    )


def test_recall_across_shards_with_unequal_norms(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 1000)
    rng = np.random.default_rng(1)
    embeddings = rng.normal(size=(3000, 12)) * rng.lognormal(0, 0.5, size=(3000, 1))
    vectors_df = vectors(spark, enumerate(embeddings.tolist()))
    index = PermutationIndex.build(vectors_df, most_pivots=256)
    query_df = vectors_df.filter("vec_id % 50 = 0")
    recall = compute_recall(
        collect_sorted_rows(index.search(query_df, 10)),
        embeddings,
        list(range(0, 3000, 50)),
        10,
    )
    assert (
        index.n_shards == 3
        and recall >= 0.9
        and index.measure_recall(query_df, 10) == pytest.approx(recall)
    )


def test_clustered_queries_probe_few_shards_and_skewed_cell_spans_many(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 100)
    rng = np.random.default_rng(2)
    embeddings = rng.normal(size=(30, 16))[rng.integers(30, size=9000)] + rng.normal(
        0, 0.2, size=(9000, 16)
    )
    embeddings[::3] = embeddings[0]
    embeddings /= np.linalg.norm(embeddings, axis=1, keepdims=True)
    vectors_df = vectors(spark, enumerate(embeddings.tolist()))
    index = PermutationIndex.build(vectors_df, most_pivots=512)
    query_df = vectors_df.filter("vec_id % 20 = 0")
    assert (
        index.n_shards == 90
        and max(size for _, size in index.entries.groupBy("shard").count().collect())
        < 150
    )
    assert (
        max(
            len(row.shards)
            for row in index.route(query_df, 5).filter("vec_id % 3 = 0").collect()
        )
        >= 30
    )
    assert (
        np.median([len(row.shards) for row in index.route(query_df, 5).collect()])
        < index.n_shards / 3
    )
    results = collect_sorted_rows(index.search(query_df, 5))
    scores = embeddings[::20] @ embeddings.T
    scores[np.arange(450), np.arange(0, 9000, 20)] = -np.inf
    fifth_best = np.sort(scores, axis=1)[:, -5]
    assert (
        len(results) == 450 * 5
        and np.mean([row[3] >= fifth_best[row[0] // 20] - 1e-12 for row in results])
        >= 0.9
    )
    assert [row[2] for row in results[:5]] == [3, 6, 9, 12, 15]


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark):
    vectors_df = vectors(
        spark,
        [(n, [1.0, 2.0] if n % 3 == 0 else [-1.0, 1 / (n + 1)]) for n in range(900)],
    )
    results = PermutationIndex.build(vectors_df).search(
        vectors_df.filter("vec_id = 3"), 3
    )
    assert collect_sorted_rows(results) == [
        (3, 1, 0, 5.0),
        (3, 2, 6, 5.0),
        (3, 3, 9, 5.0),
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors, 10),
        (None, [1.0, 1.0]),
        *[(1, [1.0, 2.0])] * 2,
        (2, [3.0]),
        (3, [-1.0, 0.5]),
    ]
    vectors_df = with_conflicting_columns(
        vectors(spark, rows), "shard", "permutation", "score"
    )
    assert collect_sorted_rows(
        PermutationIndex.build(vectors_df).search(vectors_df, 5)
    ) == [
        (1, 1, 2, 3.0),
        (1, 2, 3, 0.0),
        (2, 1, 1, 3.0),
        (2, 2, 3, -3.0),
        (3, 1, 1, 0.0),
        (3, 2, 2, -3.0),
    ]
    assert (
        PermutationIndex.build(vectors_df.limit(0)).search(vectors_df, 5).collect()
        == []
    )
    assert (
        PermutationIndex.build(vectors_df.filter("vec_id = 2"))
        .search(vectors_df.filter("vec_id = 2"), 5)
        .collect()
        == []
    )
