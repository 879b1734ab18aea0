"""Approximate maximum inner product search using a permutation index.

Similar vectors rank a fixed set of pivots in a similar order. Each vector is therefore represented by
its nearest pivots, nearest first, and added to each pivot's posting list with that pivot's rank.
A query reads only the posting lists of its own nearest pivots, ranks vectors by the Spearman footrule
distance between permutations, and scores the top candidates exactly (Amato and Savino, InfoScale 2008).

Vectors with the same nearest pivot form a *cell*. Cells are concatenated and split into equal-sized
shards, so a large cell spans many shards instead of causing task skew. A query is routed only to the
shards containing the cells of its nearest pivots, and each shard processes its queries in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    row_number,
    xxhash64,
)

from waxledger.llm.documents import to_arrow_batch_schema
from waxledger.operators.skew import salted_join
from waxledger.sources import scratch
from waxledger.sources.tables import create_local_dataframe

# Limits on the pivot sample: number of vectors and total number of components.
MAX_PIVOTS = 4096
MAX_PIVOT_VALUES = 1 << 22

# Approximate size limits for a shard or query block, in components and in vectors. The tighter limit applies.
VALUES_PER_BLOCK = 1 << 21
BLOCK_ROWS = 1 << 15

# Each shard uses this many of its own vectors as queries to calibrate the candidate count.
N_CALIBRATION_QUERIES = 64
TARGET_RECALL = 0.97

# ROUTING_TRIALS queries are run by brute force first to calibrate the number of cells to probe.
# ROUTING_LOSS is the recall loss allowed from skipped cells, as a fraction of that allowed from candidate selection.
ROUTING_TRIALS = 128
ROUTING_LOSS = 1 / 3

# Batch size for computing vector-to-pivot distances.
SLICE_ROWS = 512

NEIGHBOUR_SCHEMA = "query_id bigint, vec_id bigint, score double"

# Maps (shard vectors, shard rows, query block rows) to the candidate indices for each query.
CandidateGenerator = Callable[[np.ndarray, pa.Table, pa.Table], Iterable[np.ndarray]]


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for non-null, non-zero vectors whose components are all finite."""
    is_finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    valid_df = df.filter(f"{is_finite} AND exists(embedding, x -> x != 0)")
    return valid_df.select(col("vec_id").cast("bigint"), "embedding")


def _to_matrix(
    lists: pa.Array | pa.ChunkedArray, dim: int, dtype: type = np.float64
) -> np.ndarray:
    """Convert an Arrow list array to a matrix, truncating or zero-padding each row to ``dim``."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=dim)), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix[:, :dim]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(
        axis=1, keepdims=True, initial=np.finfo(float).smallest_subnormal
    )
    return (
        scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)
    ).astype(np.float32)


def _nearest_pivots(
    vectors: pa.Array | pa.ChunkedArray, pivots: np.ndarray, count: int
) -> Iterator[np.ndarray]:
    """Yield the indices of each vector's ``count`` nearest pivots, nearest first."""
    for start in range(0, len(vectors), SLICE_ROWS):
        distances = (
            -_l2_normalize(
                _to_matrix(vectors[start : start + SLICE_ROWS], pivots.shape[1])
            )
            @ pivots.T
        )
        nearest = np.argpartition(distances, count - 1, axis=1)[:, :count].astype(
            np.int16
        )
        yield from np.take_along_axis(
            nearest, np.take_along_axis(distances, nearest, 1).argsort(axis=1), 1
        )


def _pivot_permutation(pivots: Broadcast, length: int) -> Column:
    """Build a ``permutation`` column with the ``length`` pivots nearest to each ``embedding``."""

    @arrow_udf("array<smallint>")
    def compute_permutations(vectors: pa.Array) -> pa.Array:
        return pa.array(
            list(_nearest_pivots(vectors, pivots.value, length)), pa.list_(pa.int16())
        )

    return compute_permutations("embedding").alias("permutation")


class InvertedIndex:
    """Map each pivot to the vectors whose permutation contains it, along with its rank in each."""

    def __init__(self, permutations: np.ndarray, n_pivots: int):
        self._n_vectors, self._length = permutations.shape
        postings = np.argsort(permutations, axis=None, kind="stable").astype(np.int32)
        self._sizes = np.bincount(permutations.ravel(), minlength=n_pivots)
        offsets = np.cumsum(self._sizes)[:-1]
        self._members, self._positions = (
            np.split(part, offsets) for part in np.divmod(postings, self._length)
        )

    def footrule(self, permutation: np.ndarray) -> np.ndarray:
        """Compute the Spearman footrule distance to every vector, giving missing pivots rank ``length``.

        Disjoint permutations have distance ``length * (length + 1)``. Each shared pivot reduces this by
        ``2 * (length - max(query_rank, vector_rank))``, so only shared pivots need to be read.
        """
        pivots = permutation.tolist()
        length = self._length
        vector_indices = np.concatenate([self._members[pivot] for pivot in pivots])
        vector_ranks = np.concatenate([self._positions[pivot] for pivot in pivots])
        query_ranks = np.repeat(np.arange(length, dtype=np.int32), self._sizes[pivots])
        return length * (length + 1) - 2 * np.bincount(
            vector_indices,
            length - np.maximum(query_ranks, vector_ranks),
            self._n_vectors,
        )


def _top_k_indices(scores: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of the ``count`` highest scores, including ties at the cutoff, in index order."""
    if count >= len(scores):
        return np.arange(len(scores))
    return np.flatnonzero(scores >= np.partition(scores, -count)[-count])


def _estimate_candidate_count(
    vectors: np.ndarray,
    permutations: np.ndarray,
    index: InvertedIndex,
    k: int,
    recall: float,
) -> int:
    """Estimate how many footrule-ranked candidates are needed to reach ``recall`` on sample queries."""
    ranks = []
    for query_idx in range(
        0, len(vectors), math.ceil(len(vectors) / N_CALIBRATION_QUERIES)
    ):
        distances = index.footrule(permutations[query_idx])
        neighbours = np.argsort(-(vectors @ vectors[query_idx]))[: k + 1]
        ranks.extend(np.searchsorted(np.sort(distances), distances[neighbours]) + 1)
    return max(k + 1, int(np.quantile(ranks, recall, method="higher")))


def _brute_force_candidates(
    vectors: np.ndarray, _: pa.Table, block: pa.Table
) -> list[np.ndarray]:
    """Return every vector in the shard as a candidate for each query."""
    return [np.arange(len(vectors))] * len(block)


@dataclass(frozen=True, eq=False)
class PermutationIndex:
    """Sharded index whose ``entries`` hold ``shard``, ``vec_id``, ``embedding`` and ``permutation`` per valid vector.

    Cell ``c`` spans row offsets ``[bounds[c], bounds[c + 1])``, and each shard spans ``shard_rows`` offsets.
    """

    entries: DataFrame
    pivots: Broadcast
    length: int
    bounds: np.ndarray
    shard_rows: int

    @property
    def n_shards(self) -> int:
        """The number of shards; an empty index has one."""
        return max(1, math.ceil(self.bounds[-1] / self.shard_rows))

    @classmethod
    def build(cls, df: DataFrame, most_pivots: int = MAX_PIVOTS) -> PermutationIndex:
        """Index the rows that pass ``filter_valid_vectors``. Only the pivots are sampled, by id hash.

        Rows are deduplicated and rows with a null id are dropped. Short vectors are zero-padded, and
        other columns are ignored.
        """
        if not 0 < most_pivots < 1 << 15:
            raise ValueError("most_pivots must lie between 1 and 32767")
        vectors = filter_valid_vectors(df).filter(col("vec_id").isNotNull())
        n_vectors, dim = vectors.agg(
            F.count("*"), coalesce(F.max(F.size("embedding")), lit(1))
        ).first()
        sample = vectors.orderBy(xxhash64("vec_id")).limit(
            min(most_pivots, math.ceil(MAX_PIVOT_VALUES / dim))
        )
        sample_matrix = (
            _to_matrix(sample.toArrow()["embedding"], dim)
            if n_vectors
            else np.ones((1, 1))
        )
        pivots = df.sparkSession.sparkContext.broadcast(
            np.unique(_l2_normalize(sample_matrix), axis=0)
        )
        length = min(len(pivots.value), 2 * math.isqrt(len(pivots.value)))
        indexed = scratch.materialize(
            vectors.distinct().select("*", _pivot_permutation(pivots, length)),
            "permutation-index",
        )

        cell_sizes = dict(indexed.groupBy(_cell_id()).count().collect())
        bounds = np.cumsum(
            [0, *[cell_sizes.get(cell, 0) for cell in range(len(pivots.value))]]
        )
        n_rows = max(1, int(bounds[-1]))
        shard_rows = math.ceil(n_rows / math.ceil(n_rows / _rows_per_block(dim)))
        layout = [(cell, int(bounds[cell]), size) for cell, size in cell_sizes.items()]
        cells = broadcast(
            create_local_dataframe(
                df.sparkSession, layout, "cell smallint, start bigint, size bigint"
            )
        )
        shard_expr = f"(start + pmod(xxhash64(vec_id), size)) div {shard_rows} AS shard"
        entries = indexed.join(cells, _cell_id() == cells["cell"]).selectExpr(
            shard_expr, *indexed.columns
        )
        return cls(entries, pivots, length, bounds, shard_rows)

    def search(
        self, queries: DataFrame, k: int, recall: float = TARGET_RECALL
    ) -> DataFrame:
        """Return the approximate top ``k`` for each valid query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        The score is the double-precision inner product of the original vectors, with ties broken by
        ascending id. Results exclude the query's own id, and include all other vectors if there are
        at most ``k``. The candidate count has no fixed cap: each shard calibrates it to reach
        ``recall`` on sample queries, and keeps all candidates tied at the cutoff.
        """
        length = self.length
        n_pivots = len(self.pivots.value)

        def generate_candidates(
            vectors: np.ndarray, shard: pa.Table, block: pa.Table
        ) -> Iterator[np.ndarray]:
            permutations = _to_matrix(shard["permutation"], length, np.int16)
            index = InvertedIndex(permutations, n_pivots)
            n_candidates = _estimate_candidate_count(
                vectors, permutations, index, k, recall
            )
            for permutation in _to_matrix(block["permutation"], length, np.int16):
                yield _top_k_indices(-index.footrule(permutation), n_candidates)

        return self._reranked(self.route(queries, k, recall), k, generate_candidates)

    def measure_recall(
        self, queries: DataFrame, k: int, recall: float = TARGET_RECALL
    ) -> float | None:
        """Measure recall@k of ``search`` against brute force. This scores every vector for every query."""
        retrieved = self.search(queries, k, recall).select(
            "query_id", "vec_id", lit(1).alias("found")
        )
        ground_truth = self._brute_force(
            filter_valid_vectors(queries).dropna().distinct(), k
        )
        return (
            ground_truth.join(retrieved, ["query_id", "vec_id"], "left")
            .agg(avg(coalesce("found", lit(0))))
            .first()[0]
        )

    def route(
        self, queries: DataFrame, k: int, recall: float = TARGET_RECALL
    ) -> DataFrame:
        """Return the distinct valid queries with their ``permutation`` and the ``shards`` to probe."""
        if k < 1:
            raise ValueError("k must be at least 1")
        valid_queries = filter_valid_vectors(queries).dropna().distinct()
        pivots = self.pivots
        n_shards = self.n_shards
        n_cells = (
            self._cells_to_visit(valid_queries, k, 1 - ROUTING_LOSS * (1 - recall))
            if n_shards > 1
            else self.length
        )
        start_shards = self.bounds[:-1] // self.shard_rows
        stop_shards = (self.bounds[1:] - 1) // self.shard_rows + 1

        def cells_to_shards(cells: np.ndarray) -> np.ndarray:
            n_starts, n_stops = (
                np.bincount(edges[cells], minlength=n_shards + 1)
                for edges in (start_shards, stop_shards)
            )
            return np.flatnonzero(np.cumsum(n_starts - n_stops))

        @arrow_udf("array<bigint>")
        def find_shards(vectors: pa.Array) -> pa.Array:
            return pa.array(
                list(
                    map(
                        cells_to_shards, _nearest_pivots(vectors, pivots.value, n_cells)
                    )
                ),
                pa.list_(pa.int64()),
            )

        routed = valid_queries.select(
            "*",
            _pivot_permutation(pivots, self.length),
            find_shards("embedding").alias("shards"),
        )
        return scratch.materialize(routed, "queries")

    def _cells_to_visit(self, queries: DataFrame, k: int, recall: float) -> int:
        """Estimate how many of the nearest cells must be probed to reach ``recall`` on sample queries."""
        sample = queries.orderBy(xxhash64("vec_id", lit("trial"))).limit(ROUTING_TRIALS)
        sample_queries = scratch.materialize(sample, "trial-queries")
        ground_truth = broadcast(self._brute_force(sample_queries, k))
        neighbour_cells = dict(
            self.entries.join(ground_truth, "vec_id")
            .groupBy("query_id")
            .agg(collect_list(_cell_id()))
            .collect()
        )
        sample_table = sample_queries.toArrow()
        n_pivots = len(self.pivots.value)
        cell_ranks = [0]
        permutations = _nearest_pivots(
            sample_table["embedding"], self.pivots.value, n_pivots
        )
        for query_id, permutation in zip(
            sample_table["vec_id"].to_pylist(), permutations
        ):
            cell_ranks.extend(
                np.argsort(permutation)[neighbour_cells.get(query_id, [])]
            )
        return min(
            n_pivots, 1 + max(k, int(np.quantile(cell_ranks, recall, method="higher")))
        )

    def _brute_force(self, queries: DataFrame, k: int) -> DataFrame:
        return self._reranked(
            queries.withColumn("shards", expr(f"sequence(0L, {self.n_shards - 1})")),
            k,
            _brute_force_candidates,
        )

    def _reranked(
        self, routed: DataFrame, k: int, generate_candidates: CandidateGenerator
    ) -> DataFrame:
        """Cogroup query blocks with their shards, score candidates exactly and merge the per-shard top ``k``."""
        dim = self.pivots.value.shape[1]
        schema = to_arrow_batch_schema(NEIGHBOUR_SCHEMA)

        def rerank(shard: pa.Table, block: pa.Table) -> pa.Table:
            if not len(shard) or not len(block):
                return schema.empty_table()
            shard = shard.sort_by("vec_id")
            ids = shard["vec_id"].to_numpy()
            vectors = _to_matrix(shard["embedding"], dim)
            results = []
            queries = zip(
                block["vec_id"].to_numpy(), _to_matrix(block["embedding"], dim)
            )
            for (query_id, query), candidates in zip(
                queries, generate_candidates(vectors, shard, block)
            ):
                non_self = candidates[ids[candidates] != query_id]
                # Sum left to right so identical vectors get identical scores regardless of row position.
                scores = np.cumsum(vectors[non_self] * query, axis=1)[:, -1]
                top_k = np.argsort(-scores, kind="stable")[:k]
                results.append(
                    (np.full(len(top_k), query_id), ids[non_self[top_k]], scores[top_k])
                )
            return pa.table(
                [np.concatenate(column) for column in zip(*results)], schema=schema
            )

        probes = routed.withColumn("shard", explode("shards")).drop("shards")
        cores_per_shard = (
            routed.sparkSession.sparkContext.defaultParallelism // self.n_shards
        )
        min_blocks, max_useful_blocks = (
            ceil(F.count("*") / size) for size in (_rows_per_block(dim), ROUTING_TRIALS)
        )
        n_blocks = greatest(
            min_blocks, least(max_useful_blocks, lit(cores_per_shard))
        ).alias("n_blocks")
        block_counts = scratch.materialize(
            probes.groupBy("shard").agg(n_blocks), "shard-loads"
        )
        shards = _group_by_block(
            self.entries.join(block_counts, "shard"),
            "explode(sequence(0L, n_blocks - 1))",
        )
        cogrouped = shards.cogroup(
            _group_by_block(
                salted_join(probes, block_counts, "shard"),
                "pmod(hash(vec_id), n_blocks)",
            )
        )
        shard_results = cogrouped.applyInArrow(rerank, NEIGHBOUR_SCHEMA)
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return shard_results.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(col("rank") <= k)


def _group_by_block(df: DataFrame, block: str) -> GroupedData:
    """Group one side of a cogroup by shard and block. Re-alias columns since both sides derive from the block counts."""
    with_block = df.withColumn("block", expr(block)).drop("n_blocks")
    return with_block.toDF(*with_block.columns).groupBy("shard", "block")


def _cell_id() -> Column:
    return col("permutation")[0]


def _rows_per_block(dim: int) -> int:
    return min(BLOCK_ROWS, math.ceil(VALUES_PER_BLOCK / dim))
