"""Shortest paths and connected components implemented as iterative joins.

Each algorithm runs to convergence, with no iteration limit. The state after each iteration is
materialized to shared storage, so query plans stay short and losing an executor recomputes only one step.
"""

from __future__ import annotations

import logging
from functools import cache
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, xxhash64

from waxledger.operators.combine import run_concurrently
from waxledger.operators.sizing import fits_broadcast
from waxledger.operators.skew import salted_join, salts_by_key_hash
from waxledger.sources import scratch

log = logging.getLogger(__name__)

# The jump table is self-joined only while its row count would grow by at most this factor.
JUMP_GROWTH_LIMIT = 1.25

# By this iteration, a search through groups has usually visited most of the reachable members.
FIRST_PRUNING_ITERATION = 3


def shortest_path_lengths(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each reachable ``node`` and its ``depth``, the shortest directed path length from any source.

    ``sources`` has one column and ``edges`` has two. Each iteration follows jumps of ``stride`` edges
    from the ``stride`` deepest known levels, which yields exactly the next ``stride`` levels. Self-joining
    the jump table doubles the stride (path doubling), so a chain of n nodes takes log n iterations.
    The stride stops doubling once fan-out would make that join too large.
    """
    spark = edges.sparkSession
    with scratch.workspace(spark, "jumps") as workspace:
        visited, jumps = run_concurrently(
            spark,
            lambda: scratch.AppendOnlyTable(
                sources.toDF("node").distinct().withColumn("depth", lit(0)), "reached"
            ),
            lambda: workspace.materialize(
                edges.toDF("node", "target").filter("node != target").distinct()
            ),
        )
        stride, n_levels, is_doubling = 1, 1, True
        find_salts = cache(salts_by_key_hash)

        def expand_frontier() -> bool:
            visited_df = visited.read()
            frontier = visited_df.filter(col("depth") >= n_levels - stride)
            outgoing = salted_join(jumps, frontier, "node", find_salts=find_salts)
            candidates = outgoing.groupBy(col("target").alias("node")).agg(
                (F.min("depth") + stride).alias("depth")
            )
            return not visited.add(
                candidates.join(visited_df, "node", "left_anti")
            ).isEmpty()

        def try_double_jumps() -> DataFrame | None:
            return (
                workspace.materialize(_two_hop_edges(jumps))
                if is_doubling and _is_self_join_small(jumps)
                else None
            )

        while True:
            has_new_nodes, doubled_jumps = run_concurrently(
                spark, expand_frontier, try_double_jumps
            )
            if not has_new_nodes:
                return visited.read()
            n_levels += stride
            log.info("searched to depth %d", n_levels - 1)
            is_doubling = doubled_jumps is not None
            if is_doubling:
                jumps, stride = doubled_jumps, 2 * stride


def _is_self_join_small(edges: DataFrame) -> bool:
    """Check the self-join size against ``JUMP_GROWTH_LIMIT`` using node degrees, without running the join."""
    endpoints = edges.selectExpr(
        "stack(2, node, 1D, 0D, target, 0D, 1D) AS (node, leaving, arriving)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("leaving").alias("leaving"), F.sum("arriving").alias("arriving")
    )
    n_edges, n_joined_rows = degrees.selectExpr(
        "sum(leaving)", "sum(leaving * arriving)"
    ).first()
    return n_edges is not None and n_joined_rows <= JUMP_GROWTH_LIMIT * n_edges


def _two_hop_edges(edges: DataFrame) -> DataFrame:
    two_hop_paths = salted_join(
        edges.toDF("node", "via"), edges.toDF("via", "target"), "via"
    )
    return two_hop_paths.select("node", "target").filter("node != target").distinct()


def shortest_paths_via_groups(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``member`` and its ``distance``, where members of a group are one hop apart.

    ``memberships`` has a member and a group column, and ``sources`` has a member column. The breadth-first
    search alternates between members and groups, so it never generates the member pairs of a group.

    At iterations 3, 6, 12 and so on, the membership table is rewritten without the members already
    expanded. This keeps scans small during the long tail of the search while needing few rewrites.
    """
    visited = scratch.AppendOnlyTable(
        sources.toDF("member").distinct().withColumn("distance", lit(0)), "reached"
    )
    remaining = memberships.toDF("member", "group")
    min_distance = 0
    next_pruning = FIRST_PRUNING_ITERATION
    with scratch.workspace(memberships.sparkSession, "memberships") as workspace:
        for distance in count(1):
            if visited.last_part.isEmpty():
                return visited.read()
            log.info("searching at distance %d", distance)
            if distance == next_pruning:
                min_distance, next_pruning = distance - 1, 2 * distance
                expanded = (
                    visited.read()
                    .filter(col("distance") < min_distance)
                    .select("member")
                )
                remaining = workspace.materialize(
                    salted_join(remaining, expanded, "member", "left_anti")
                )
            recently_visited = visited.read(first_part=min_distance).select("member")
            frontier = visited.last_part.select("member")
            frontier_groups = (
                salted_join(remaining, frontier, "member", "left_semi")
                .select("group")
                .distinct()
            )
            if not fits_broadcast(frontier_groups):
                # Materialize for accurate size statistics, so a small result is broadcast and avoids a shuffle.
                frontier_groups = workspace.materialize(frontier_groups)
            neighbours = (
                salted_join(remaining, frontier_groups, "group", "left_semi")
                .select("member")
                .distinct()
            )
            visited.add(
                neighbours.join(recently_visited, "member", "left_anti").withColumn(
                    "distance", lit(distance)
                )
            )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node with an edge to another; ``edges`` has two columns.

    ``component`` is an arbitrary representative node. Each iteration merges every node into the
    neighbour with the lowest hash, itself included. Rehashing on each iteration shrinks even a chain
    of ascending ids by a constant factor, so the iteration count is logarithmic and total work is linear
    (randomised contraction: Bögeholz, Brand and Todor, ICDE 2020).
    """
    mappings = []
    with scratch.workspace(edges.sparkSession, "edges") as workspace:
        graph = workspace.materialize(
            edges.toDF("node", "other").filter("node != other").distinct()
        )
        while not mappings or not graph.isEmpty():
            log.info("contracting the graph, iteration %d", len(mappings) + 1)
            adjacency = graph.selectExpr(
                "stack(4, node, node, node, other, other, node, other, other) AS (node, near)"
            )
            representative = min_by("near", xxhash64("near", lit(len(mappings)))).alias(
                "component"
            )
            mappings.append(
                scratch.materialize(
                    adjacency.groupBy("node").agg(representative), "merges"
                )
            )
            graph = workspace.materialize(_contract_edges(graph, mappings[-1]))
    components = mappings.pop()
    for mapping in reversed(mappings):
        joined = salted_join(
            mapping, components.toDF("component", "final"), "component", "left"
        )
        components = joined.select(
            "node", coalesce("final", "component").alias("component")
        )
    return components


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    """Map both endpoints of each edge to their representatives, dropping self-loops and duplicates."""
    source_mapped = salted_join(edges, representatives.toDF("node", "a"), "node")
    both_mapped = salted_join(
        source_mapped, representatives.toDF("other", "b"), "other", keys_from=edges
    )
    return (
        both_mapped.filter("a != b")
        .selectExpr("least(a, b) AS node", "greatest(a, b) AS other")
        .distinct()
    )
