"""Tests that compare the graph and pair operators against brute-force implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tests.support.compare import collect_sorted_rows
from waxledger.operators import pairs
from waxledger.operators.graph import (
    connected_components,
    shortest_path_lengths,
    shortest_paths_via_groups,
)
from waxledger.sources import scratch
from waxledger.sources.tables import create_local_dataframe


def random_edges(seed, n_left, n_right, n_edges):
    rng = random.Random(seed)
    return [(rng.randrange(n_left), rng.randrange(n_right)) for _ in range(n_edges)]


def chain_edges(length, start=0):
    return [(node, node + 1) for node in range(start, start + length)]


def table(spark, edges):
    return create_local_dataframe(spark, edges, "a bigint, b bigint")


def make_nodes(spark, node_ids):
    return create_local_dataframe(
        spark, [(node_id,) for node_id in node_ids], "a bigint"
    )


def bfs_depths(sources, edges):
    adjacency = defaultdict(set)
    for node, target in edges:
        adjacency[node].add(target)
    depths = dict.fromkeys(sources, 0)
    queue = list(sources)
    for node in queue:
        for target in adjacency[node] - depths.keys():
            depths[target] = depths[node] + 1
            queue.append(target)
    return depths


def members_by_group(memberships):
    groups = defaultdict(set)
    for member, group in memberships:
        groups[group].add(member)
    return groups.values()


@pytest.fixture
def written_sizes(monkeypatch):
    """Record the row count of each scratch table written during the test."""
    row_counts = []
    original_write = scratch._write_and_read

    def write_and_count(df, path):
        written_df = original_write(df, path)
        row_counts.append(written_df.count())
        return written_df

    monkeypatch.setattr(scratch, "_write_and_read", write_and_count)
    return row_counts


GRAPHS = {
    "no edges": [],
    "loops and a gap": [
        (0, 0),
        *chain_edges(5),
        (5, 1),
        (2, 1),
        *chain_edges(3, start=8),
    ],
    "a late shortcut": [*chain_edges(30), (11, 25), (3, 9), (9, 3)],
    "sparse": random_edges(1, 60, 60, 85),
    "dense": random_edges(2, 40, 40, 200),
}


@pytest.mark.parametrize("graph", GRAPHS)
def test_shortest_path_lengths_match_bfs(spark, graph):
    actual_df = shortest_path_lengths(
        make_nodes(spark, [0, 0, 7]), table(spark, GRAPHS[graph] * 2)
    )
    assert collect_sorted_rows(actual_df) == sorted(
        bfs_depths([0, 7], GRAPHS[graph]).items()
    )


def test_long_chain_converges_in_logarithmic_iterations(spark, written_sizes):
    actual_df = shortest_path_lengths(
        make_nodes(spark, [0]), table(spark, chain_edges(1000))
    )
    assert collect_sorted_rows(actual_df) == [(node, node) for node in range(1001)]
    assert len(written_sizes) < 30


def test_high_degree_node_does_not_cause_quadratic_blowup(spark, written_sizes):
    edges = [
        *[(node, 0) for node in range(1, 300)],
        *[(0, node) for node in range(300, 600)],
        *chain_edges(4, start=599),
    ]
    assert collect_sorted_rows(
        shortest_path_lengths(make_nodes(spark, [1]), table(spark, edges))
    ) == sorted(bfs_depths([1], edges).items())
    assert max(written_sizes) < 2 * len(edges)


@pytest.mark.parametrize(
    "memberships",
    [
        [],
        [(0, 5)],
        random_edges(3, 60, 45, 110),
        [(member, member + offset) for member in range(14) for offset in (0, 1)],
    ],
    ids=["none", "alone", "random", "chain"],
)
def test_shortest_paths_via_groups_match_bfs_over_member_pairs(spark, memberships):
    edges = [
        (a, b)
        for members in members_by_group(memberships)
        for a in members
        for b in members
    ]
    actual_df = shortest_paths_via_groups(
        table(spark, memberships * 2), make_nodes(spark, [0])
    )
    assert collect_sorted_rows(actual_df) == sorted(bfs_depths([0], edges).items())


@pytest.mark.parametrize(
    "edges", [*GRAPHS.values(), chain_edges(400)], ids=[*GRAPHS, "long chain"]
)
def test_connected_components_match_bfs_reachability(spark, edges, written_sizes):
    undirected_edges = [
        (a, b) for edge in edges for a, b in (edge, edge[::-1]) if a != b
    ]
    actual = collect_sorted_rows(connected_components(table(spark, edges)))
    expected = {
        frozenset(bfs_depths([node], undirected_edges))
        for node in dict(undirected_edges)
    }
    assert set(map(frozenset, members_by_group(actual))) == expected
    assert len(actual) == len(dict(undirected_edges))
    assert all(dict(actual)[component] == component for _, component in actual)
    assert len(written_sizes) < 50


@pytest.mark.parametrize("seed", [1, 2])
def test_cooccurring_pairs_match_brute_force(spark, monkeypatch, seed):
    monkeypatch.setattr(pairs, "BLOCK_SIZE", 4)
    memberships = [*random_edges(seed, 40, 50, 260), *random_edges(seed, 45, 3, 90)]
    counts = Counter(
        pair
        for members in members_by_group(memberships)
        for pair in combinations(sorted(members), 2)
    )
    expected = sorted((*pair, count) for pair, count in counts.items() if count > 1)
    assert (
        collect_sorted_rows(pairs.cooccurring_pairs(table(spark, memberships)))
        == expected
    )


def test_skewed_group_is_not_expanded_into_all_pairs(spark):
    # Generating all pairs in this group would produce 45 billion rows.
    large_group_df = spark.range(300_000).selectExpr("id AS a", "-1L AS b")
    small_groups_df = table(spark, [(1, 1), (2, 1), (1, 2), (2, 2), (3, 2), (-5, 2)])
    assert collect_sorted_rows(
        pairs.cooccurring_pairs(large_group_df.union(small_groups_df))
    ) == [(1, 2, 3), (1, 3, 2), (2, 3, 2)]
