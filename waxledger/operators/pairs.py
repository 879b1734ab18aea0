"""Find member pairs that co-occur in multiple groups, without a full self-join of each group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, count, lit, pmod, struct, xxhash64

from waxledger.operators.sizing import shuffle_partitions
from waxledger.operators.skew import salted_join
from waxledger.sources import scratch

# Each group's candidates are split into blocks of about this size; a task compares two blocks at a time.
BLOCK_SIZE = 256


def cooccurring_pairs(memberships: DataFrame) -> DataFrame:
    """Return ``member_a`` < ``member_b`` and ``n_shared`` for every pair that shares at least two groups.

    ``memberships`` has a member column and a group column and may contain duplicates. The result is exact.

    This is a set-overlap join with a prefix filter (Chaudhuri, Ganti and Kaushik, ICDE 2006).
    Groups are ordered by size, and each member's largest group is excluded from candidate generation.
    Two members that share two groups still match in the smaller one, so no pair is lost. The largest
    group yields no candidates, and any other only pairs members that also belong to a larger one.
    At most one shared group is missed, the smaller of the two excluded; a lookup adds it to the count.
    """
    deduplicated = scratch.materialize(
        memberships.toDF("member", "group").distinct(), "memberships"
    )
    group_sizes = (
        deduplicated.groupBy("group").agg(count("*").alias("size")).filter("size > 1")
    )
    with_sizes = salted_join(deduplicated, group_sizes, "group")
    largest_groups = with_sizes.groupBy("member").agg(
        F.max(struct("size", "group")).alias("aside")
    )
    candidates = (
        salted_join(with_sizes, largest_groups, "member", keys_from=deduplicated)
        .filter("group != aside.group")
        .selectExpr(
            "group", "member", "aside.size AS aside_size", "aside.group AS aside_group"
        )
    )
    candidate_pairs = _generate_candidate_pairs(
        scratch.materialize(candidates, "candidates")
    )
    pair_counts = candidate_pairs.groupBy(
        "member_a", "member_b", "member", "group"
    ).agg(count("*").alias("n_met"))
    # Both sides of this join come directly from a shuffle, so AQE handles skewed keys.
    joined = pair_counts.join(
        deduplicated.withColumn("n_aside", lit(1)), ["member", "group"], "left"
    )
    shared_counts = joined.selectExpr(
        "member_a", "member_b", "n_met + coalesce(n_aside, 0) AS n_shared"
    )
    return shared_counts.filter("n_shared > 1")


def _generate_candidate_pairs(candidates: DataFrame) -> DataFrame:
    """Return one row per candidate pair in each group, with the ``member`` and ``group`` to look up for it.

    The join key includes a pair of blocks as well as the group, so a large group is spread across many tasks.
    """
    block_counts = candidates.groupBy("group").agg(
        ceil(count("*") / BLOCK_SIZE).alias("n_blocks")
    )
    blocked = salted_join(candidates, block_counts, "group").withColumn(
        "block", pmod(xxhash64("member"), "n_blocks")
    )
    join_keys = ["group", "row", "column"]
    explode_blocks = "explode(sequence(0L, n_blocks - 1))"
    n_partitions = shuffle_partitions(candidates.sparkSession)
    left = blocked.selectExpr(
        "*", "block AS row", f"{explode_blocks} AS column"
    ).repartition(n_partitions, *join_keys)
    right = blocked.selectExpr("*", f"{explode_blocks} AS row", "block AS column")
    a_excludes_smaller_group = (
        "(a.aside_size, a.aside_group) < (b.aside_size, b.aside_group)"
    )
    return (
        left.alias("a")
        .join(right.alias("b").hint("merge"), join_keys)
        .filter("a.member < b.member")
        .selectExpr(
            "a.member AS member_a",
            "b.member AS member_b",
            f"if({a_excludes_smaller_group}, b.member, a.member) AS member",
            f"if({a_excludes_smaller_group}, a.aside_group, b.aside_group) AS group",
        )
    )
