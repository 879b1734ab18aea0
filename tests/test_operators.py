from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from tests.support.compare import get_physical_plan, collect_sorted_rows
from waxledger.operators import dedupe, key_filter, sizing
from waxledger.operators.combine import map_concurrently
from waxledger.operators.counting import (
    count_classes,
    count_tables,
    top_n_candidates,
    number_rows,
    running_totals,
    top_per_group,
)
from waxledger.operators.name_sets import WORD, NameSets, bitset_union
from waxledger.operators.skew import salted_join, estimate_salt_counts
from waxledger.operators.vocabulary import Vocabulary
from waxledger.sources import locators, scratch
from waxledger.sources.schemas import WEB_PAGES
from waxledger.sources.store import Store
from waxledger.sources.tables import create_local_dataframe


@pytest.fixture
def uncoalesced(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def skewed_rows(spark):
    """Return a DataFrame in which half of the rows share one hot key."""
    return spark.range(0, 40_000, numPartitions=64).selectExpr(
        "if(id % 2 = 0, 6, nullif(id, 1)) AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    df = skewed_rows(spark)
    lookup_df = spark.range(20_000).selectExpr("(id div 2) * 3 AS key", "id AS value")
    assert collect_sorted_rows(
        salted_join(df, lookup_df, "key", how)
    ) == collect_sorted_rows(df.join(lookup_df, "key", how))


def test_salted_join_distributes_hot_key_across_partitions(
    spark, as_if_large, uncoalesced
):
    df = skewed_rows(spark)
    counts_df = df.groupBy("key").agg(F.count("*").alias("n"))

    def get_max_partition_fraction(joined_df):
        return (
            max(
                row[1]
                for row in joined_df.groupBy(spark_partition_id())
                .agg(F.count("n"))
                .collect()
            )
            / 40_000
        )

    assert get_max_partition_fraction(df.join(counts_df, "key")) > 0.5
    assert get_max_partition_fraction(salted_join(df, counts_df, "key")) < 0.2


def test_salted_join_splits_hot_key_from_single_input_partition(
    spark, as_if_large, uncoalesced
):
    df = spark.range(0, 30_000, numPartitions=3).selectExpr(
        "if(id < 10000, 0, id) AS key", "id"
    )
    joined_df = salted_join(df, df.groupBy("key").count(), "key")
    assert (
        max(
            row[1]
            for row in joined_df.groupBy(spark_partition_id())
            .agg(F.count("count"))
            .collect()
        )
        < 8_000
    )


def test_salt_counts_cover_only_hot_keys_and_scale_with_frequency(spark):
    df = spark.range(0, 40_000, numPartitions=40).selectExpr(
        "CASE WHEN id % 100 < 45 THEN -1 WHEN id % 100 < 55 THEN NULL ELSE id END AS key"
    )
    assert estimate_salt_counts(df, "key") == {-1: 58, None: 13}
    assert (
        estimate_salt_counts(spark.range(40_000), "id")
        == estimate_salt_counts(spark.range(0), "id")
        == {}
    )


def test_salted_join_skips_salting_without_hot_keys(spark, as_if_large):
    assert "salt" not in get_physical_plan(
        salted_join(spark.range(1000), spark.range(1000), "id")
    )


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        salted_join(spark.range(1), spark.range(1), "id", "full")


def test_deduplication_keeps_whole_row_including_nulls(spark):
    rows = [
        (1, 5, 1, "a", 1),
        (1, 5, 0, None, 2),
        (1, 6, 0, "c", None),
        (2, 9, 9, None, None),
    ]
    df = create_local_dataframe(
        spark, rows * 2, "key int, page int, place int, name string, year int"
    )
    assert collect_sorted_rows(
        dedupe.first_per_key(df, ["key"], ["page", "place"])
    ) == [rows[1], rows[3]]
    assert collect_sorted_rows(dedupe.last_per_key(df, ["key"], ["page", "place"])) == [
        rows[2],
        rows[3],
    ]


def test_small_batch_prefilters_large_store_with_semi_join(
    spark, as_if_large, monkeypatch
):
    stored_df = scratch.materialize(
        spark.range(200_000).selectExpr("id", "string(id % 3) AS role"), "stored"
    )
    incoming_df = create_local_dataframe(
        spark, [(4, "1"), (4, "2"), (-1, "")], "id bigint, role string"
    )
    assert "Broadcast" not in get_physical_plan(
        dedupe.find_new_rows(incoming_df, stored_df, ["id", "role"])
    )
    monkeypatch.setattr(dedupe, "SMALL_OFFER_BYTES", 10_000)
    new_df = dedupe.find_new_rows(incoming_df, stored_df, ["id", "role"])
    assert "LeftSemi, BuildRight" in get_physical_plan(new_df)
    assert collect_sorted_rows(new_df) == [(-1, ""), (4, "2")]


@pytest.mark.parametrize(
    ("word_bits", "most_false_matches"), [(21, 0), (8, 18_000 // 20), (1, 18_000)]
)
def test_bloom_filter_has_no_false_negatives_at_any_saturation(
    spark, monkeypatch, word_bits, most_false_matches
):
    monkeypatch.setattr(key_filter, "WORD_BITS", word_bits)
    df = spark.range(20_000).selectExpr("id", "string(id % 7) AS role")
    filter_args = df, df.filter("id % 10 = 0"), ["id", "role"]
    filtered_rows = collect_sorted_rows(key_filter.apply_bloom_filter(*filter_args))
    assert (
        set(collect_sorted_rows(filter_args[1]))
        <= set(filtered_rows)
        <= set(collect_sorted_rows(df))
    )
    assert len(filtered_rows) - 2_000 <= most_false_matches


def test_wide_rows_are_deduplicated_across_file_groups(
    spark, as_if_large, tmp_path, monkeypatch
):
    monkeypatch.setattr(locators, "MOST_MASKS", 45)
    store = Store(spark, str(tmp_path))
    table = replace(WEB_PAGES, is_wide=True)
    pages_df = spark.range(0, 5_000, numPartitions=4).selectExpr(
        "id AS page_id", "'' AS url", "repeat(id, 20) AS html"
    )
    store.append(table, pages_df.filter("page_id < 150"))
    store.insert_absent(
        table,
        scratch.materialize(
            pages_df.union(pages_df.filter("page_id % 100 = 0")), "offered"
        ),
    )
    assert collect_sorted_rows(store.read(table)) == collect_sorted_rows(pages_df)


@pytest.mark.parametrize("is_large", [False, True])
def test_multiword_bitset_union_matches_set_union(spark, request, is_large):
    if is_large:
        request.getfixturevalue("as_if_large")
    links = [
        (key, f"name {number}") for key in range(1, 9) for number in range(0, 150, key)
    ] + [(8, "")] * 2
    name_sets = NameSets(
        create_local_dataframe(spark, links, "key bigint, name string"), "key", "name"
    )
    by_parity_df = name_sets.table.groupBy((col("key") % 2).alias("parity"), WORD).agg(
        bitset_union()
    )
    assert by_parity_df.count() == 6
    assert collect_sorted_rows(name_sets.spell_out(by_parity_df, "name")) == sorted(
        {(key % 2, name) for key, name in links}
    )


def test_count_tables_includes_empty_tables(spark):
    assert collect_sorted_rows(
        count_tables({"none": spark.range(0), "some": spark.range(7)})
    ) == [("none", 0), ("some", 7)]


def test_medium_input_is_repartitioned_only_if_scan_leaves_cores_idle(
    spark, monkeypatch
):
    monkeypatch.setattr(sizing, "TINY_BYTES_PER_CORE", 0)
    df = spark.range(0, 1000, numPartitions=spark.sparkContext.defaultParallelism)
    assert "Exchange" not in get_physical_plan(sizing.repartition_small_input(df))
    assert "Exchange" in get_physical_plan(
        sizing.repartition_small_input(df.filter("id < 2"))
    )


def test_only_small_input_is_repartitioned(spark):
    assert "Exchange" in get_physical_plan(
        sizing.repartition_small_input(spark.range(10))
    )
    assert "Exchange" not in get_physical_plan(
        sizing.repartition_small_input(spark.range(10**12).filter("id < 10"))
    )


def test_shuffle_partitions_scale_with_input_size_within_bounds(spark):
    partition_counts = [
        sizing.estimate_shuffle_partitions(spark, size)
        for size in (0, 1024 * sizing.GIGABYTE, 10**15)
    ]
    assert partition_counts == [
        spark.sparkContext.defaultParallelism,
        16_384,
        sizing.MAX_PARTITIONS,
    ]


def test_unlisted_classes_count_only_towards_total(spark):
    df = create_local_dataframe(
        spark,
        [(1, "a"), (1, "a"), (1, None), (1, "other"), (2, "b")],
        "group int, class string",
    )
    counts_df = count_classes(df, "class", ["a", "b", None], "n", by=["group"])
    assert collect_sorted_rows(counts_df) == [
        (1, None, 1, 4),
        (1, "a", 2, 4),
        (2, "b", 1, 1),
    ]


def test_top_per_group_applies_limit_before_shuffle(spark):
    top_df = top_per_group(
        spark.range(100).withColumn("odd", col("id") % 2), ["odd"], [desc("id")], 2
    )
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)
    assert collect_sorted_rows(top_df) == [
        (96, 0, 2),
        (97, 1, 2),
        (98, 0, 1),
        (99, 1, 1),
    ]


@pytest.mark.parametrize(
    ("n", "n_kept"), [(1, 1), (10, 15), (15, 15), (16, 31), (5000, 1000)]
)
def test_top_n_candidates_returns_small_superset_of_top_n(spark, n, n_kept):
    df = spark.range(1, 1001).selectExpr("id", "1000 / id AS score")
    assert collect_sorted_rows(top_n_candidates(df, "score", n).select("id")) == [
        (row_id,) for row_id in range(1, n_kept + 1)
    ]


def test_running_totals_accumulate_across_value_buckets(spark):
    values = [-(2**31), -65_537, -1, 0, 7, 65_535, 65_536, 65_537, 2**31 - 1]
    rows = [
        *[("a", value, count) for count, value in enumerate(values, 1)],
        ("b", 7, 100),
    ]
    histogram_df = create_local_dataframe(
        spark, rows[::-1], "name string, value int, n bigint"
    )
    expected = [(*row, row[2] * (row[2] + 1) // 2, 45) for row in rows[:-1]] + [
        ("b", 7, 100, 100, 100)
    ]
    assert (
        collect_sorted_rows(running_totals(histogram_df, "name", "value", "n"))
        == expected
    )


def test_rows_are_numbered_across_partitions_without_gaps(spark, uncoalesced):
    numbered_df = number_rows(
        spark.range(1000).selectExpr("string(id) AS word"), "word", "number"
    )
    assert "SinglePartition" not in get_physical_plan(numbered_df)
    assert collect_sorted_rows(numbered_df) == [
        (word, number) for number, word in enumerate(sorted(map(str, range(1000))))
    ]


@pytest.mark.parametrize("is_large", [False, True])
def test_vocabulary_encoding_is_identical_for_broadcast_and_join(
    spark, request, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
    schema = "id int, terms array<string>"
    vocabulary = Vocabulary.learn(
        create_local_dataframe(
            spark, [(1, ["🎵", "b"]), (2, ["ﬁ", "b", "B"]), (3, [])], schema
        )
    )
    assert (vocabulary.terms is None) == is_large
    assert collect_sorted_rows(vocabulary.table) == [
        ("B", 0, 1),
        ("b", 1, 2),
        ("ﬁ", 2, 1),
        ("🎵", 3, 1),
    ]
    new_df = create_local_dataframe(
        spark, [(1, ["🎵", "new", "B"]), (2, ["new"]), (None, [])], schema
    )
    assert collect_sorted_rows(vocabulary.encode(new_df)) == [
        (None, []),
        (1, [0, 3]),
        (2, []),
    ]


def test_map_concurrently_preserves_order_and_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("caller", "test")
    results = map_concurrently(
        spark,
        lambda n: (spark.range(n).count(), sc.getLocalProperty("caller")),
        range(20),
    )
    assert results == [(n, "test") for n in range(20)]
