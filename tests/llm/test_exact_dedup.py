from pathlib import Path

import pytest
from pyspark.sql.functions import length

from tests.llm.support import (
    make_documents,
    kept_clashing_columns,
    has_no_python_udfs,
    with_conflicting_columns,
)
from tests.support.compare import (
    assert_tables_equal,
    sort_rows,
    collect_sorted_rows,
    run_reference_sql,
)
from waxledger.llm import queries
from waxledger.llm.exact_dedup import Deduplicator, remove_exact_duplicates
from waxledger.sources import locators


def deliver(spark, input_dir, rows):
    make_documents(spark, rows).coalesce(1).write.mode("append").parquet(str(input_dir))


def verdicts(deduplicator):
    return collect_sorted_rows(
        deduplicator.verdicts().select("doc_id", "keep_id", "group_size", "kept")
    )


def length_as_digest(text):
    return length(text).cast("string").cast("binary")


def test_query_matches_reference_sql(spark, sample_dir):
    result = queries.exact_duplicates(spark, sample_dir)
    assert_tables_equal(result, run_reference_sql(sample_dir, "exact_duplicates"))
    assert has_no_python_udfs(result)


def test_state_persists_across_runs_and_byte_comparison_resolves_hash_collisions(
    spark, tmp_path, monkeypatch, as_if_large
):
    monkeypatch.setattr(locators, "MOST_MASKS", 1)
    input_dir = tmp_path / "in box%20"
    state_dir = tmp_path / "state"
    deduplicator = Deduplicator(
        spark,
        str(input_dir),
        str(state_dir),
        digest=length_as_digest,
        bytes_per_batch=1,
    )
    deliver(spark, input_dir, [(5, "Cat"), (1, "horse")])
    assert verdicts(deduplicator.catch_up()) == [(1, 1, 1, True), (5, 5, 1, True)]
    deliver(spark, input_dir, [(9, "dog"), (7, "HORSE")])
    deliver(spark, input_dir, [(2, "cAT")])
    assert verdicts(deduplicator.catch_up()) == [
        (1, 7, 2, False),
        (2, 5, 2, False),
        (5, 5, 2, True),
        (7, 7, 2, True),
        (9, 9, 1, True),
    ]
    assert "RocksDBStateStoreProvider" in Path(state_dir, "state/offsets/0").read_text()


def test_failure_before_verification_exposes_no_results_until_rerun(
    spark, tmp_path, monkeypatch
):
    deduplicator = Deduplicator(
        spark, f"{tmp_path}/inbox", f"{tmp_path}/state", digest=length_as_digest
    )
    deliver(spark, tmp_path / "inbox", [(1, "ab"), (2, "cd"), (3, "AB")])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Deduplicator, "_check_hits", lambda *_: 1 / 0)
        deduplicator.catch_up()
    assert verdicts(deduplicator) == []
    assert verdicts(deduplicator.catch_up()) == [
        (1, 3, 2, False),
        (2, 2, 1, True),
        (3, 3, 2, True),
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = "long " * 300_000
    duplicates = [(1, None), (None, "same"), (3, "Same"), (6, long_text.upper())]
    expected = [
        (2, ""),
        (3, "Same"),
        (4, "É"),
        (5, "é"),
        (5, "é "),
        (None, "alone"),
        (7, long_text),
        (8, long_text + "x"),
    ]
    docs = with_conflicting_columns(make_documents(spark, duplicates + expected))
    result = remove_exact_duplicates(docs)
    rows = result.collect()
    assert result.columns == docs.columns and sort_rows(
        row[:2] for row in rows
    ) == sort_rows(expected)
    assert all(map(kept_clashing_columns, rows))


def test_empty_input_returns_no_rows(spark):
    assert remove_exact_duplicates(make_documents(spark, [])).collect() == []
