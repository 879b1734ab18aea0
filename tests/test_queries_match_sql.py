"""Every query with a plain SQL equivalent must match DuckDB's rows and column types."""

import re

import pytest

from tests.support.compare import (
    assert_tables_equal,
    get_physical_plan,
    run_reference_sql,
)
from waxledger.plain_sql import plain_sql
from waxledger.queries import QUERIES

pytestmark = pytest.mark.parametrize(
    "name", [name for name in QUERIES if plain_sql(name)]
)


def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    expected = run_reference_sql(sample_dir, name)
    assert expected.num_rows > 0
    assert_tables_equal(QUERIES[name](spark, sample_dir), expected)


def test_matches_sql_on_edge_cases_with_large_input_plans(
    spark, odd_dir, as_if_large, name
):
    expected = run_reference_sql(odd_dir, name)
    assert expected.num_rows > 0
    result = QUERIES[name](spark, odd_dir)
    assert_tables_equal(result, expected)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result)
    )


def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_tables_equal(
        QUERIES[name](spark, empty_dir), run_reference_sql(empty_dir, name)
    )
