"""Compare query results, ignoring row order but preserving duplicates."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from waxledger.plain_sql import plain_sql


def run_reference_sql(data_dir: str, query_name: str) -> pa.Table:
    """Run the named reference SQL query in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(conn.sql(plain_sql(query_name)))


def _drop_timezone(column: pa.ChunkedArray) -> pa.ChunkedArray:
    return (
        column.cast(pa.timestamp("us"))
        if pa.types.is_timestamp(column.type)
        else column
    )


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(
        zip(*[_drop_timezone(column).to_pylist() for column in table.columns])
    )


def sort_rows(rows) -> list[tuple]:
    """Sort rows with nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def _column_types(table: pa.Table) -> list[tuple]:
    types = [_drop_timezone(column).type for column in table.columns]
    return list(
        zip(
            table.column_names,
            [
                [dtype.value_type] if pa.types.is_list(dtype) else dtype
                for dtype in types
            ],
        )
    )


def assert_tables_equal(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match. Doubles are compared exactly, with no tolerance."""
    actual = actual_df.toArrow()
    assert _column_types(actual) == _column_types(expected)
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
