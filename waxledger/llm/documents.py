"""Shared helpers for the document operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64
from pyspark.sql.types import DataType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from waxledger.operators.sizing import estimate_shuffle_partitions
from waxledger.session import unless_set
from waxledger.sources import files

ROWS_PER_BATCH = 8192


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of a table in ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` with all of its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def auto_shuffle_partitions(
    spark: SparkSession, data_dir: str
) -> AbstractContextManager:
    """Temporarily set the shuffle partition count from the size of ``data_dir``, unless it is already configured."""
    n_partitions = estimate_shuffle_partitions(
        spark, files.get_size_bytes(spark, data_dir)
    )
    return unless_set(spark, {"spark.sql.shuffle.partitions": str(n_partitions)})


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce("text", lit("")).alias("text")


def row_key() -> Column:
    """Return a composite ``row_key`` that only duplicate rows share, even when ids are null or reused."""
    return struct(
        col("doc_id").cast("bigint").alias("doc_id"), xxhash64("text").alias("hash")
    ).alias("row_key")


def join_by_row_key(docs: DataFrame, lookup: DataFrame, col_name: str) -> DataFrame:
    """Left-join ``col_name`` from ``lookup``, which must have one row per ``row_key``. Unmatched rows get null.

    The lookup table grows with the corpus, so it is never broadcast. A shuffle hash join avoids sorting the text.
    """
    docs = docs.drop(col_name)
    joined = docs.join(
        lookup.hint("shuffle_hash"), row_key() == lookup["row_key"], "left"
    )
    return joined.select(docs["*"], lookup[col_name])


def to_arrow_batch_schema(schema: StructType | str) -> pa.Schema:
    """Convert a Spark schema or DDL string to the Arrow schema that tasks use to build record batches."""
    return to_arrow_schema(
        DataType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples, converting in small slices because documents can be large."""
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            yield from zip(
                *[column.to_pylist() for column in batch.slice(start, 256).columns]
            )


def rows_to_batches(
    rows: Iterable[Sequence], schema: pa.Schema, size: int = ROWS_PER_BATCH
) -> Iterator[pa.RecordBatch]:
    """Convert tuples to Arrow batches of at most ``size`` rows."""
    rows = iter(rows)
    while chunk := list(islice(rows, size)):
        yield pa.record_batch(
            list(map(pa.array, zip(*chunk), schema.types)), schema=schema
        )
