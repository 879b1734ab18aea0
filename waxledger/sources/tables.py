"""Read tables with their declared schemas, rejecting files that do not match."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, raise_error, when
from pyspark.sql.types import (
    DataType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from waxledger.sources import files
from waxledger.sources.schemas import CORE_TABLES, ID, INT, RATING, TEXT, TIME, Table

# Sentinel values, as SQL literals, that ``guarded_schema`` uses as defaults for columns missing from a file.
MISSING_COLUMN_SENTINELS = {
    ID: "-9123456789012345678L",
    INT: "-2109876543",
    RATING: "-98.76",
    TEXT: "'<this file lacks the column>'",
    TIME: "TIMESTAMP '1600-02-29 01:02:03Z'",
}


class SchemaError(ValueError):
    """A declared column is missing from a table or has the wrong type."""


def check_schema(actual_schema: StructType, table: Table) -> None:
    """Raise ``SchemaError`` unless every declared column is present with the expected type.

    Extra columns are allowed, and timestamps without a time zone are treated as UTC.
    """
    actual_types = {
        field.name: (
            TimestampType() if field.dataType == TimestampNTZType() else field.dataType
        )
        for field in actual_schema
    }
    errors = []
    for field in table.schema:
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif actual_types[field.name] != field.dataType:
            errors.append(
                f"column {field.name} is {actual_types[field.name].simpleString()}, not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError(f"table {table.name}: " + "; ".join(errors))


@lru_cache(maxsize=256)
def _check_files(
    spark: SparkSession, path: str, modified_at: int | None, table: Table
) -> None:
    """Validate file schemas. Reading a footer runs a Spark job, so success is cached until the path changes."""
    df = spark.read.parquet(path)
    check_schema(df.schema, table)
    if (
        len(uris := df.inputFiles()) > 1
        and len(sample_uris := _one_file_per_schema(spark, uris)) > 1
    ):
        for uri in sample_uris:
            file_schema = spark.read.parquet(files.path_of_uri(uri)).schema
            partition_fields = [
                field for field in df.schema if f"/{field.name}=" in uri
            ]
            try:
                check_schema(StructType([*file_schema, *partition_fields]), table)
            except SchemaError as error:
                raise SchemaError(f"{error}, in {uri}") from None


def _one_file_per_schema(spark: SparkSession, uris: Sequence[str]) -> list[str]:
    """Return one URI per distinct schema, reading all footers on the executors.

    Files that Arrow cannot open are always returned, so that Spark can read them instead.
    """

    def read_schema_signature(uri: str) -> str:
        try:
            file_system, path = FileSystem.from_uri(uri)
            return str(
                [
                    (field.name, field.type)
                    for field in pq.read_schema(path, filesystem=file_system)
                ]
            )
        except (OSError, pa.ArrowException):
            return uri

    def add_schema_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "layout",
                pa.array(
                    map(read_schema_signature, batch["uri"].to_pylist()), pa.string()
                ),
            )

    signatures = create_local_dataframe(spark, zip(uris), "uri string").mapInArrow(
        add_schema_signatures, "uri string, layout string"
    )
    return [uri for _, uri in signatures.groupBy("layout").agg(F.min("uri")).collect()]


def guarded_schema(table: Table) -> StructType:
    """Return a read schema that fills columns missing from a file with sentinel values instead of nulls."""
    schema = StructType()
    for field in table.schema:
        schema.add(
            field.name,
            field.dataType,
            metadata={
                "EXISTS_DEFAULT": MISSING_COLUMN_SENTINELS.get(field.dataType, "NULL")
            },
        )
    return schema


def guarded_columns(table: Table) -> list[Column]:
    """Return column expressions for data read with ``guarded_schema``. Evaluating a missing column fails the job.

    This validates files that arrive while a stream is running.
    """

    def require_column(field: StructField) -> Column:
        error_expr = raise_error(
            f"table {table.name}: column {field.name} is missing from a file"
        )
        is_missing = col(field.name) == expr(
            MISSING_COLUMN_SENTINELS.get(field.dataType, "NULL")
        )
        return when(is_missing, error_expr).otherwise(col(field.name)).alias(field.name)

    return [require_column(field) for field in table.schema]


def check_files_if_any(spark: SparkSession, folder: str, table: Table) -> None:
    """Raise ``SchemaError`` if the Parquet files under a folder do not match ``table``. An empty folder is valid."""
    try:
        actual_schema = spark.read.parquet(folder, recursiveFileLookup=True).schema
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return
        raise
    check_schema(actual_schema, table)


def read_path(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read the Parquet file or folder at ``path`` as ``table``.

    The schema is validated first because Spark would silently fill a missing column with nulls.
    """
    _check_files(spark, path, files.modified_at(spark, path), table)
    return spark.read.schema(table.schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read one table from a data folder."""
    return read_path(spark, table.path(data_dir), table)


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read several tables from a data folder, in the order given."""
    return [read_table(spark, data_dir, table) for table in tables]


def read_catalog(
    spark: SparkSession, data_dir: str, tables: Iterable[Table] = CORE_TABLES
) -> dict[Table, DataFrame]:
    """Read the catalog tables from a data folder."""
    return {table: read_table(spark, data_dir, table) for table in tables}


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few in-memory rows, such as cluster centres. Using Arrow avoids Python tasks."""
    struct = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.fieldNames(), row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
