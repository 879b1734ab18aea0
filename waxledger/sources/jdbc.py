"""Read a catalogue from a relational database for a one-time migration into a store.

The database has one table per entity (``master``, ``release_genre`` and so on) with the declared
column names. Its JDBC driver must be on Spark's classpath.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from waxledger.sources.schemas import ID, Table

# Databases that quote identifiers with backticks. Quoting is required because "release" is a reserved word.
BACKTICK_URLS = ("jdbc:mysql:", "jdbc:mariadb:")


def read_database_table(
    spark: SparkSession,
    url: str,
    table: Table,
    properties: Mapping[str, str] | None = None,
    connections: int = 8,
) -> DataFrame:
    """Read a table and cast it to its schema. Tables keyed by an id are read in ``connections`` range partitions."""
    quote = "`" if url.startswith(BACKTICK_URLS) else '"'
    source = {
        "url": url,
        "table": f"{quote}{table.entity}{quote}",
        "properties": dict(properties or {}),
    }
    df, key = spark.read.jdbc(**source), table.key[0]
    if table.schema[key].dataType == ID:
        bounds_query = f"(SELECT MIN({key}) AS lowest, MAX({key}) AS highest FROM {source['table']}) bounds"
        min_id, max_id = spark.read.jdbc(**source | {"table": bounds_query}).first()
        if min_id is not None:
            partition_options = {
                "column": key,
                "lowerBound": int(min_id),
                "upperBound": int(max_id) + 1,
            }
            df = spark.read.jdbc(
                **source, **partition_options, numPartitions=connections
            )
    return df.select(
        [
            col(column.name).cast(column.dataType).alias(column.name)
            for column in table.schema
        ]
    )
