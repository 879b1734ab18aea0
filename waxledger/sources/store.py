"""An append-only folder of Parquet tables with insert-if-absent semantics.

Existing rows are never updated or deleted, so inserts are idempotent: a retry after a crash, a lost
executor or a replayed batch adds only the missing rows. A store has the same layout as a data
folder, so every report can run on it directly. A lease prevents concurrent writers.

Rows are sorted by key on write, so that an insert scans only the key ranges that could contain its keys.
"""

from __future__ import annotations

import logging
import secrets
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waxledger.operators.combine import map_concurrently
from waxledger.operators.counting import count_tables
from waxledger.operators.dedupe import find_new_rows, filter_by_key_ranges
from waxledger.operators.sizing import MEGABYTE, fits_broadcast, scanned_bytes
from waxledger.sources import files, scratch
from waxledger.sources.lease import sole_writer
from waxledger.sources.locators import locator, filter_by_locators
from waxledger.sources.schemas import Table
from waxledger.sources.tables import check_schema, create_local_dataframe

log = logging.getLogger(__name__)

# Inputs below this size produce so few files that sorting within partitions is sufficient.
FEW_FILES_BYTES = 256 * MEGABYTE


class TableWriteError(RuntimeError):
    """Some table writes failed and the rest succeeded. ``failures`` maps table name to exception."""

    def __init__(self, failures: dict[str, Exception]):
        super().__init__(
            "could not write "
            + "; ".join(f"{name}: {error}" for name, error in failures.items())
        )
        self.failures = failures


class Store:
    """The tables under one folder. With ``in_key_order``, even small writes produce files with disjoint key ranges."""

    def __init__(self, spark: SparkSession, folder: str, *, in_key_order: bool = False):
        self.spark = spark
        self.folder = folder
        self._in_key_order = in_key_order

    def has(self, table: Table) -> bool:
        """Return whether the table exists in this store."""
        return files.exists(self.spark, table.path(self.folder))

    def read(self, table: Table) -> DataFrame:
        """Return a snapshot of the table that excludes later inserts. A missing table is read as empty.

        Do not use two snapshots of one table in the same query: Spark treats them as identical.
        """
        if not self.has(table):
            return create_local_dataframe(self.spark, [], table.schema)
        return self.spark.read.schema(table.schema).parquet(table.path(self.folder))

    def insert_absent(self, table: Table, df: DataFrame) -> None:
        """Append the rows whose key is not already in the table.

        Keys in ``df`` must be unique. For a wide table, ``df`` may contain duplicates, but must
        be a projection or filter of a Parquet scan.
        """
        with sole_writer(self.spark, self.folder):
            self._insert(table, df)

    def _insert(self, table: Table, df: DataFrame) -> None:
        check_schema(df.schema, table)
        with scratch.workspace(self.spark, "offer") as workspace:
            if table.is_wide:
                # Shuffle and compare only keys and locators. The selected rows are written without a shuffle.
                df = df.select(*table.columns, locator())
                first_locators = df.groupBy(*table.key).agg(
                    F.min("locator").alias("locator")
                )
                for selected_df in filter_by_locators(
                    df, self._absent(table, first_locators, workspace)
                ):
                    self.append(table, selected_df.drop("locator"))
            else:
                new_df = self._absent(table, df.select(table.columns), workspace)
                needs_global_sort = (
                    self._in_key_order or scanned_bytes(df) > FEW_FILES_BYTES
                )
                sort = (
                    new_df.orderBy if needs_global_sort else new_df.sortWithinPartitions
                )
                self.append(table, sort(*table.partition_by, *table.key))

    def _absent(
        self, table: Table, incoming_df: DataFrame, workspace: scratch.Workspace
    ) -> DataFrame:
        if not self.has(table):
            return incoming_df
        existing_keys = self.read(table).select(*table.key)
        if not fits_broadcast(existing_keys):
            # Key-range pruning reads the incoming rows several times, so materialize them to avoid recomputation.
            incoming_df = workspace.materialize(incoming_df)
            existing_keys = filter_by_key_ranges(
                existing_keys, incoming_df, table.key[0]
            )
        return find_new_rows(incoming_df, existing_keys, table.key)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows without checking for existing keys.

        Hadoop commits all task output under the job's attempt ID, which Spark leaves at 0.
        A random ID prevents this write from committing the leftover output of a killed job.
        """
        writer = df.write.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        )
        writer.partitionBy(*table.partition_by).mode("append").parquet(
            table.path(self.folder)
        )

    def insert_into_each(
        self, tables: Iterable[Table], get_rows: Callable[[Table], DataFrame]
    ) -> None:
        """Insert into several tables concurrently.

        A failed insert is logged and does not stop the others. ``TableWriteError`` is raised
        only after all have been attempted, so that the caller knows to retry.
        """
        failures = {}

        def insert(table: Table) -> None:
            try:
                self._insert(table, get_rows(table))
                log.info("wrote table %s in %s", table.name, self.folder)
            except Exception as error:
                log.error("could not write table %s: %s", table.name, error)
                failures[table.name] = error

        with sole_writer(self.spark, self.folder):
            map_concurrently(self.spark, insert, tables)
        if failures:
            raise TableWriteError(failures) from next(iter(failures.values()))

    def row_counts(self, tables: Iterable[Table]) -> DataFrame:
        """Return ``table_name`` (the entity, such as ``master``) and ``n_rows`` for each table."""
        return count_tables({table.entity: self.read(table) for table in tables})
