"""Streaming sources and helpers for running streaming queries.

A job takes a streaming DataFrame and returns its writer. ``start`` sets that writer's checkpoint
location and runs the query, either indefinitely or until all available files are processed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from waxledger.operators.sizing import MEGABYTE, scanned_bytes
from waxledger.session import is_local, unless_set
from waxledger.sources import files, scratch
from waxledger.sources.schemas import Table
from waxledger.sources.store import Store
from waxledger.sources.tables import (
    check_files_if_any,
    guarded_columns,
    guarded_schema,
    read_table,
)

REPLAY_BATCHES = 3

# Size batches at a few splits per core. Assume a minimum core count, as a cluster may scale up after a job starts.
BATCH_BYTES_PER_CORE = 256 * MEGABYTE
MIN_CLUSTER_CORES = 200

# Deduplication state is never evicted, so it outgrows Spark's default on-heap state store.
ROCKSDB_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # An executor runs one RocksDB instance per partition, so share one memory limit and disable disk preallocation.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def get_default_batch_bytes(spark: SparkSession) -> int:
    """Return the default batch size. It scales with the cluster rather than the backlog, to keep retries cheap."""
    cores = max(
        spark.sparkContext.defaultParallelism,
        1 if is_local(spark) else MIN_CLUSTER_CORES,
    )
    return BATCH_BYTES_PER_CORE * cores


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream a Parquet file, or the files that arrive under a folder, in batches of whole files.

    By default Spark skips files over a week older than the newest one, so ``maxFileAge`` is raised to include them.
    """
    if files.is_file(spark, path):
        folder, slash, name = path.rpartition("/")
        path = f"{folder}{slash}{{{name}}}"  # The file source accepts folders and globs, but not a plain file path.
    options = {
        "maxFileAge": "36500d",
        "maxBytesPerTrigger": bytes_per_batch or get_default_batch_bytes(spark),
    }
    return (
        spark.readStream.schema(schema)
        .options(**options)
        .parquet(path, recursiveFileLookup=True)
    )


def read_table_stream(
    spark: SparkSession, folder: str, table: Table, bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder, using the declared schema of ``table``.

    A folder whose existing files do not match the schema is rejected, since its rows would be read as nulls.
    If a later file is missing a column that the job uses, its batch fails before it is committed.
    """
    check_files_if_any(spark, folder, table)
    return _read_validated_stream(spark, folder, table, bytes_per_batch)


def _read_validated_stream(
    spark: SparkSession, folder: str, table: Table, bytes_per_batch: int | None
) -> DataFrame:
    return read_parquet_stream(
        spark, folder, guarded_schema(table), bytes_per_batch
    ).select(guarded_columns(table))


@contextmanager
def replayed_table(
    spark: SparkSession, data_dir: str, table: Table, n_batches: int = REPLAY_BATCHES
) -> Iterator[DataFrame]:
    """Yield a stored table as a stream of about ``n_batches`` batches, to backfill a streaming job.

    A table with enough files is streamed in place, in more batches if they would exceed the default size.
    Otherwise it is first split into temporary files, which are removed when the context exits.
    """
    df = read_table(spark, data_dir, table)
    folder = table.path(data_dir)
    with scratch.workspace(spark, "replay") as workspace:
        if len(df.inputFiles()) < n_batches:
            folder, chunk_id = (
                workspace.folder,
                monotonically_increasing_id() % n_batches,
            )
            df.withColumn("piece", chunk_id).write.partitionBy("piece").parquet(folder)
            df = spark.read.schema(table.schema).parquet(folder)
        n_files = max(len(df.inputFiles()), 1)
        # Batches contain whole files, so add half the average file size as headroom.
        batch_bytes = (
            scanned_bytes(df) / n_files * (math.ceil(n_files / n_batches) + 0.5)
        )
        yield _read_validated_stream(
            spark,
            folder,
            table,
            min(math.ceil(batch_bytes), get_default_batch_bytes(spark)),
        )


def append_to_table(df: DataFrame, folder: str) -> DataStreamWriter:
    """Build a writer that appends to a Parquet table. The sink's metadata log hides duplicate files from retries."""
    return df.writeStream.format("parquet").option("path", folder)


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    progress_dir: str,
    *,
    follow: bool = False,
) -> StreamingQuery:
    """Start a query from the checkpoint in ``progress_dir``. Without ``follow``, it processes only available input.

    With ``follow`` or on a cluster, state is kept in RocksDB unless the session configures another
    state store provider. A restarted query keeps its original provider.
    """
    writer = writer.option("checkpointLocation", progress_dir)
    with unless_set(
        spark, ROCKSDB_STATE_STORE_CONFIG if follow or not is_local(spark) else {}
    ):
        return (writer if follow else writer.trigger(availableNow=True)).start()


def catch_up(spark: SparkSession, writer: DataStreamWriter, progress_dir: str) -> None:
    """Process all available input and block until the query terminates. Raise if a batch fails."""
    start(spark, writer, progress_dir).awaitTermination()


def backfill_store(
    store: Store,
    data_dir: str,
    table: Table,
    build_writer: Callable[[DataFrame, str], DataStreamWriter],
) -> None:
    """Replay a stored table through a job that writes to a store. ``build_writer`` takes the stream and the folder."""
    with replayed_table(store.spark, data_dir, table) as stream_df:
        catch_up(
            store.spark,
            build_writer(stream_df, store.folder),
            f"{store.folder}/progress",
        )


def backfill_table(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    transform: Callable[[DataFrame], DataFrame],
    label: str,
) -> DataFrame:
    """Replay a stored table through ``transform`` into a new table in the shared folder, and return that table."""
    folder = scratch.new_folder(spark, label)
    with replayed_table(spark, data_dir, table) as stream_df:
        result_df = transform(stream_df)
        catch_up(
            spark, append_to_table(result_df, f"{folder}/rows"), f"{folder}/progress"
        )
    return spark.read.schema(result_df.schema).parquet(f"{folder}/rows")
