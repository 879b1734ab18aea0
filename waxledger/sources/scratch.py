"""Working tables in the shared folder that ``spark.checkpoint.dir`` names.

A written table cuts lineage and outlives any executor. Unlike a checkpointed RDD it also has
columns to prune and a true size, from which Spark decides whether to broadcast it.

Every path here ends in a fresh random name. Only those are ever removed.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from waxledger.session import is_local
from waxledger.sources import files


def shared_folder(spark: SparkSession) -> str:
    """Return the scratch root. If none is configured, a local session uses a temporary folder deleted on exit."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="waxledger-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    context.setCheckpointDir(temp_dir)
    return context.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder, without registering it for cleanup."""
    return f"{shared_folder(spark).rstrip('/')}/waxledger/{label}-{uuid.uuid4().hex}"


def new_temporary_folder(spark: SparkSession, label: str) -> str:
    """Create a folder that is deleted when the application exits."""
    path = new_folder(spark, label)
    file_system, hadoop_path = files.locate(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` as a Parquet table that is deleted when the application exits."""
    return _write_and_read(
        rows, f"{new_temporary_folder(rows.sparkSession, label)}/rows"
    )


class Workspace:
    """A scratch folder for intermediate tables."""

    def __init__(self, folder: str):
        self.folder = folder

    def materialize(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as a Parquet table for the lifetime of the workspace."""
        return _write_and_read(rows, f"{self.folder}/{uuid.uuid4().hex}")


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Workspace]:
    """Yield a workspace that is deleted when the block exits, so loops and streams do not leak files."""
    path = new_folder(spark, label)
    try:
        yield Workspace(path)
    finally:
        file_system, hadoop_path = files.locate(spark, path)
        file_system.delete(hadoop_path, True)


class AppendOnlyTable:
    """An append-only table for iterative jobs. Its plan is a single scan regardless of the number of parts."""

    def __init__(self, first_part: DataFrame, label: str):
        self._folder = new_temporary_folder(first_part.sparkSession, label)
        self._paths = []
        self.add(first_part)

    def add(self, rows: DataFrame) -> DataFrame:
        """Append ``rows`` as a new part and return that part."""
        path = f"{self._folder}/part-{len(self._paths)}"
        self.last_part = _write_and_read(rows, path)
        self._paths.append(path)
        return self.last_part

    def read(self, first_part: int = 0) -> DataFrame:
        """Read all parts, starting at the zero-based index ``first_part``."""
        return self.last_part.sparkSession.read.schema(self.last_part.schema).parquet(
            *self._paths[first_part:]
        )
