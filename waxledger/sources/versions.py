"""Versioned storage for outputs that get replaced, such as reports, queues and models.

Publishing never overwrites or deletes. It writes ``<folder>/v<number>`` and then adds a completion marker,
so readers see either the previous version or the new one, never a partial write.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from waxledger.sources import files

COMPLETE_MARKER = "_COMPLETE"


def _version_path(folder: str, version: int) -> str:
    return f"{folder.rstrip('/')}/v{version:06d}"


def _list_version_numbers(spark: SparkSession, folder: str) -> list[int]:
    return sorted(
        int(name[1:])
        for name in files.list_names(spark, folder)
        if re.fullmatch(r"v[0-9]{6,}", name)
    )


@contextmanager
def new_version(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the path of the next version; it becomes the latest if the block succeeds."""
    path = _version_path(
        folder, max(_list_version_numbers(spark, folder), default=0) + 1
    )
    yield path
    files.write_text(spark, f"{path}/{COMPLETE_MARKER}", "")


def latest_version(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest complete version."""
    for version in reversed(_list_version_numbers(spark, folder)):
        path = _version_path(folder, version)
        if files.exists(spark, f"{path}/{COMPLETE_MARKER}"):
            return path
    raise FileNotFoundError(f"nothing is published in {folder}")


def publish(df: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as the next version and return a DataFrame that reads it back."""
    spark = df.sparkSession
    with new_version(spark, folder) as path:
        df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(df.columns)


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest complete version."""
    return spark.read.parquet(latest_version(spark, folder))
