"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import SparkSession


def path_of_uri(uri: str) -> str:
    """Decode a percent-encoded file URI from Spark and escape glob characters so it matches only that file."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


def locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file."""
    file_system, hadoop_path = locate(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isFile()
    )


def modified_at(spark: SparkSession, path: str) -> int | None:
    """Return the modification time of ``path`` in epoch milliseconds, or None if it does not exist."""
    file_system, hadoop_path = locate(spark, path)
    return (
        file_system.getFileStatus(hadoop_path).getModificationTime()
        if file_system.exists(hadoop_path)
        else None
    )


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files and folders matching a path or glob, or 0 if none match."""
    file_system, hadoop_path = locate(spark, path)
    matches = file_system.globStatus(hadoop_path) or []
    return sum(
        file_system.getContentSummary(match.getPath()).getLength() for match in matches
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = locate(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file. Fails if it already exists."""
    file_system, hadoop_path = locate(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    file_system, hadoop_path = locate(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
