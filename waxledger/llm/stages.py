"""Run pipeline stages with checkpoints, so a failed job resumes after its last completed stage.

Each stage publishes a versioned output under ``<folder>/<stage>`` along with its lineage: the input
file fingerprints and upstream stage versions. A stage is skipped if its lineage is unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from waxledger.llm.documents import read
from waxledger.sources import files, versions

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

INPUT_TABLES = ("documents", "labels")
PROVENANCE_FILE = "_ORIGIN"


class StageResult(NamedTuple):
    """A stage's output rows, their path, and whether they were reused from a previous run."""

    stage: str
    path: str
    rows: DataFrame
    was_reused: bool


def publish_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str,
    force_rerun: Collection[str] = (),
) -> Iterator[StageResult]:
    """Bring each stage's output up to date and yield it as soon as it is complete.

    Input file changes are detected, but code changes are not: list modified stages in ``force_rerun``.
    Running a stage also reruns all downstream stages. Previous versions are left unchanged.
    """
    if unknown := set(force_rerun) - set(dict(stages)):
        raise ValueError(f"no such stage: {', '.join(sorted(unknown))}")
    docs = read(spark, data_dir, "documents")
    lineage = "".join(
        f"{table} {_file_fingerprint(read(spark, data_dir, table))}\n"
        for table in INPUT_TABLES
    )
    for name, stage in stages:
        stage_dir = f"{output_dir.rstrip('/')}/{name}"
        was_reused = (
            name not in force_rerun and _read_lineage(spark, stage_dir) == lineage
        )
        if not was_reused:
            with versions.new_version(spark, stage_dir) as path:
                stage(spark, docs, data_dir).write.parquet(path)
                files.write_text(spark, f"{path}/{PROVENANCE_FILE}", lineage)
        path = versions.latest_version(spark, stage_dir)
        docs = spark.read.parquet(path)
        lineage = f"{lineage}{name} {path.rpartition('/')[2]}\n"
        yield StageResult(name, path, docs, was_reused)


def _file_fingerprint(table: DataFrame) -> int | None:
    """Hash the paths, sizes and modification times of the files holding a table's rows. Reads no data columns."""
    metadata = table.select(table.metadataColumn("_metadata").alias("file"))
    hashes = metadata.selectExpr(
        "xxhash64(file.file_path, file.file_size, file.file_modification_time) AS hash"
    )
    return hashes.distinct().selectExpr("bit_xor(hash)").first()[0]


def _read_lineage(spark: SparkSession, stage_dir: str) -> str | None:
    try:
        return files.read_text(
            spark, f"{versions.latest_version(spark, stage_dir)}/{PROVENANCE_FILE}"
        )
    except FileNotFoundError:
        return None
