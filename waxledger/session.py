"""Spark session setup for the CLI. The jobs also run in any user-provided session."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Static settings that cannot change after the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing call sites costs milliseconds per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A harvest generates more classes than the default cache size of 100, and streams reuse them in every batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# Applied unless already set by the cluster or the caller.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # This is also the minimum split size, and a link table fits half a million rows in a megabyte.
    "spark.sql.files.openCostInBytes": "1m",
    # A task holds this many rows in memory, and a row can be a page of several hundred kilobytes.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, it comes from spark-submit."""
    builder = SparkSession.builder.appName("waxledger").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_missing_settings(spark, DEFAULT_SETTINGS)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


@contextmanager
def unless_set(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    applied = apply_missing_settings(spark, settings)
    try:
        yield
    finally:
        for name in applied:
            spark.conf.unset(name)


def apply_missing_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    """Apply the settings that are not already set on the session and return their names."""
    missing = [name for name in settings if spark.conf.get(name, None) is None]
    for name in missing:
        spark.conf.set(name, settings[name])
    return missing
