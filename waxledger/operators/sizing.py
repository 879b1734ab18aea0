"""Size estimates used to choose between execution plans for small and large inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from waxledger.session import is_local

MEGABYTE = 1 << 20
GIGABYTE = 1 << 30

# Below the first per-core threshold, a scan always leaves most cores idle. Above the second, it has
# enough row groups. In between, parallelism depends on how the files were written.
TINY_BYTES_PER_CORE = 2 * MEGABYTE
SPREAD_BYTES_PER_CORE = 32 * MEGABYTE

# Minimum input size that justifies the overhead of a task, even when cores are idle.
REPARTITION_BYTES_PER_TASK = MEGABYTE // 4

# This much Parquet expands to a few hundred megabytes of shuffle data. A cluster may start a job
# with few cores and scale up later, so it gets more partitions than it has cores.
INPUT_BYTES_PER_PARTITION = 64 * MEGABYTE
MIN_CLUSTER_PARTITIONS = 200
MAX_PARTITIONS = 200_000


def scanned_bytes(df: DataFrame) -> int:
    """Return the total size of the files a plan reads. A source of unknown size is treated as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(index).computeStats().sizeInBytes())
        for index in range(leaves.size())
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the session's auto-broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_shuffle_partitions(spark: SparkSession, input_bytes: int) -> int:
    """Estimate the number of shuffle partitions for an input size. AQE coalesces any that turn out small."""
    min_partitions = max(
        spark.sparkContext.defaultParallelism,
        1 if is_local(spark) else MIN_CLUSTER_PARTITIONS,
    )
    return max(
        min_partitions, min(input_bytes // INPUT_BYTES_PER_PARTITION, MAX_PARTITIONS)
    )


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input before expensive per-row work if its scan would leave most cores idle.

    A large input already has enough splits and is returned without a shuffle.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        df.isStreaming
        or (input_bytes := scanned_bytes(df)) > n_cores * SPREAD_BYTES_PER_CORE
    ):
        return df
    n_tasks = min(n_cores, max(2, input_bytes // REPARTITION_BYTES_PER_TASK))
    if (
        input_bytes > n_cores * TINY_BYTES_PER_CORE
        and _count_non_empty_partitions(df) > n_tasks / 2
    ):
        return df
    return df.repartition(n_tasks)


def _count_non_empty_partitions(df: DataFrame) -> int:
    """Count the scan partitions that contain rows, without reading any wide columns."""
    return df.select(spark_partition_id()).distinct().count()
