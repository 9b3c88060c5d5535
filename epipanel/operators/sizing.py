"""Estimate input sizes. Estimates affect how work is distributed, never the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

TASK_ROWS_SETTING = "spark.epipanel.taskRows"
DEFAULT_TASK_ROWS = 100_000

# Gives a default small-input threshold of 10 MB, matching Spark's broadcast join threshold.
_STORED_BYTES_PER_ROW = 100
_ROW_GROUP_BYTES = 128 * 2**20
_MIN_BYTES_PER_TASK = 128 * 2**10


def max_rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a group is split across multiple tasks."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total input size of ``df`` without running a job; very large if unknown."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )


def is_small(df: DataFrame) -> bool:
    """Return whether the combined input files of ``df`` are small enough for a single task."""
    return (
        estimate_input_bytes(df)
        <= max_rows_per_task(df.sparkSession) * _STORED_BYTES_PER_ROW
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small; otherwise return it unchanged for a shuffle join."""
    return broadcast(df) if is_small(df) else df


def repartition_for_parsing(df: DataFrame, key: str) -> DataFrame:
    """Repartition by the unique ``key`` before expensive parsing if the scan may lack parallelism.

    Spark cannot split a Parquet row group, so an input of that size can end up in a single task.
    Larger inputs are returned unchanged because their scans already have enough tasks.
    """
    input_bytes = estimate_input_bytes(df)
    num_partitions = min(
        input_bytes // _MIN_BYTES_PER_TASK,
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        df.repartition(num_partitions, key)
        if num_partitions > 1 and input_bytes <= _ROW_GROUP_BYTES
        else df
    )
