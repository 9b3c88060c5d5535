"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from epipanel.operators.sizing import is_small
from epipanel.session import run_in_parallel

# zstd compresses sorted reports to about half the size that Spark's default codec does.
PARQUET_CODEC = "zstd"

_RUN_FOLDER = f"epipanel-{uuid.uuid4().hex}"


@cache
def _temporary_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="epipanel-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file://{temp_dir}"


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named in ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder that lasts as long as the
    process. On a cluster such a folder would vanish with its machine, so there it is an error.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return _temporary_folder()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this process's subdirectory of the shared directory."""
    return f"{shared_folder(spark)}/{_RUN_FOLDER}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute ``rows`` once by writing it to Parquet in the shared directory and reading it back.

    Unlike a cache or a checkpoint, the Parquet copy supports column pruning and gives the planner
    accurate size statistics.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, label)
    rows.write.parquet(path, compression=PARQUET_CODEC)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_if_large(rows: DataFrame, label: str) -> DataFrame:
    """Call :func:`materialize` unless the inputs are small enough that recomputing is cheaper."""
    return rows if is_small(rows) else materialize(rows, label)


def materialize_all(**dfs: DataFrame) -> list[DataFrame]:
    """Call :func:`materialize` on independent DataFrames in parallel, using keywords as labels."""
    spark = next(iter(dfs.values())).sparkSession
    return run_in_parallel(
        spark, *(partial(materialize, df, label) for label, df in dfs.items())
    )
