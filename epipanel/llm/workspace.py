"""Manage intermediate tables for multi-step operators.

Tables are written to the shared scratch directory so they survive executor loss. Each is deleted
once the steps that read it are materialized, which limits disk usage to that of a single step.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from epipanel.scratch import scratch_path

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Rows can be megabytes in size, so the writer must check its buffer size from the first row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1000",
}


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when a query ends instead of at a later garbage collection."""
    was_disabled = spark.conf.get(_SHUFFLE_CLEANUP) != "true"
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP, "false")


def write_table(rows: DataFrame, folder: str, partition: str | None = None) -> None:
    """Write ``rows`` to a new Parquet directory, using options tuned for very large rows."""
    with _eager_shuffle_cleanup(rows.sparkSession):
        rows.write.options(**_PARQUET_OPTIONS).parquet(folder, partitionBy=partition)


class Workspace:
    """Tracks the intermediate tables of one operator run. Only tracked tables can be deleted."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folders: dict[DataFrame, str] = {}

    def store(
        self, rows: DataFrame, label: str, partition: str | None = None
    ) -> DataFrame:
        """Materialize ``rows`` in a new directory and return a DataFrame that reads from it."""
        folder = scratch_path(self.spark, label)
        write_table(rows, folder, partition)
        stored_df = self.spark.read.schema(rows.schema).parquet(folder)
        self._folders[stored_df] = folder
        return stored_df

    def fetch(self, rows: DataFrame) -> pa.Table:
        """Collect a result of bounded size to the driver as an Arrow table."""
        with _eager_shuffle_cleanup(self.spark):
            return rows.alias("fetched").toArrow()

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by :meth:`store`. They must not be read afterwards."""
        hadoop_conf = self.spark._jsc.hadoopConfiguration()
        for table in tables:
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(self._folders.pop(table))
            folder.getFileSystem(hadoop_conf).delete(folder, True)

    def finish(self, rows: DataFrame, label: str) -> DataFrame:
        """Materialize ``rows`` and delete all previously stored tables."""
        intermediate_tables = list(self._folders)
        stored_df = self.store(rows, label)
        self.release(*intermediate_tables)
        return stored_df
