"""Read source tables stored as ``<name>.parquet`` files or directories in a source directory.

Once the feeds have been loaded into a warehouse, it can serve as the source directory for batch
jobs on the two operational tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from epipanel.operators.sizing import is_small
from epipanel.sources.schemas import LINE_ORDER, RECORD_ORDER, SOURCE_TABLES, to_ddl
from epipanel.sources.versioned import Table
from epipanel.sources.warehouse import Warehouse

MAX_BATCH_BYTES = 2**40

# Table name -> (entity column, lineage columns that locate a row in its source feed).
_OPERATIONAL_TABLES = {
    "global_epidemiology": ("location", LINE_ORDER),
    "us_state_tracking": ("state", RECORD_ORDER),
}


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return spark.read.schema(to_ddl(SOURCE_TABLES[name])).parquet(
        f"{source_dir}/{name}.parquet"
    )


def create_source(df: DataFrame, source_dir: str, name: str) -> DataFrame:
    """Write a source table and return the stored rows. The table must not already exist."""
    df.select(*SOURCE_TABLES[name]).write.parquet(f"{source_dir}/{name}.parquet")
    return read_source(df.sparkSession, source_dir, name)


def operational_table(warehouse: Warehouse, name: str) -> Table:
    """Return a report table optimized for lookups by entity and date. The key is not unique."""
    entity_column, lineage_columns = _OPERATIONAL_TABLES[name]
    schema = to_ddl({**SOURCE_TABLES[name], **lineage_columns})
    return warehouse.table(
        f"operational.{name}", schema, key=[entity_column, "date"], day="date"
    )


def copy_source(table: Table, source: DataFrame, gather: bool = False) -> DataFrame:
    """Overwrite an operational table with rows without feed lineage and return the stored rows.

    A large source is only shuffled if ``gather`` is set, which rebalances each month into a small
    number of files.
    """
    lineage_columns = set(table.schema.names) - set(source.columns)
    df = source.withColumns(dict.fromkeys(lineage_columns, lit(None)))
    return table.replace(df, gather=gather or is_small(source))


def _read_operational(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    table = operational_table(Warehouse(spark, source_dir), name)
    if table.exists():
        return table.read().select(*SOURCE_TABLES[name])
    return read_source(spark, source_dir, name)


def read_country_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the operational table of daily country reports."""
    return _read_operational(spark, source_dir, "global_epidemiology")


def read_state_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the operational table of daily state reports."""
    return _read_operational(spark, source_dir, "us_state_tracking")


def stream_source(
    spark: SparkSession, source_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a source table as a file stream with a bounded micro-batch size."""
    reader = spark.readStream.schema(to_ddl(SOURCE_TABLES[name]))
    if files_per_batch is None:
        reader = reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Use a glob so that the file stream source accepts a single file as well as a directory.
    return reader.parquet(f"{source_dir}/{{{name}}}.parquet")
