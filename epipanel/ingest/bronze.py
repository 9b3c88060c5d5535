"""Bronze layer: untransformed copies of the operational tables in the warehouse."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from epipanel.ingest.summary import read_operational_sources
from epipanel.quality.profiles import column_profiles
from epipanel.session import run_in_parallel
from epipanel.sources.schemas import LINE_ORDER, RECORD_ORDER, TECHNICAL_COLUMNS
from epipanel.sources.warehouse import Warehouse

BRONZE_TABLES = ("global_epidemiology", "us_state_tracking", "country_summary")
# The marts need ids to order reports for the same date, so they use copies with this suffix.
WITH_IDS_SUFFIX = "_with_ids"


def copy_to_bronze(
    tables: Mapping[str, DataFrame], warehouse: Warehouse, with_ids: bool = False
) -> dict[str, DataFrame]:
    """Publish each table to bronze without technical columns and return the stored tables."""
    drop_cols = {*TECHNICAL_COLUMNS, *LINE_ORDER, *RECORD_ORDER} - (
        {"id"} if with_ids else set()
    )
    suffix = WITH_IDS_SUFFIX if with_ids else ""
    publish_tasks = [
        partial(warehouse.publish, f"bronze.{name}{suffix}", df.drop(*drop_cols))
        for name, df in tables.items()
    ]
    return dict(
        zip(tables, run_in_parallel(warehouse.spark, *publish_tasks), strict=True)
    )


def read_bronze(warehouse: Warehouse, with_ids: bool = False) -> dict[str, DataFrame]:
    """Read the latest published bronze tables, with or without their ids."""
    suffix, job = (
        (WITH_IDS_SUFFIX, "the refresh's publish stage")
        if with_ids
        else ("", "publish_bronze")
    )
    tables = {name: warehouse.table(f"bronze.{name}{suffix}") for name in BRONZE_TABLES}
    if not all(table.exists() for table in tables.values()):
        raise FileNotFoundError(f"Run {job} in {warehouse.root} first.")
    return {name: table.read() for name, table in tables.items()}


def publish_bronze(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Copy the operational tables to the bronze layer and profile every column written."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return column_profiles(
        copy_to_bronze(read_operational_sources(spark, source_dir), warehouse)
    )
