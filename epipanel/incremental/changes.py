"""Apply the country table's CDC log of inserts, updates and deletes to its snapshot."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from epipanel.functions.dates import timestamp_ntz_literal
from epipanel.operators.versions import last_rows
from epipanel.sources.schemas import COUNTRY_COLUMNS
from epipanel.sources.tables import read_country_reports, read_source
from epipanel.sources.warehouse import Warehouse, publish

DEFAULT_AS_OF = datetime(2023, 2, 15)

_DELETE = "D"


def get_latest_changes(changes_df: DataFrame) -> DataFrame:
    """Return the latest change for each row, with its new values and an ``is_deleted`` flag.

    Each change contains the full row image, so earlier changes and duplicate events can be ignored.
    """
    return last_rows(changes_df, ["row_id"], ["change_id"]).select(
        col("row_id").alias("id"),
        "new_row.*",
        col("change_id").alias("last_change_id"),
        (col("op") == _DELETE).alias("is_deleted"),
    )


def snapshot_to_changes(snapshot_df: DataFrame) -> DataFrame:
    """Convert snapshot rows to the schema returned by :func:`get_latest_changes`."""
    return snapshot_df.selectExpr(
        "id", *COUNTRY_COLUMNS, "bigint(NULL) AS last_change_id", "false AS is_deleted"
    )


def apply_changes(snapshot_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Apply changes to the snapshot and return non-deleted rows with their ``last_change_id``."""
    changed_ids_df = changes_df.select(col("row_id").alias("id")).distinct()
    merged_df = (
        snapshot_to_changes(snapshot_df)
        .join(changed_ids_df, "id", "left_anti")
        .unionByName(get_latest_changes(changes_df))
    )
    return merged_df.filter(~col("is_deleted")).drop("is_deleted")


def bronze_as_of(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish a point-in-time snapshot of the country table."""
    change_log_df = read_source(spark, source_dir, "global_changes")
    committed_df = change_log_df.filter(
        col("changed_at") <= timestamp_ntz_literal(as_of)
    )
    snapshot_df = apply_changes(read_country_reports(spark, source_dir), committed_df)
    return publish("bronze.global_epidemiology_as_of", snapshot_df, warehouse)
