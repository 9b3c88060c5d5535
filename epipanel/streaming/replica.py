"""Maintain a replica of the country table from its change data capture (CDC) stream.

Deleted rows are retained as tombstones, so that an older, late-arriving change cannot
reinsert them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, expr

from epipanel.incremental.changes import get_latest_changes, snapshot_to_changes
from epipanel.sources.schemas import COUNTRY_COLUMNS, to_ddl
from epipanel.sources.tables import read_country_reports, stream_source
from epipanel.sources.versioned import Table
from epipanel.sources.warehouse import Warehouse
from epipanel.streaming.runner import lowest, run_stream

_METADATA_COLUMNS = {"is_deleted": "boolean", "ingested_at": "timestamp"}
_COLUMNS = {
    "id": "bigint",
    **COUNTRY_COLUMNS,
    "last_change_id": "bigint",
    **_METADATA_COLUMNS,
}


def replica_table(warehouse: Warehouse) -> Table:
    """Return the replica table, including tombstones."""
    return warehouse.table(
        "bronze.global_epidemiology_replica", to_ddl(_COLUMNS), key=["id"]
    )


def filter_newer_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the latest change per ID, unless the same or a newer change is already stored."""
    stored_versions = stored.selectExpr(
        "id AS rival_id", "last_change_id AS rival_change_id"
    )
    is_stale = expr("id = rival_id AND last_change_id <= rival_change_id")
    return get_latest_changes(changes).join(stored_versions, is_stale, "left_anti")


def _with_ingested_at(df: DataFrame) -> DataFrame:
    return df.withColumn("ingested_at", current_timestamp())


def stream_apply_changes(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Merge incoming inserts, updates and deletes into a replica initialised from the snapshot."""
    warehouse = warehouse or Warehouse.scratch(spark)
    replica = replica_table(warehouse)
    if not replica.exists():
        replica.replace(
            _with_ingested_at(
                snapshot_to_changes(read_country_reports(spark, source_dir))
            ),
            version=0,
        )

    def process_batch(changes: DataFrame, version: int) -> None:
        # When changes arrive in order, file statistics let the scan skip all stored rows.
        is_recent = col("last_change_id") >= lowest(changes, "change_id")
        recent_rows = replica.read(before=version, where=is_recent)
        replica.upsert(
            _with_ingested_at(filter_newer_changes(recent_rows, changes)), version
        )

    changes = stream_source(spark, source_dir, "global_changes", files_per_batch)
    run_stream(
        changes.drop("changed_at"), warehouse, "apply_changes", process_batch, [replica]
    )
    return replica.read().filter(~col("is_deleted")).drop(*_METADATA_COLUMNS)
