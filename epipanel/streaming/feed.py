"""Ingest the country feed continuously, keeping the latest version of each location and date."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, struct

from epipanel.ingest.country_feed import (
    LOADED_COLUMNS,
    parse_valid_lines,
    get_rejected_lines,
)
from epipanel.operators.sizing import repartition_for_parsing
from epipanel.session import run_in_parallel
from epipanel.sources.schemas import to_ddl
from epipanel.sources.tables import stream_source
from epipanel.sources.warehouse import Warehouse
from epipanel.streaming.runner import run_stream, read_stored_rows_for_batch

_KEY = ("date", "location")
_COLUMNS = {**LOADED_COLUMNS, "versions": "bigint"}


def merge_lines(stored: DataFrame, valid_lines: DataFrame) -> DataFrame:
    """Merge new and stored lines, returning the latest line and the version count per key."""
    candidates = valid_lines.withColumn("versions", lit(1)).unionByName(stored)
    values = struct(*(name for name in LOADED_COLUMNS if name not in _KEY))
    merged = candidates.groupBy(*_KEY).agg(
        max_by(values, "line_id").alias("latest"), F.sum("versions").alias("versions")
    )
    return merged.select(*_KEY, "latest.*", "versions")


def stream_feed_ingest(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert incoming feed lines, keeping the latest version of each location and date."""
    warehouse = warehouse or Warehouse.scratch(spark)
    reports = warehouse.table("live.country_reports", to_ddl(_COLUMNS), _KEY, "date")
    quarantine = warehouse.table("quarantine.streamed_country_lines")

    def process_batch(lines: DataFrame, version: int) -> None:
        valid_lines = parse_valid_lines(repartition_for_parsing(lines, "line_id"))
        merged = merge_lines(
            read_stored_rows_for_batch(reports, version, valid_lines, "date"),
            valid_lines,
        )
        run_in_parallel(
            lines.sparkSession,
            partial(reports.upsert, merged, version),
            partial(quarantine.append, get_rejected_lines(lines), version),
        )

    lines = stream_source(spark, source_dir, "global_feed", files_per_batch).drop(
        "fetched_at"
    )
    run_stream(lines, warehouse, "feed_ingest", process_batch, [reports, quarantine])
    return reports.read()
