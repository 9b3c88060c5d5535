"""Incrementally update the per-location summary as reports arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, size

from epipanel.ingest.summary import SUMMARY_KEY, SUMMARY_PEAKS, with_fatality_rate
from epipanel.sources.schemas import SUMMARY_COLUMNS, to_ddl
from epipanel.sources.tables import stream_source
from epipanel.sources.warehouse import Warehouse
from epipanel.streaming.runner import run_stream


def running_summary(reports: DataFrame) -> DataFrame:
    """Compute the per-location summary as a streaming aggregation.

    Spark's state store holds each location's maxima and its set of dates. That set grows only with
    the number of distinct dates, and duplicates are dropped before the shuffle.
    """
    aggregated = reports.groupBy(*SUMMARY_KEY).agg(
        *(F.max(source).alias(name) for name, source in SUMMARY_PEAKS.items()),
        size(collect_set("date")).alias("days_with_data"),
        F.min("date").alias("first_reported_date"),
        F.max("date").alias("last_reported_date"),
    )
    return with_fatality_rate(aggregated)


def stream_country_summary(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the summary row of each location with incoming reports."""
    warehouse = warehouse or Warehouse.scratch(spark)
    summary = warehouse.table(
        "live.country_summary", to_ddl(SUMMARY_COLUMNS), SUMMARY_KEY
    )
    reports = stream_source(spark, source_dir, "global_epidemiology", files_per_batch)
    run_stream(
        running_summary(reports),
        warehouse,
        "country_summary",
        summary.upsert,
        [summary],
    )
    return summary.read()
