"""Convert cumulative state totals to daily deltas as reports arrive, even out of order.

A small index table lists the months in which each state has reported. Finding the reports before
and after a new one therefore reads at most three month partitions, regardless of gaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, struct

from epipanel.functions.dates import month_start
from epipanel.models.staging import stage_state_reports
from epipanel.operators.frames import distinct_months
from epipanel.operators.versions import last_rows
from epipanel.sources.schemas import to_ddl
from epipanel.sources.tables import stream_source
from epipanel.sources.warehouse import Warehouse
from epipanel.streaming.runner import run_stream

_KEY_COLUMNS = ("report_date", "state_code")
_MONTH_KEY_COLUMNS = ["state_code", "month"]
_DELTA_SOURCE_COLUMNS = {
    "new_positive_tests": "cumulative_positive_tests",
    "new_deaths": "cumulative_deaths",
}
_COLUMNS = {
    "state_code": "string",
    "report_date": "date",
    "previous_date": "date",
    **dict.fromkeys(
        [*_DELTA_SOURCE_COLUMNS.values(), *_DELTA_SOURCE_COLUMNS], "bigint"
    ),
    "id": "bigint",
}


def get_neighbouring_months(
    stored_months: DataFrame, batch_months: DataFrame
) -> DataFrame:
    """Return each state's ``batch_months`` and the adjacent ``stored_months``."""
    combined = batch_months.withColumn("is_new", lit(True)).unionByName(
        stored_months, allowMissingColumns=True
    )
    months = combined.groupBy(*_MONTH_KEY_COLUMNS).agg(F.max("is_new").alias("is_new"))
    neighbour_window = (
        Window.partitionBy("state_code").orderBy("month").rowsBetween(-1, 1)
    )
    flagged = months.withColumn("is_near", F.max("is_new").over(neighbour_window))
    return flagged.filter("is_near").select(*_MONTH_KEY_COLUMNS)


def compute_delta_changes(stored: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the rows that ``reports`` insert or update, and the adjacent stored rows they change.

    ``stored`` only needs to contain the rows adjacent to the reports.
    """
    existing = stored.withColumn(
        "as_stored", struct("previous_date", *_DELTA_SOURCE_COLUMNS)
    )
    latest_reports = last_rows(
        reports.unionByName(existing, allowMissingColumns=True), _KEY_COLUMNS, ["id"]
    )
    state_window = Window.partitionBy("state_code").orderBy("report_date")
    derived_columns = {
        "previous_date": lag("report_date").over(state_window),
        **{
            name: col(total) - lag(total).over(state_window)
            for name, total in _DELTA_SOURCE_COLUMNS.items()
        },
    }
    # Leave a stored row unchanged if its preceding row was not read.
    stored_previous_date = col("as_stored.previous_date")
    can_recompute = stored_previous_date.isNull() | (
        col("previous_date") >= stored_previous_date
    )
    recomputed = latest_reports.withColumns(derived_columns).filter(can_recompute)
    return recomputed.filter(~struct(*derived_columns).eqNullSafe(col("as_stored")))


def stream_state_daily_deltas(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain daily new positives and deaths per state, recomputing them after late reports."""
    warehouse = warehouse or Warehouse.scratch(spark)
    deltas = warehouse.table(
        "live.state_daily_deltas", to_ddl(_COLUMNS), _KEY_COLUMNS, "report_date"
    )
    month_index = warehouse.table(
        "live.state_months", "state_code string, month date", _MONTH_KEY_COLUMNS
    )
    month = month_start("report_date").alias("month")

    def process_batch(reports: DataFrame, version: int) -> None:
        batch_months = month_index.upsert(
            reports.select("state_code", month).distinct(), version
        )
        required_months = get_neighbouring_months(
            month_index.read(before=version), batch_months
        )
        partition_rows = deltas.read(
            before=version, months=distinct_months(required_months, "month")
        )
        stored = partition_rows.select("*", month).join(
            required_months, _MONTH_KEY_COLUMNS, "left_semi"
        )
        deltas.upsert(compute_delta_changes(stored, reports), version)

    raw_reports = stream_source(spark, source_dir, "us_state_tracking", files_per_batch)
    totals = stage_state_reports(raw_reports).select(
        "id", *_KEY_COLUMNS, *_DELTA_SOURCE_COLUMNS.values()
    )
    run_stream(
        totals, warehouse, "state_daily_deltas", process_batch, [deltas, month_index]
    )
    return deltas.read().drop("id")
