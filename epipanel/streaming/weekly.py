"""Stream weekly cases and deaths per continent, closing each week after a two-week grace period.

Lateness is based on a report's ``created_at`` timestamp rather than processing time,
so the totals are independent of arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_diff, lit

from epipanel.functions.dates import week_start
from epipanel.models.staging import clamp_daily_counts, filter_trusted_reports
from epipanel.operators.frames import union_all
from epipanel.operators.versions import last_rows
from epipanel.sources.schemas import DAILY_COUNTS, to_ddl
from epipanel.sources.tables import stream_source
from epipanel.sources.warehouse import Warehouse
from epipanel.streaming.runner import run_stream, read_stored_rows_for_batch

# Measured from the start of the week: the week itself plus a two-week grace period.
ALLOWED_LATENESS_DAYS = 21

_DAY_KEY_COLUMNS = ("report_date", "country_name")
_COUNTED_COLUMNS = {
    "id": "bigint",
    "country_name": "string",
    "continent": "string",
    "report_date": "date",
    **dict.fromkeys(DAILY_COUNTS, "bigint"),
}
_TOTAL_COLUMNS = ("reports", *DAILY_COUNTS, "late_rows")
_WEEK_COLUMNS = {
    "continent": "string",
    "week_start": "date",
    **dict.fromkeys(_TOTAL_COLUMNS, "bigint"),
}


def flag_late_reports(reports: DataFrame) -> DataFrame:
    """Return trusted reports' counts, with ``is_late`` set if created after their week closed."""
    days_since_week_start = date_diff(
        col("created_at").cast("date"), week_start("report_date")
    )
    staged = clamp_daily_counts(filter_trusted_reports(reports))
    return staged.select(
        *_COUNTED_COLUMNS,
        (days_since_week_start >= ALLOWED_LATENESS_DAYS).alias("is_late"),
    )


def update_weekly_totals(
    stored_totals: DataFrame, added: DataFrame, retracted: DataFrame, late: DataFrame
) -> DataFrame:
    """Apply added and retracted reports to the weekly totals, counting late reports separately."""

    def to_deltas(reports: DataFrame, sign: int, late_rows: int) -> DataFrame:
        return reports.select(
            "continent",
            week_start("report_date").alias("week_start"),
            lit(sign).alias("reports"),
            *((sign * col(name)).alias(name) for name in DAILY_COUNTS),
            lit(late_rows).alias("late_rows"),
        )

    deltas = [
        to_deltas(added, 1, 0),
        to_deltas(retracted, -1, 0),
        to_deltas(late, 0, 1),
    ]
    combined = union_all([*deltas, stored_totals])
    totals = combined.groupBy("continent", "week_start").agg(
        *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS)
    )
    # A revision that moves a country to another continent can leave a week empty.
    return totals.filter("reports > 0 OR late_rows > 0")


def stream_weekly_continent_totals(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain weekly totals per continent, with revised reports replacing earlier versions."""
    warehouse = warehouse or Warehouse.scratch(spark)
    counted_reports = warehouse.table(
        "live.counted_reports",
        to_ddl(_COUNTED_COLUMNS),
        _DAY_KEY_COLUMNS,
        "report_date",
    )
    weekly_totals = warehouse.table(
        "live.weekly_continent_totals", to_ddl(_WEEK_COLUMNS)
    )

    def process_batch(reports: DataFrame, version: int) -> None:
        late = reports.filter("is_late")
        on_time = reports.filter("NOT is_late").drop("is_late")
        stored = read_stored_rows_for_batch(
            counted_reports, version, on_time, "report_date"
        )
        latest = counted_reports.upsert(
            last_rows(on_time.unionByName(stored), _DAY_KEY_COLUMNS, ["id"]), version
        )
        weekly_totals.replace(
            update_weekly_totals(
                weekly_totals.read(before=version), latest, stored, late
            ),
            version,
        )

    reports = stream_source(spark, source_dir, "global_epidemiology", files_per_batch)
    run_stream(
        flag_late_reports(reports),
        warehouse,
        "weekly_totals",
        process_batch,
        [counted_reports, weekly_totals],
    )
    return weekly_totals.read()
