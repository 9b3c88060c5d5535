"""Raise an alert when a country's sustained spread grows tenfold within 14 days.

A report only affects alerts on its own date and the next 19 days, so each batch re-evaluates just
those dates. An alert invalidated by a late or revised report is soft-deleted: it stays in the
stored table, flagged as withdrawn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_diff, expr, try_divide, unix_date

from epipanel.models.staging import stage_country_reports
from epipanel.models.waves import EARLY_SPAN_DAYS, SUSTAINED_CASES
from epipanel.operators.versions import last_rows
from epipanel.sources.schemas import to_ddl
from epipanel.sources.tables import stream_source
from epipanel.sources.versioned import Table
from epipanel.sources.warehouse import Warehouse
from epipanel.streaming.runner import (
    run_stream,
    read_stored_near_dates,
    read_stored_rows_for_batch,
)

ESCALATION_FACTOR = 10
LEVEL_DAYS = 7

_LOOKBACK_DAYS = EARLY_SPAN_DAYS + LEVEL_DAYS - 1
_DAY_KEY = ("report_date", "country_name")
_DAY_COLUMNS = {
    "id": "bigint",
    "country_name": "string",
    "report_date": "date",
    "new_cases": "bigint",
}
_ALERT_KEY = ["alert_date", "country_name"]
_ALERT_COLUMNS = {
    "country_name": "string",
    "alert_date": "date",
    "level_before": "double",
    "level_now": "double",
    "multiplier": "double",
    "is_withdrawn": "boolean",
}


def alert_table(warehouse: Warehouse) -> Table:
    """Return the table of all alerts, including withdrawn ones."""
    return warehouse.table(
        "live.escalation_alerts", to_ddl(_ALERT_COLUMNS), _ALERT_KEY, "alert_date"
    )


def with_escalation(daily_df: DataFrame) -> DataFrame:
    """Add the current case level, the level 13 days earlier, their ratio and an ``escalates`` flag.

    A level is the rolling average of new cases over the reported days in a 7-day calendar window.
    ``daily_df`` must have one row per country and reported day.
    """
    epoch_day = unix_date("report_date")
    country_window = Window.partitionBy("country_name").orderBy("number")
    current_window = country_window.rangeBetween(1 - LEVEL_DAYS, 0)
    baseline_window = country_window.rangeBetween(-_LOOKBACK_DAYS, -EARLY_SPAN_DAYS)
    rolling_df = daily_df.withColumn("number", epoch_day).withColumns(
        {
            "cases_now": F.sum("new_cases").over(current_window),
            "days_now": count("*").over(current_window),
            "cases_before": F.sum("new_cases").over(baseline_window),
            "days_before": count("*").over(baseline_window),
            "last_before": F.max("number").over(baseline_window),
        }
    )
    # Cross-multiply integers, as floating-point averages could misclassify exactly tenfold growth.
    is_escalating = expr(f"""
        last_before <=> number - {EARLY_SPAN_DAYS}
        AND cases_before > {SUSTAINED_CASES} * days_before
        AND cases_now * days_before >= {ESCALATION_FACTOR} * cases_before * days_now
    """)
    baseline_avg = expr("cases_before / days_before")
    current_avg = expr("cases_now / days_now")
    return rolling_df.select(
        *daily_df.columns,
        baseline_avg.alias("level_before"),
        current_avg.alias("level_now"),
        try_divide(current_avg, baseline_avg).alias("multiplier"),
        is_escalating.alias("escalates"),
    )


def alert_changes(
    stored_df: DataFrame, updates_df: DataFrame, alerts_df: DataFrame
) -> DataFrame:
    """Return alerts to raise, update or withdraw after applying ``updates_df`` to ``stored_df``."""
    history_df = stored_df.join(
        updates_df.select("country_name").distinct(), "country_name", "left_semi"
    )
    flagged_df = updates_df.withColumn("changed_on", col("report_date"))
    # Each side has at most one row per country and day, so a country fits in a single task.
    combined_df = flagged_df.unionByName(
        history_df, allowMissingColumns=True
    ).repartition("country_name")
    daily_df = last_rows(combined_df, ["country_name", "report_date"], ["changed_on"])

    country_window = Window.partitionBy("country_name").orderBy("report_date")
    last_change = F.max("changed_on").over(
        country_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    reevaluated_df = (
        with_escalation(daily_df.withColumn("changed_on", last_change))
        .filter(date_diff("report_date", "changed_on") <= _LOOKBACK_DAYS)
        .withColumnRenamed("report_date", "alert_date")
    )
    active_alerts_df = alerts_df.filter("NOT is_withdrawn").selectExpr(
        *_ALERT_KEY, "true AS stands"
    )
    return (
        reevaluated_df.join(active_alerts_df, _ALERT_KEY, "left")
        .filter("escalates OR stands")
        .withColumn("is_withdrawn", ~col("escalates"))
    )


def stream_escalation_alerts(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update alerts for tenfold growth in two weeks and return the active ones."""
    warehouse = warehouse or Warehouse.scratch(spark)
    daily_cases = warehouse.table(
        "live.daily_cases", to_ddl(_DAY_COLUMNS), _DAY_KEY, "report_date"
    )
    alerts = alert_table(warehouse)

    def process_batch(batch_df: DataFrame, version: int) -> None:
        existing_df = read_stored_rows_for_batch(
            daily_cases, version, batch_df, "report_date"
        )
        updates_df = daily_cases.upsert(
            last_rows(batch_df.unionByName(existing_df), _DAY_KEY, ["id"]), version
        )
        stored_df = read_stored_near_dates(
            daily_cases, version, updates_df, "report_date", _LOOKBACK_DAYS
        )
        dates_df = updates_df.selectExpr("report_date AS alert_date")
        alerts_df = read_stored_near_dates(
            alerts, version, dates_df, "alert_date", _LOOKBACK_DAYS
        )
        alerts.upsert(alert_changes(stored_df, updates_df, alerts_df), version)

    reports_df = stream_source(
        spark, source_dir, "global_epidemiology", files_per_batch
    )
    cases_df = stage_country_reports(reports_df).select(*_DAY_COLUMNS)
    run_stream(
        cases_df, warehouse, "escalation_alerts", process_batch, [daily_cases, alerts]
    )
    return alerts.read().filter(~col("is_withdrawn")).drop("is_withdrawn")
