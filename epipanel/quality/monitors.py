"""Load monitoring: source freshness and anomalies in daily volume and null rate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    date_diff,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    sequence,
    when,
)

from epipanel.functions.numbers import wide
from epipanel.quality.audits import audit_both_tables
from epipanel.sources.tables import read_country_reports

STALE_AFTER_DAYS = 7
BASELINE_DAYS = 7
# Alert thresholds vs. baseline: row count factor (up or down), null rate rise in percentage points.
VOLUME_FACTOR = 2
NULL_RISE_PCT = 5


def freshness(
    reports_df: DataFrame, stale_after_days: int = STALE_AFTER_DAYS
) -> DataFrame:
    """Return the lag behind the table's latest report and the ingestion delay per ``entity``."""
    delay_days = date_diff(col("created_at").cast("date"), "date")
    latest_date = reports_df.agg(F.max("date")).scalar()
    entity_stats_df = reports_df.groupBy("entity").agg(
        F.max("date").alias("last_date"),
        F.max(delay_days).alias("max_delay_days"),
        count_if(delay_days > stale_after_days).alias("late_rows"),
    )
    return entity_stats_df.withColumn(
        "days_behind", date_diff(latest_date, "last_date")
    ).select(
        "entity",
        "last_date",
        "days_behind",
        (col("days_behind") > stale_after_days).alias("stale"),
        "max_delay_days",
        "late_rows",
    )


def load_drift(reports_df: DataFrame, baseline_days: int = BASELINE_DAYS) -> DataFrame:
    """Compare each daily load with its trailing baseline and flag volume and null rate drift."""
    is_out_of_range = expr(
        "new_cases_per_million < 0 OR people_vaccinated_per_hundred NOT BETWEEN 0 AND 100"
    )
    loads_df = reports_df.groupBy(col("created_at").cast("date").alias("day")).agg(
        count("*").alias("rows"),
        count_if(isnull("new_cases")).alias("nulls"),
        count_if(is_out_of_range).alias("out_of_range"),
    )

    def sum_if(name: str, condition: Column) -> Column:
        return F.sum(when(condition, col(name)))

    # Each load contributes to its own day and to the baselines of the following days.
    day_offset = col("age")
    daily_df = (
        loads_df.withColumn("age", explode(sequence(lit(0), lit(baseline_days))))
        .groupBy(date_add("day", day_offset).alias("load_date"))
        .agg(
            *(
                sum_if(name, day_offset == 0).alias(name)
                for name in ("rows", "nulls", "out_of_range")
            ),
            *(
                sum_if(name, day_offset > 0).alias(f"past_{name}")
                for name in ("rows", "nulls")
            ),
        )
        .filter(isnotnull("rows"))
    )

    # Cross-multiply integers to avoid rounding, so a load exactly at a threshold does not alert.
    rows, nulls, past_rows, past_nulls = map(
        wide, ("rows", "nulls", "past_rows", "past_nulls")
    )
    scaled_rows = rows * baseline_days
    volume_alert = (scaled_rows * VOLUME_FACTOR < past_rows) | (
        scaled_rows > past_rows * VOLUME_FACTOR
    )
    null_alert = (
        100 * (nulls * past_rows - past_nulls * rows) > NULL_RISE_PCT * rows * past_rows
    )
    return daily_df.select(
        "load_date",
        col("rows").alias("row_count"),
        (col("nulls") / col("rows")).alias("null_rate"),
        col("out_of_range").alias("out_of_range_rows"),
        (col("past_rows") / baseline_days).alias("baseline_rows"),
        (col("past_nulls") / col("past_rows")).alias("baseline_null_rate"),
        volume_alert.eqNullSafe(True).alias("volume_alert"),
        null_alert.eqNullSafe(True).alias("null_alert"),
    )


def source_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the reporting lag of each country and state, and flag the stale ones."""
    return audit_both_tables(spark, source_dir, lambda _, df: freshness(df))


def load_drift_monitor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each daily load of country reports with the preceding week."""
    return load_drift(read_country_reports(spark, source_dir))
