"""Consistency audits of the country reports: location names, cumulative totals and revisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_diff,
    desc,
    expr,
    first,
    lag,
    lower,
    max_by,
    min_by,
    regexp_replace,
    trim,
    upper,
    when,
)

from epipanel.functions.numbers import clip_negative
from epipanel.models.staging import read_country_days, filter_trusted_reports
from epipanel.sources.tables import read_country_reports

# Maps each daily count column to its running total column.
RUNNING_TOTALS = {"new_cases": "total_cases", "new_deaths": "total_deaths"}


def name_variants(reports_df: DataFrame) -> DataFrame:
    """Return location names that differ from a more frequent one only in case or extra spaces.

    The marts match names exactly, so each variant splits a country's history in two.
    """
    spellings_df = reports_df.groupBy("location").agg(
        count("*").alias("reports"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    normalized_name = upper(lower(trim(regexp_replace("location", " +", " "))))
    name_window = Window.partitionBy(normalized_name).orderBy(
        desc("reports"), "location"
    )
    matched_df = spellings_df.withColumn(
        "usual_spelling", first("location").over(name_window)
    )
    return matched_df.filter("location != usual_spelling")


def reconcile_counts_with_totals(daily_df: DataFrame) -> DataFrame:
    """Summarize discrepancies between daily counts and running total deltas by country and measure.

    A day is compared only if it has a count, and both it and the previous day have a total.
    Negative counts and deltas are clipped to 0, consistent with the load.
    """
    date_window = Window.partitionBy("country_name").orderBy("report_date")
    is_consecutive_day = (
        date_diff("report_date", lag("report_date").over(date_window)) == 1
    )

    def compute_discrepancy(count_col: str, total_col: str) -> Column:
        delta = when(
            is_consecutive_day, col(total_col) - lag(total_col).over(date_window)
        )
        return (clip_negative(count_col) - clip_negative(delta)).alias(count_col)

    return (
        daily_df.select(
            "country_name",
            *(compute_discrepancy(*pair) for pair in RUNNING_TOTALS.items()),
        )
        .unpivot("country_name", list(RUNNING_TOTALS), "measure", "excess")
        .filter("excess IS NOT NULL")
        .groupBy("country_name", "measure")
        .agg(
            count("*").alias("days_compared"),
            count_if(col("excess") != 0).alias("days_differing"),
            F.sum("excess").alias("net_excess"),
        )
    )


def revised_counts(trusted_df: DataFrame) -> DataFrame:
    """Summarize revisions between the first and latest case count of each day, per country.

    A change to or from null counts as a revision with a null delta. Unchanged counts have delta 0.
    """
    daily_df = trusted_df.groupBy("country_name", "report_date").agg(
        min_by("new_cases", "id").alias("first"),
        max_by("new_cases", "id").alias("latest"),
        date_diff(max_by("created_at", "id"), min_by("created_at", "id")).alias("wait"),
    )
    is_revised = expr("NOT latest <=> first")
    delta = expr("latest - first")
    return daily_df.groupBy("country_name").agg(
        count("*").alias("days"),
        count_if(is_revised).alias("revised_days"),
        F.sum(delta).alias("net_revision"),
        F.max(F.abs(delta)).alias("largest_revision"),
        F.max(when(is_revised, col("wait"))).alias("longest_wait_days"),
    )


def location_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the name variants that cause one country to be counted as several."""
    return name_variants(read_country_reports(spark, source_dir))


def daily_count_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile each country's daily cases and deaths with the change in its running totals."""
    return reconcile_counts_with_totals(read_country_days(spark, source_dir))


def report_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the frequency, size and delay of each country's revisions to its daily cases."""
    return revised_counts(
        filter_trusted_reports(read_country_reports(spark, source_dir))
    )
