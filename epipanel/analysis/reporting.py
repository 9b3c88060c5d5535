"""Country reporting completeness: gaps, weekday patterns, coverage and a gap-filled series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_diff,
    date_sub,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lag,
    last,
    lead,
    least,
    lit,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from epipanel.functions.dates import month_start, year_month
from epipanel.functions.numbers import floor_at_zero
from epipanel.models.dimensions import (
    LAST_CALENDAR_DAY,
    country_profiles,
    date_dimension,
)
from epipanel.models.staging import (
    read_country_days,
    read_staged_countries,
    filter_trusted_reports,
)
from epipanel.operators.skew import reduce_skewed_keys
from epipanel.sources.tables import read_country_reports

_FORWARD_FILL_COLUMNS = ("total_cases", "total_deaths", "vaccinated_pct")
_DAYS_PER_WEEK = 7
# HyperLogLog sketches with 2**14 buckets have a standard error of 0.8%.
_SKETCH_BITS = 14


def fill_calendar(days: DataFrame) -> DataFrame:
    """Return one row per country and calendar day between its first and last report.

    Each report is exploded into its own date and any missing dates after it, avoiding a join.
    """
    date_window = Window.partitionBy("country_name").orderBy("report_date")
    fill_window = date_window.rowsBetween(Window.unboundedPreceding, 0)
    report_date = col("report_date")
    span_end = coalesce(date_sub(lead(report_date).over(date_window), 1), report_date)
    spans = days.select(
        "country_name",
        "new_cases",
        report_date.alias("first_day"),
        least(span_end, lit(LAST_CALENDAR_DAY)).alias("last_day"),
        *(
            last(name, ignorenulls=True).over(fill_window).alias(name)
            for name in _FORWARD_FILL_COLUMNS
        ),
    )
    offsets = explode(sequence(lit(0), date_diff("last_day", "first_day")))
    is_reported = col("offset") == 0
    filled = (
        spans.filter("first_day <= last_day")
        .withColumn("offset", offsets)
        .select(
            "country_name",
            date_add("first_day", "offset").alias("report_date"),
            is_reported.alias("reported"),
            floor_at_zero(when(is_reported, col("new_cases"))).alias("new_cases"),
            *_FORWARD_FILL_COLUMNS,
        )
    )
    rolling_window = date_window.rowsBetween(1 - _DAYS_PER_WEEK, 0)
    return filled.withColumn(
        "new_cases_7day_avg", avg("new_cases").over(rolling_window)
    )


def find_reporting_gaps(reports: DataFrame) -> DataFrame:
    """Find each country's gaps between consecutive dates with a non-null case count."""
    report_dates = reports.filter(isnotnull("new_cases")).select(
        "country_name", "report_date"
    )
    distinct_dates = reduce_skewed_keys(
        report_dates, "country_name", lambda df: df.distinct()
    )
    prev_date = lag("report_date").over(
        Window.partitionBy("country_name").orderBy("report_date")
    )
    gaps = distinct_dates.withColumn("before", prev_date).selectExpr(
        "country_name",
        "date_add(before, 1) AS gap_start",
        "date_sub(report_date, 1) AS gap_end",
        "date_diff(report_date, before) - 1 AS missing_days",
    )
    return gaps.filter("missing_days > 0")


def summarize_by_weekday(staged: DataFrame, countries: DataFrame) -> DataFrame:
    """Aggregate reports, cases and share of annual cases by income bucket, year and weekday."""
    calendar = date_dimension(staged.sparkSession).withColumnRenamed(
        "date_day", "report_date"
    )
    period_cols = ["year", "day_name", "is_weekend"]
    agg_exprs = {
        "reports": count("*"),
        "zero_reports": count_if(col("new_cases") == 0),
        "new_cases": F.sum("new_cases"),
    }
    # Broadcast the fixed-size date dimension. The country dimension can grow, so pre-aggregate
    # to seven rows per country and year before joining it.
    weekday_totals = (
        staged.join(broadcast(calendar), "report_date")
        .groupBy("country_name", *period_cols)
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .join(countries.select("country_name", "income_bucket"), "country_name")
        .groupBy("income_bucket", *period_cols)
        .agg(*(F.sum(name).alias(name) for name in agg_exprs))
    )
    annual_cases = F.sum("new_cases").over(Window.partitionBy("income_bucket", "year"))
    return weekday_totals.withColumn(
        "share_of_cases", try_divide("new_cases", annual_cases)
    )


def estimate_reporting_coverage(staged: DataFrame) -> DataFrame:
    """Count reports and estimate distinct countries and country-days, with subtotals.

    HyperLogLog sketches are built once per continent and month, then merged for the subtotals.
    """
    key_hashes = {
        "countries": xxhash64("country_name"),
        "country_days": xxhash64("country_name", "report_date"),
    }
    sketches = staged.groupBy(
        "continent", month_start("report_date").alias("month")
    ).agg(
        count("*").alias("reports"),
        *(
            hll_sketch_agg(value, _SKETCH_BITS).alias(name)
            for name, value in key_hashes.items()
        ),
    )

    def estimate_distinct(name: str) -> Column:
        return hll_sketch_estimate(hll_union_agg(name)).alias(name)

    subtotals = sketches.withColumn("month", year_month("month")).cube(
        "continent", "month"
    )
    return subtotals.agg(
        F.sum("reports").alias("reports"), *map(estimate_distinct, key_hashes)
    )


def calendar_filled_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fill each country's missing dates, forward-fill totals and add a 7-calendar-day average."""
    return fill_calendar(read_country_days(spark, source_dir))


def reporting_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the date ranges in which a country reported no case count."""
    return find_reporting_gaps(
        filter_trusted_reports(read_country_reports(spark, source_dir))
    )


def weekday_reporting_pattern(spark: SparkSession, source_dir: str) -> DataFrame:
    """Show the weekend dip in reported cases, by income bucket and year."""
    staged = read_staged_countries(spark, source_dir)
    return summarize_by_weekday(staged, country_profiles(staged))


def approx_reporting_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate how many countries and country-days were reported per continent and month."""
    return estimate_reporting_coverage(read_staged_countries(spark, source_dir))
