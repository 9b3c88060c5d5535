"""Country and date dimension tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    date_format,
    dayofmonth,
    lit,
    month,
    quarter,
    weekday,
    year,
)

from epipanel.functions.dates import year_month
from epipanel.functions.labels import RangeLabels, surrogate_key
from epipanel.functions.numbers import fatality_rate
from epipanel.models.staging import FIRST_TRUSTED_DATE, read_staged_countries
from epipanel.operators.peaks import peaks_and_span, peaks_by_key
from epipanel.sources.warehouse import Warehouse, publish

FIRST_CALENDAR_DAY = FIRST_TRUSTED_DATE
LAST_CALENDAR_DAY = date(2026, 12, 30)

# Income buckets by GDP per capita.
INCOME_BUCKETS = RangeLabels(
    "Low income",
    {4_000: "Lower-middle", 13_000: "Upper-middle", 40_000: "High income"},
    unknown="Unknown",
)

COUNTRY_PEAKS = {
    "population": "population",
    "gdp_per_capita": "gdp_per_capita",
    "median_age": "median_age",
    "peak_total_cases": "total_cases",
    "peak_total_deaths": "total_deaths",
    "peak_vaccinated_pct": "vaccinated_pct",
}
_SATURDAY = 5


def _build_country_attributes(peaks: DataFrame, *span_cols: str) -> DataFrame:
    return peaks.select(
        surrogate_key("country_name").alias("country_sk"),
        "country_name",
        "continent",
        INCOME_BUCKETS.label("gdp_per_capita").alias("income_bucket"),
        "population",
        "gdp_per_capita",
        "median_age",
        *span_cols,
        "peak_total_cases",
        "peak_total_deaths",
        "peak_vaccinated_pct",
        fatality_rate("peak_total_deaths", "peak_total_cases").alias(
            "case_fatality_rate_pct"
        ),
    )


def country_dimension(staged: DataFrame) -> DataFrame:
    """Build one row per country, taking the maximum of any attribute that changed over time."""
    peaks = peaks_and_span(
        staged, ["country_name"], "report_date", COUNTRY_PEAKS, ["continent"]
    )
    return _build_country_attributes(
        peaks, "first_reported_date", "last_reported_date", "days_with_data"
    )


def country_profiles(staged: DataFrame) -> DataFrame:
    """Build :func:`country_dimension` at half the cost by omitting the reporting span."""
    return _build_country_attributes(
        peaks_by_key(staged, ["country_name"], COUNTRY_PEAKS, ["continent"])
    )


def date_dimension(
    spark: SparkSession,
    first: date = FIRST_CALENDAR_DAY,
    last: date = LAST_CALENDAR_DAY,
) -> DataFrame:
    """Build one row per day from ``first`` to ``last``, inclusive."""
    day = col("date_day")
    days = spark.range((last - first).days + 1, numPartitions=1)
    return days.select(
        date_add(lit(first), col("id").cast("int")).alias("date_day")
    ).select(
        day,
        year(day).alias("year"),
        month(day).alias("month"),
        dayofmonth(day).alias("day"),
        quarter(day).alias("quarter"),
        year_month(day).alias("year_month"),
        date_format(day, "EEEE").alias("day_name"),
        (weekday(day) >= _SATURDAY).alias("is_weekend"),
    )


def read_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read and stage the source table, then apply :func:`country_profiles`."""
    return country_profiles(read_staged_countries(spark, source_dir))


def dim_country(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the country dimension: key, attributes, reporting span, peaks and fatality rate."""
    countries = country_dimension(read_staged_countries(spark, source_dir))
    return publish("marts.dim_country", countries, warehouse)
