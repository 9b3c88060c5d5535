"""Marts for hospital burden by US state and region."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from epipanel.functions.numbers import round_ratio, rounded_mean
from epipanel.models.staging import read_staged_states
from epipanel.sources.warehouse import Warehouse, publish

# The four US Census regions and their state postal codes.
REGIONS = {
    "Northeast": "CT MA ME NH NJ NY PA RI VT",
    "South": "AL AR DC DE FL GA KY LA MD MS NC OK SC TN TX VA WV",
    "Midwest": "IA IL IN KS MI MN MO ND NE OH SD WI",
    "West": "AK AZ CA CO HI ID MT NM NV OR UT WA WY",
}
OTHER_REGION = "Other Territories"

_PEAKS = {
    "peak_currently_hospitalized": "currently_hospitalized",
    "peak_currently_in_icu": "currently_in_icu",
    "peak_currently_on_ventilator": "currently_on_ventilator",
    "peak_cumulative_deaths": "cumulative_deaths",
    "peak_cumulative_positive": "cumulative_positive_tests",
    "peak_cumulative_total_tests": "cumulative_total_tests",
    "peak_positive_test_rate": "positive_test_rate",
}
_REGION_TOTALS = {
    "total_peak_hospitalized": "peak_currently_hospitalized",
    "total_peak_icu": "peak_currently_in_icu",
    "total_peak_ventilator": "peak_currently_on_ventilator",
    "total_deaths": "peak_cumulative_deaths",
    "total_positive_cases": "peak_cumulative_positive",
}


def region_of(state_code: Column) -> Column:
    """Map an uppercase state code to its region."""
    branches = [
        when(state_code.isin(codes.split()), region)
        for region, codes in REGIONS.items()
    ]
    return coalesce(*branches, lit(OTHER_REGION))


def state_severity(reports: DataFrame) -> DataFrame:
    """Compute each state's reporting span and metric peaks, which may fall on different dates."""
    return reports.groupBy("state_code").agg(
        F.min("report_date").alias("first_reported_date"),
        F.max("report_date").alias("last_reported_date"),
        *(F.max(source).alias(name) for name, source in _PEAKS.items()),
    )


def regional_summary(severity: DataFrame) -> DataFrame:
    """Sum and average the state peaks by region."""

    def average_per_state(peak_col: str) -> Column:
        return round_ratio(F.sum(peak_col), count(peak_col), 0)

    return severity.groupBy(region_of(col("state_code")).alias("region")).agg(
        count("*").alias("num_states"),
        *(F.sum(source).alias(name) for name, source in _REGION_TOTALS.items()),
        rounded_mean("peak_positive_test_rate", 4).alias("avg_peak_positive_rate"),
        average_per_state("peak_currently_hospitalized").alias(
            "avg_peak_hospitalized_per_state"
        ),
        average_per_state("peak_currently_in_icu").alias("avg_peak_icu_per_state"),
    )


def fct_us_state_severity(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish each state's peak hospital burden, deaths, tests and positivity rate."""
    severity = state_severity(read_staged_states(spark, source_dir))
    return publish("marts.fct_us_state_severity", severity, warehouse)


def fct_us_regional_summary(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the state peaks summed and averaged by region."""
    regions = regional_summary(state_severity(read_staged_states(spark, source_dir)))
    return publish("marts.fct_us_regional_summary", regions, warehouse)
