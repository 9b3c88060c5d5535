"""Staging models: filter and clean source rows and rename their columns for analysis."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, upper

from epipanel.functions.numbers import floor_at_zero, zero_if_null
from epipanel.ingest.summary import summarize_locations
from epipanel.operators.versions import latest_per_day
from epipanel.sources.schemas import DAILY_COUNTS, SUMMARY_COLUMNS
from epipanel.sources.tables import read_country_reports, read_state_reports

FIRST_TRUSTED_DATE = date(2020, 1, 1)

# Expected values of the continent column.
CONTINENTS = ("Africa", "Asia", "Europe", "North America", "Oceania", "South America")

# A date can have multiple reports, so the id is needed as a tiebreaker.
REPORT_ORDER = ("report_date", "id")

# Maps operational column names to warehouse column names.
_COUNTRY_COLUMN_RENAMES = {
    "location": "country_name",
    "date": "report_date",
    "people_vaccinated_per_hundred": "vaccinated_pct",
}
_STATE_COLUMN_RENAMES = {
    "state": "state_code",
    "date": "report_date",
    "positive": "cumulative_positive_tests",
    "negative": "cumulative_negative_tests",
    "hospitalized_currently": "currently_hospitalized",
    "hospitalized_cumulative": "cumulative_hospitalized",
    "in_icu_currently": "currently_in_icu",
    "on_ventilator_currently": "currently_on_ventilator",
    "death": "cumulative_deaths",
    "total_test_results": "cumulative_total_tests",
    "positive_rate": "positive_test_rate",
}
_ZERO_IF_MISSING = ("positive", "negative", "death")


def filter_trusted_reports(
    reports: DataFrame, since: date = FIRST_TRUSTED_DATE
) -> DataFrame:
    """Keep country reports on or after ``since`` and rename columns, leaving values unchanged.

    Rows with a null continent are multi-country aggregates, dropped to avoid double counting.
    """
    valid_df = reports.filter(col("continent").isNotNull() & (col("date") >= since))
    return valid_df.withColumnsRenamed(_COUNTRY_COLUMN_RENAMES)


def country_days(reports: DataFrame) -> DataFrame:
    """Return the latest trusted report per country and date, partitioned by country."""
    return latest_per_day(
        filter_trusted_reports(reports), "country_name", "report_date"
    )


def clamp_daily_counts(reports: DataFrame) -> DataFrame:
    """Replace null daily counts and negative corrections with 0."""
    return reports.withColumns({name: floor_at_zero(name) for name in DAILY_COUNTS})


def stage_country_reports(
    reports: DataFrame, since: date = FIRST_TRUSTED_DATE
) -> DataFrame:
    """Return trusted country reports with null or negative daily counts set to 0."""
    return clamp_daily_counts(filter_trusted_reports(reports, since)).drop("created_at")


def stage_state_reports(
    reports: DataFrame, since: date = FIRST_TRUSTED_DATE
) -> DataFrame:
    """Stage state reports dated on or after ``since``.

    State codes are uppercased, and nulls in ``positive``, ``negative`` and ``death`` become 0.
    """
    cleaned = {
        "state": upper("state"),
        **{name: zero_if_null(name) for name in _ZERO_IF_MISSING},
    }
    valid_df = reports.filter(col("date") >= since).select("id", *_STATE_COLUMN_RENAMES)
    return valid_df.withColumns(cleaned).withColumnsRenamed(_STATE_COLUMN_RENAMES)


def deduplicate_state_days(staged: DataFrame) -> DataFrame:
    """Return the latest staged report per state and date, partitioned by state."""
    return latest_per_day(staged, "state_code", "report_date")


def stage_country_summary(summary: DataFrame) -> DataFrame:
    """Select the operational summary columns and rename ``location`` to ``country_name``."""
    return summary.select(*SUMMARY_COLUMNS).withColumnRenamed(
        "location", "country_name"
    )


def read_staged_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the source table and apply :func:`stage_country_reports`."""
    return stage_country_reports(read_country_reports(spark, source_dir))


def read_staged_states(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the source table and apply :func:`stage_state_reports`."""
    return stage_state_reports(read_state_reports(spark, source_dir))


def read_country_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the source table and apply :func:`country_days`."""
    return country_days(read_country_reports(spark, source_dir))


def register_temp_view(name: str, df: DataFrame) -> DataFrame:
    """Register ``df`` as the session-scoped temp view ``name`` and return it."""
    df.createOrReplaceTempView(name)
    return df


def stg_global_epidemiology(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the cleaned country reports as a temp view."""
    return register_temp_view(
        "stg_global_epidemiology", read_staged_countries(spark, source_dir)
    )


def stg_us_state_tracking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the cleaned state reports as a temp view."""
    return register_temp_view(
        "stg_us_state_tracking", read_staged_states(spark, source_dir)
    )


def stg_country_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the operational summary as a temp view for reconciliation with the warehouse."""
    summary = summarize_locations(read_country_reports(spark, source_dir))
    return register_temp_view("stg_country_summary", stage_country_summary(summary))
