"""Lookups on raw reports: the latest records per location and single-location time series."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from epipanel.operators.ranking import top_rows, with_row_numbers
from epipanel.operators.versions import last_rows
from epipanel.scratch import materialize_if_large
from epipanel.sources.tables import read_country_reports

DEFAULT_LOCATION = "Orvandia"

_CHRONOLOGICAL_ORDER = ("date", "id")
_SPOT_CHECK_COLUMNS = (
    "id",
    "date",
    "new_cases",
    "new_deaths",
    "people_vaccinated_per_hundred",
)


def latest_reports_per_location(
    spark: SparkSession, source_dir: str, count: int = 10
) -> DataFrame:
    """Return each location's most recent rows, as a spot check after a load."""
    reports = read_country_reports(spark, source_dir)
    latest = last_rows(
        reports, ["location"], _CHRONOLOGICAL_ORDER, count, place="place"
    )
    return latest.select("location", "place", *_SPOT_CHECK_COLUMNS)


def latest_reports_of_location(
    spark: SparkSession,
    source_dir: str,
    location: str = DEFAULT_LOCATION,
    count: int = 10,
) -> DataFrame:
    """Return one location's most recent rows without sorting its full history."""
    reports = read_country_reports(spark, source_dir).filter(
        col("location") == location
    )
    return top_rows(
        reports.select(*_SPOT_CHECK_COLUMNS),
        [desc(name) for name in _CHRONOLOGICAL_ORDER],
        count,
    )


def location_wave_series(
    spark: SparkSession,
    source_dir: str,
    location: str = DEFAULT_LOCATION,
    since: date = date(2021, 1, 1),
) -> DataFrame:
    """Return one location's daily rates per million from ``since``, numbered chronologically."""
    reports = read_country_reports(spark, source_dir)
    output_cols = ("id", "date", "new_cases_per_million", "new_deaths_per_million")
    series = reports.filter((col("location") == location) & (col("date") >= since))
    series = materialize_if_large(series.select(*output_cols), "series")
    return with_row_numbers(series, "place", _CHRONOLOGICAL_ORDER).select(
        "place", *output_cols
    )
