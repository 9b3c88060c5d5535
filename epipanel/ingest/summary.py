"""The operational summary: all stored reports aggregated to one row per location and continent."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from epipanel.functions.numbers import round_ratio
from epipanel.operators.peaks import peaks_and_span
from epipanel.sources.schemas import SUMMARY_COLUMNS, to_ddl
from epipanel.sources.tables import read_country_reports, read_state_reports
from epipanel.sources.versioned import Table
from epipanel.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SUMMARY_KEY = ("location", "continent")
SUMMARY_PEAKS = {
    "population": "population",
    "gdp_per_capita": "gdp_per_capita",
    "median_age": "median_age",
    "peak_total_cases": "total_cases",
    "peak_total_deaths": "total_deaths",
    "max_vaccination_pct": "people_vaccinated_per_hundred",
}


def with_fatality_rate(peaks: DataFrame) -> DataFrame:
    """Add peak deaths as a percentage of peak cases; null if either is null or cases are 0."""
    rate = round_ratio("peak_total_deaths", "peak_total_cases", 4, scale=100)
    return peaks.withColumn("case_fatality_rate_pct", rate)


def summarize_locations(reports: DataFrame) -> DataFrame:
    """Compute peaks, fatality rate and reporting span, including aggregate rows and early dates."""
    peaks = peaks_and_span(reports, SUMMARY_KEY, "date", SUMMARY_PEAKS)
    return with_fatality_rate(peaks).select(*SUMMARY_COLUMNS)


def read_operational_sources(
    spark: SparkSession, source_dir: str
) -> dict[str, DataFrame]:
    """Return both operational tables and the derived country summary, keyed by table name."""
    countries = read_country_reports(spark, source_dir)
    return {
        "global_epidemiology": countries,
        "us_state_tracking": read_state_reports(spark, source_dir),
        "country_summary": summarize_locations(countries),
    }


def summary_table(warehouse: Warehouse) -> Table:
    """Return the operational summary table."""
    return warehouse.table("operational.country_summary", to_ddl(SUMMARY_COLUMNS))


def replace_summary(reports: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the summary table with a summary of ``reports`` and return the stored rows."""
    stored = summary_table(warehouse).replace(summarize_locations(reports))
    log.info("Summary rebuilt: %d rows", stored.count())
    return stored


def rebuild_country_summary(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the table of peaks, fatality rate and reporting span per location and continent."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return replace_summary(read_country_reports(spark, source_dir), warehouse)
