"""Top-N rankings over the operational data. Ties are broken by name for deterministic results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    desc_nulls_first,
    desc_nulls_last,
    isnotnull,
)

from epipanel.functions.numbers import mean_of_rounded
from epipanel.ingest.summary import SUMMARY_KEY, SUMMARY_PEAKS, with_fatality_rate
from epipanel.operators.peaks import peaks_by_key
from epipanel.operators.ranking import top_rows
from epipanel.sources.tables import read_country_reports, read_state_reports


def compute_location_peaks(reports: DataFrame) -> DataFrame:
    """Build the operational summary, omitting the reporting date range to avoid a second shuffle."""
    return with_fatality_rate(peaks_by_key(reports, SUMMARY_KEY, SUMMARY_PEAKS))


def get_top_locations_by_deaths(summary: DataFrame, count: int = 5) -> DataFrame:
    """Return the top ``count`` summary rows by deaths, with nulls last."""
    candidates = summary.select(
        *SUMMARY_KEY, "peak_total_deaths", "case_fatality_rate_pct"
    )
    return top_rows(
        candidates, [desc_nulls_last("peak_total_deaths"), *SUMMARY_KEY], count
    )


def top_locations_by_deaths(
    spark: SparkSession, source_dir: str, count: int = 5
) -> DataFrame:
    """List the locations with the most deaths, with their fatality rates."""
    return get_top_locations_by_deaths(
        compute_location_peaks(read_country_reports(spark, source_dir)), count
    )


def top_locations_by_fatality(
    spark: SparkSession,
    source_dir: str,
    count: int = 10,
    more_cases_than: int = 100_000,
) -> DataFrame:
    """List the highest fatality rates among large outbreaks; null death counts sort first."""
    peaks = compute_location_peaks(read_country_reports(spark, source_dir))
    candidates = peaks.filter(col("peak_total_cases") > more_cases_than).select(
        *SUMMARY_KEY, "peak_total_cases", "peak_total_deaths", "case_fatality_rate_pct"
    )
    return top_rows(
        candidates, [desc_nulls_first("case_fatality_rate_pct"), *SUMMARY_KEY], count
    )


def top_locations_by_vaccination(
    spark: SparkSession, source_dir: str, count: int = 10
) -> DataFrame:
    """List the locations with the highest vaccination coverage, with their fatality rates."""
    peaks = compute_location_peaks(read_country_reports(spark, source_dir))
    candidates = peaks.filter(isnotnull("max_vaccination_pct")).select(
        *SUMMARY_KEY, "max_vaccination_pct", "case_fatality_rate_pct"
    )
    return top_rows(candidates, [desc("max_vaccination_pct"), *SUMMARY_KEY], count)


def top_states_by_hospitalized(
    spark: SparkSession, source_dir: str, count: int = 10, unknown_first: bool = False
) -> DataFrame:
    """List the top states by peak hospitalized patients, without normalizing state codes.

    States with only null counts are excluded, or sort first if ``unknown_first`` is set.
    """
    reports = read_state_reports(spark, source_dir)
    filtered = (
        reports
        if unknown_first
        else reports.filter(isnotnull("hospitalized_currently"))
    )
    peaks = peaks_by_key(
        filtered, ["state"], {"peak_hospitalized": "hospitalized_currently"}
    )
    return top_rows(peaks, [desc_nulls_first("peak_hospitalized"), "state"], count)


def mean_fatality_by_continent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the unweighted mean of location fatality rates for each continent."""
    peaks = compute_location_peaks(read_country_reports(spark, source_dir))
    valid_rates = peaks.filter(isnotnull("case_fatality_rate_pct"))
    return valid_rates.groupBy("continent").agg(
        mean_of_rounded("case_fatality_rate_pct", 4, 4).alias("avg_cfr"),
        F.count("*").alias("countries"),
    )
