"""Report-grain models: rolling averages, daily deltas and the two daily fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epipanel.functions.dates import year_month
from epipanel.functions.labels import surrogate_key
from epipanel.functions.numbers import fatality_rate, zero_if_null
from epipanel.models.staging import (
    REPORT_ORDER,
    register_temp_view,
    read_staged_countries,
    read_staged_states,
)
from epipanel.operators.trailing import (
    rounded_trailing_mean,
    row_difference,
    trailing_mean,
    with_trailing,
)
from epipanel.sources.warehouse import Warehouse, publish

# The rolling window is measured in rows, not days, so reporting gaps do not shrink it.
MEAN_ROWS = 7

COUNTRY_FACT_COLUMNS = {
    "id": "bigint",
    "country_sk": "string",
    "country_name": "string",
    "continent": "string",
    "report_date": "date",
    "year_month": "string",
    "new_cases": "bigint",
    "new_deaths": "bigint",
    "new_cases_7d_avg": "double",
    "new_deaths_7d_avg": "double",
    "total_cases": "bigint",
    "total_deaths": "bigint",
    "running_cfr_pct": "double",
    "total_vaccinations": "bigint",
    "vaccinated_pct": "double",
}

COUNT_MEANS = {
    "new_cases_7d_avg": trailing_mean("new_cases", MEAN_ROWS),
    "new_deaths_7d_avg": trailing_mean("new_deaths", MEAN_ROWS),
}
SMOOTHED_RATE = {
    "new_cases_7d_avg_per_million": rounded_trailing_mean(
        "new_cases_per_million", MEAN_ROWS, 2
    )
}

_RATES = ("new_cases_per_million", "new_deaths_per_million")


def with_month_and_fatality(df: DataFrame) -> DataFrame:
    """Drop the per-million rates and add the month and the running case fatality rate."""
    return df.drop(*_RATES).withColumns(
        {
            "year_month": year_month("report_date"),
            "running_cfr_pct": fatality_rate("total_deaths", "total_cases"),
        }
    )


def enrich_country_reports(staged: DataFrame) -> DataFrame:
    """Add the month, rolling averages of the daily counts and the running case fatality rate."""
    return with_month_and_fatality(
        with_trailing(staged, "country_name", REPORT_ORDER, COUNT_MEANS)
    )


def enrich_state_reports(staged: DataFrame, split: bool = True) -> DataFrame:
    """Add the month and deltas of positive tests and deaths. Corrections yield negative deltas."""
    deltas = {
        "new_positive_tests": row_difference("cumulative_positive_tests"),
        "new_deaths": row_difference("cumulative_deaths"),
    }
    return with_trailing(
        staged, "state_code", REPORT_ORDER, deltas, split=split
    ).select(
        "id",
        "state_code",
        "report_date",
        year_month("report_date").alias("year_month"),
        "cumulative_positive_tests",
        "cumulative_deaths",
        "cumulative_hospitalized",
        "currently_hospitalized",
        "currently_in_icu",
        "currently_on_ventilator",
        "cumulative_total_tests",
        "positive_test_rate",
        *deltas,
    )


def country_daily_fact(enriched: DataFrame) -> DataFrame:
    """Select the fact columns, replacing country attributes with the dimension's surrogate key."""
    keyed_df = enriched.withColumn("country_sk", surrogate_key("country_name"))
    return keyed_df.select(*COUNTRY_FACT_COLUMNS)


def with_zero_rates(staged: DataFrame) -> DataFrame:
    """Fill null per-million rates with 0."""
    return staged.withColumns({name: zero_if_null(name) for name in _RATES})


def map_columns(smoothed: DataFrame) -> DataFrame:
    """Select the world map columns from reports that already include ``SMOOTHED_RATE``."""
    id_cols = "id", "country_name", "continent", "report_date"
    total_cols = "total_cases", "total_deaths", "population"
    return smoothed.select(*id_cols, *_RATES, *SMOOTHED_RATE, *total_cols)


def map_spread(staged: DataFrame) -> DataFrame:
    """Return daily per-million rates, smoothing the case rate so map colours don't flicker."""
    rates = with_zero_rates(staged)
    return map_columns(
        with_trailing(rates, "country_name", REPORT_ORDER, SMOOTHED_RATE)
    )


def int_country_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register a temp view of country reports with rolling averages and running fatality rate."""
    staged = read_staged_countries(spark, source_dir)
    return register_temp_view("int_country_daily", enrich_country_reports(staged))


def int_us_state_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register a temp view of state reports with deltas between consecutive reports."""
    staged = read_staged_states(spark, source_dir)
    return register_temp_view("int_us_state_daily", enrich_state_reports(staged))


def fct_country_daily(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the daily country fact table with rolling averages and the running fatality rate."""
    fact = country_daily_fact(int_country_daily(spark, source_dir))
    return publish("marts.fct_country_daily", fact, warehouse)


def fct_map_spread(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the daily per-million rates used to colour the world map."""
    fact = map_spread(read_staged_countries(spark, source_dir))
    return publish("marts.fct_map_spread", fact, warehouse)
