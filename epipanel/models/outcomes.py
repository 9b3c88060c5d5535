"""Marts that aggregate country outcomes by continent and by income bucket."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from epipanel.functions.numbers import fatality_rate
from epipanel.models.dimensions import read_countries
from epipanel.sources.warehouse import Warehouse, publish


def _aggregate_by_group(countries: DataFrame, group_col: str) -> DataFrame:
    """Aggregate countries by ``group_col``, weighting the fatality rate by case count."""
    cases = F.sum("peak_total_cases")
    deaths = F.sum("peak_total_deaths")
    return countries.groupBy(group_col).agg(
        count("*").alias("num_countries"),
        F.sum("population").alias("total_population"),
        cases.alias("total_cases"),
        deaths.alias("total_deaths"),
        fatality_rate(deaths, cases).alias(f"{group_col}_cfr_pct"),
        avg("peak_vaccinated_pct").alias("avg_peak_vaccinated_pct"),
        avg("gdp_per_capita").alias("avg_gdp_per_capita"),
    )


def continent_summary(countries: DataFrame) -> DataFrame:
    """Compute totals, pooled fatality rate and mean vaccination coverage per continent."""
    return _aggregate_by_group(countries, "continent")


def gdp_outcomes(countries: DataFrame) -> DataFrame:
    """Compute totals, pooled fatality rate and mean vaccination coverage per income bucket."""
    return _aggregate_by_group(countries, "income_bucket").select(
        "income_bucket",
        "num_countries",
        "total_population",
        "avg_gdp_per_capita",
        "total_cases",
        "total_deaths",
        "income_bucket_cfr_pct",
        "avg_peak_vaccinated_pct",
    )


def fct_continent_summary(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish each continent's totals, pooled fatality rate and vaccination coverage."""
    summary = continent_summary(read_countries(spark, source_dir))
    return publish("marts.fct_continent_summary", summary, warehouse)


def fct_gdp_outcomes(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish each income bucket's totals, pooled fatality rate and vaccination coverage."""
    outcomes = gdp_outcomes(read_countries(spark, source_dir))
    return publish("marts.fct_gdp_outcomes", outcomes, warehouse)
