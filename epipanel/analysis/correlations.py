"""Correlate outcomes with income, age, vaccination coverage and early spread."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, broadcast, col, count, inline, lit, struct

from epipanel.functions.numbers import null_unless_positive, per_million, zero_if_null
from epipanel.functions.statistics import pearson, slope
from epipanel.models.dimensions import country_profiles, read_countries
from epipanel.models.staging import read_country_days, read_staged_countries
from epipanel.models.waves import (
    early_warning_signals,
    wave_milestones,
    wave_response_speed,
)
from epipanel.operators.frames import local_frame, union_all
from epipanel.operators.ranking import Rank, with_ranks
from epipanel.scratch import materialize_all

FACTORS = ("gdp_per_capita", "median_age", "peak_vaccinated_pct")


def select_vaccination_death_pairs(country_days: DataFrame) -> DataFrame:
    """Select non-null daily pairs of vaccination coverage (``x``) and deaths per million (``y``)."""
    pairs = country_days.selectExpr(
        "country_name",
        "report_date",
        "vaccinated_pct AS x",
        "new_deaths_per_million AS y",
    )
    return pairs.filter("x IS NOT NULL AND y IS NOT NULL")


def correlate_mortality_with_coverage(country_days: DataFrame) -> DataFrame:
    """Compute each country's correlation and slope of daily deaths per million on coverage."""
    by_country = select_vaccination_death_pairs(country_days).groupBy("country_name")
    return by_country.agg(
        count("*").alias("days"),
        pearson("x", "y").alias("correlation"),
        slope("x", "y").alias("slope"),
    )


def compute_factor_correlations(countries: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman correlations across countries for each factor-outcome pair."""
    deaths = col("peak_total_deaths")
    outcomes = {
        "deaths_per_million": per_million(deaths, "population"),
        "case_fatality_rate_pct": 100.0
        * deaths
        / null_unless_positive("peak_total_cases"),
    }
    pairs = list(product(FACTORS, outcomes))
    pair_cols = ["factor", "outcome"]
    pair_structs = [
        struct(
            lit(factor).alias("factor"),
            lit(outcome).alias("outcome"),
            col(factor).alias("x"),
            outcomes[outcome].alias("y"),
        )
        for factor, outcome in pairs
    ]
    observations = countries.select(
        "country_name", inline(array(*pair_structs))
    ).filter("x IS NOT NULL AND y IS NOT NULL")
    measures = {"x_rank": col("x"), "y_rank": col("y")}
    correlations = (
        with_ranks(observations, ["country_name"], measures, within=pair_cols)
        .groupBy(*pair_cols)
        .agg(
            count("*").alias("countries"),
            pearson("x", "y").alias("pearson"),
            pearson(Rank("x_rank").mean, Rank("y_rank").mean).alias("spearman"),
        )
    )
    all_pairs = local_frame(
        countries.sparkSession, pairs, "factor string, outcome string"
    )
    joined = all_pairs.join(broadcast(correlations), pair_cols, "left")
    return joined.withColumn("countries", zero_if_null("countries"))


def summarize_outcomes_by_signal(signals: DataFrame, speed: DataFrame) -> DataFrame:
    """Summarize peak case rates and fatality rates by early growth tier and time-to-peak bucket."""
    labelled = union_all(
        mart.select(
            "country_name",
            lit(signal).alias("signal"),
            col(signal).alias("label"),
            "peak_cases_per_million",
            "case_fatality_rate_pct",
        )
        for mart, signal in [
            (signals, "initial_spread_tier"),
            (speed, "response_speed_bucket"),
        ]
    )
    peak = col("peak_cases_per_million")
    group_cols = ["signal", "label"]
    ranked = with_ranks(
        labelled, ["country_name"], {"peak_rank": peak}, within=group_cols
    )
    return ranked.groupBy(*group_cols).agg(
        count("*").alias("countries"),
        avg(peak).alias("avg_peak_cases_per_million"),
        Rank("peak_rank").median(peak).alias("median_peak_cases_per_million"),
        avg("case_fatality_rate_pct").alias("avg_cfr_pct"),
    )


def vaccination_mortality_correlation(
    spark: SparkSession, source_dir: str
) -> DataFrame:
    """Correlate daily deaths per million with vaccination coverage for each country."""
    return correlate_mortality_with_coverage(read_country_days(spark, source_dir))


def outcome_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlate the countries' income, age and vaccination with mortality and fatality rate."""
    return compute_factor_correlations(read_countries(spark, source_dir))


def early_signal_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Show whether fast early growth or a short time to peak is associated with worse outcomes."""
    staged = read_staged_countries(spark, source_dir)
    milestones, countries = materialize_all(
        milestones=wave_milestones(staged), countries=country_profiles(staged)
    )
    return summarize_outcomes_by_signal(
        early_warning_signals(milestones, countries),
        wave_response_speed(milestones, countries),
    )
