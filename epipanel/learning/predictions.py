"""Models that predict a country's mortality, next-month death rate and risk of a severe peak.

Each is a ``Learner`` whose ``score`` method applies the saved model to new data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, log, log1p, when

from epipanel.functions.numbers import null_unless_positive, per_million
from epipanel.learning.features import monthly_features
from epipanel.learning.training import (
    TEST,
    TRAIN,
    Classifier,
    Regression,
    split_by_name,
)
from epipanel.models.dimensions import country_profiles, read_countries
from epipanel.models.staging import CONTINENTS, read_country_days, read_staged_countries
from epipanel.models.waves import early_warning_signals, wave_milestones
from epipanel.scratch import materialize_all
from epipanel.sources.warehouse import Warehouse

FIRST_TEST_MONTH = "2021-10"
SEVERE_PEAK_PER_MILLION = 500

# Typical values for imputing missing data. Using constants avoids leakage from the test set.
_IMPUTATION_DEFAULTS = {
    "population": 10_000_000,
    "gdp_per_capita": 13_000,
    "median_age": 30,
}


def _impute_with_default(name: str) -> Column:
    return coalesce(null_unless_positive(name), lit(_IMPUTATION_DEFAULTS[name]))


def _demographic_features() -> list[Column]:
    return [log("gdp_per_capita"), col("median_age"), log("population")]


def _monthly_trend_features() -> list[Column]:
    previous_cases = coalesce("previous_cases_per_million", "cases_per_million")
    return [
        log1p("cases_per_million"),
        log1p("deaths_per_million"),
        col("vaccinated_pct"),
        log1p(previous_cases),
    ]


def _early_spread_features() -> list[Column]:
    return [
        log1p("cases_day_1"),
        log1p("cases_day_14"),
        log1p("growth_multiplier_14d"),
        log(_impute_with_default("population")),
        log(_impute_with_default("gdp_per_capita")),
        _impute_with_default("median_age"),
        *(col("continent").eqNullSafe(continent) for continent in CONTINENTS),
    ]


MORTALITY_MODEL = Regression("mortality_from_demographics", _demographic_features)
NEXT_MONTH_DEATHS_MODEL = Regression("next_month_deaths", _monthly_trend_features)
SEVERE_PEAK_MODEL = Classifier("severe_peak_warning", _early_spread_features)


def build_mortality_examples(countries: DataFrame) -> DataFrame:
    """Select countries with known demographics and label them with log deaths per million."""
    valid_countries = countries.filter(
        "gdp_per_capita > 0 AND population > 0 AND peak_total_deaths > 0 AND median_age IS NOT NULL"
    )
    return valid_countries.select(
        "country_name",
        split_by_name("country_name").alias("split"),
        log(per_million("peak_total_deaths", "population")).alias("label"),
        *_IMPUTATION_DEFAULTS,
    )


def build_next_month_examples(
    features: DataFrame, first_test_month: str = FIRST_TEST_MONTH
) -> DataFrame:
    """Label months with non-null rates and split them chronologically to test on later data."""
    rate_columns = [
        "cases_per_million",
        "deaths_per_million",
        "next_deaths_per_million",
    ]
    split = when(col("month") < first_test_month, TRAIN).otherwise(TEST)
    split_and_label = {"split": split, "label": log1p("next_deaths_per_million")}
    return (
        features.dropna(subset=rate_columns)
        .withColumns(split_and_label)
        .drop("next_deaths_per_million")
    )


def build_severe_peak_examples(signals: DataFrame, countries: DataFrame) -> DataFrame:
    """Build each country's features after two weeks of spread, with a binary severe-peak label."""
    peak = col("peak_cases_per_million")
    labelled = signals.filter(peak.isNotNull()).select(
        "country_name",
        split_by_name("country_name").alias("split"),
        (peak >= SEVERE_PEAK_PER_MILLION).alias("label"),
        "continent",
        "cases_day_1",
        "cases_day_14",
        "growth_multiplier_14d",
    )
    return labelled.join(
        countries.select("country_name", *_IMPUTATION_DEFAULTS), "country_name"
    )


def learn_mortality_from_demographics(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Train a model of log deaths per million on GDP per capita, median age and population."""
    examples = build_mortality_examples(read_countries(spark, source_dir))
    scored = MORTALITY_MODEL.train(examples, warehouse or Warehouse.scratch(spark))
    return scored.select("country_name", "split", "label", "prediction")


def learn_next_month_deaths(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Train a model to predict next month's death rate from cases, deaths and coverage to date."""
    examples = build_next_month_examples(
        monthly_features(read_country_days(spark, source_dir))
    )
    scored = NEXT_MONTH_DEATHS_MODEL.train(
        examples, warehouse or Warehouse.scratch(spark)
    )
    return scored.select("country_name", "month", "split", "label", "prediction")


def learn_severe_peak_warning(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Train a classifier to predict a severe peak from a country's first two weeks of spread."""
    staged = read_staged_countries(spark, source_dir)
    milestones, countries = materialize_all(
        milestones=wave_milestones(staged), countries=country_profiles(staged)
    )
    examples = build_severe_peak_examples(
        early_warning_signals(milestones, countries), countries
    )
    scored = SEVERE_PEAK_MODEL.train(examples, warehouse or Warehouse.scratch(spark))
    return scored.select("country_name", "split", "label", "probability")
