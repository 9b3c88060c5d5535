"""The feature table for mortality models: one row per country and month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, avg, count, lead, max_by, when

from epipanel.functions.dates import month_start, year_month
from epipanel.functions.numbers import clip_negative, zero_if_null
from epipanel.models.staging import read_country_days
from epipanel.sources.warehouse import Warehouse, publish

_ATTRIBUTES = ("population", "gdp_per_capita", "median_age")


def monthly_features(days: DataFrame) -> DataFrame:
    """Build each country's features as of month end, labelled with the next month's death rate."""
    monthly = days.groupBy(
        "country_name", month_start("report_date").alias("first_day")
    ).agg(
        count("*").alias("reports"),
        avg(clip_negative("new_cases_per_million")).alias("cases_per_million"),
        avg(clip_negative("new_deaths_per_million")).alias("deaths_per_million"),
        F.max("vaccinated_pct").alias("vaccinated_pct"),
        *(max_by(name, "report_date").alias(name) for name in _ATTRIBUTES),
    )
    country_window = Window.partitionBy("country_name").orderBy("first_day")
    cumulative_window = country_window.rowsBetween(Window.unboundedPreceding, 0)

    def lead_by_months(name: str, offset: int) -> Column:
        is_target_month = lead("first_day", offset).over(country_window) == add_months(
            "first_day", offset
        )
        return when(is_target_month, lead(name, offset).over(country_window))

    return monthly.select(
        "country_name",
        year_month("first_day").alias("month"),
        "reports",
        "cases_per_million",
        "deaths_per_million",
        lead_by_months("cases_per_million", -1).alias("previous_cases_per_million"),
        zero_if_null(F.max("vaccinated_pct").over(cumulative_window)).alias(
            "vaccinated_pct"
        ),
        *_ATTRIBUTES,
        lead_by_months("deaths_per_million", 1).alias("next_deaths_per_million"),
    )


def mortality_feature_table(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish monthly features for each country, labelled with the next month's death rate."""
    features = monthly_features(read_country_days(spark, source_dir))
    return publish("features.country_months", features, warehouse)
