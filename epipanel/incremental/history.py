"""SCD Type 2 history of country attributes. The country dimension keeps only their maxima."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, isnull, lag, lead, row_number, struct

from epipanel.models.staging import read_country_days
from epipanel.sources.warehouse import Warehouse, publish

TRACKED_COLUMNS = ("continent", "population", "gdp_per_capita", "median_age")


def attribute_versions(days: DataFrame) -> DataFrame:
    """Return one row per country and period of unchanged attributes; ``valid_to`` is exclusive."""
    country_window = Window.partitionBy("country_name").orderBy("report_date")
    attributes = struct(*TRACKED_COLUMNS)
    flagged_df = days.withColumn(
        "is_start", ~attributes.eqNullSafe(lag(attributes).over(country_window))
    )
    versions_df = flagged_df.filter("is_start").select(
        "country_name",
        row_number().over(country_window).alias("version"),
        *TRACKED_COLUMNS,
        col("report_date").alias("valid_from"),
        lead("report_date").over(country_window).alias("valid_to"),
    )
    return versions_df.withColumn("is_current", isnull("valid_to"))


def country_attribute_history(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the SCD Type 2 history of each country's continent, population, income and age."""
    history_df = attribute_versions(read_country_days(spark, source_dir))
    return publish("history.country_attributes", history_df, warehouse)
