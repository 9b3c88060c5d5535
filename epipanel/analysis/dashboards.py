"""Aggregated datasets for the dashboards and the animated map."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    grouping,
    lit,
    row_number,
    trunc,
    try_divide,
    when,
)

from epipanel.functions.dates import month_start, year_month, year_quarter
from epipanel.functions.numbers import mean_of_rounded
from epipanel.models.daily import map_spread
from epipanel.models.dimensions import country_profiles
from epipanel.models.staging import read_staged_countries
from epipanel.models.vaccination import vaccination_impact
from epipanel.models.waves import wave_milestones, wave_peaks
from epipanel.operators.ranking import Rank, with_ranks
from epipanel.sources.warehouse import Warehouse, publish

FIRST_FRAME_DATE = date(2020, 3, 1)


def build_map_frames(
    daily_rates: DataFrame, since: date = FIRST_FRAME_DATE
) -> DataFrame:
    """Aggregate the daily map fact table to monthly mean smoothed and total case rates."""
    monthly = (
        daily_rates.filter(col("report_date") >= since)
        .groupBy("country_name", "continent", month_start("report_date").alias("month"))
        .agg(
            mean_of_rounded("new_cases_7d_avg_per_million", 2, 1).alias(
                "avg_cases_per_million"
            ),
            F.sum("new_cases_per_million").alias("total_cases_per_million"),
        )
    )
    return monthly.withColumn("month", year_month("month"))


def build_peak_heatmap(peaks: DataFrame) -> DataFrame:
    """Compute the number and share of each continent's countries that peaked in each month."""
    counts = peaks.groupBy("continent", "peak_year_month").agg(
        count("*").alias("countries")
    )
    continent_total = F.sum("countries").over(Window.partitionBy("continent"))
    return counts.withColumn("share_of_continent", col("countries") / continent_total)


def summarize_vaccination_impact(impact: DataFrame) -> DataFrame:
    """Summarize post-vaccination death rate changes per continent and overall (null continent)."""
    rates = impact.select(
        "country_name",
        explode(array("continent", lit(None))).alias("continent"),
        col("pre_daily_deaths_per_million").alias("pre"),
        col("post_daily_deaths_per_million").alias("post"),
    ).filter("pre IS NOT NULL AND post IS NOT NULL")
    change = col("post") - col("pre")
    ranked = with_ranks(
        rates, ["country_name"], {"change_rank": change}, within=["continent"]
    )
    return ranked.groupBy("continent").agg(
        count("*").alias("countries"),
        avg("pre").alias("avg_pre"),
        avg("post").alias("avg_post"),
        Rank("change_rank").median(change).alias("median_change"),
        count_if(change < 0).alias("countries_improved"),
    )


def build_quarterly_cube(staged: DataFrame, countries: DataFrame) -> DataFrame:
    """Build a cube of totals by continent, income bucket and quarter; null marks a subtotal.

    Each country belongs to one continent and one bucket, so distinct country counts are additive
    within a quarter. Subtotals across quarters count each country only in its first quarter.
    """
    dimensions = ["continent", "income_bucket", "quarter"]
    sum_exprs = [
        F.sum(name).alias(name) for name in ("reports", "new_cases", "new_deaths")
    ]
    quarterly = (
        staged.withColumn("reports", lit(1))
        .groupBy("country_name", trunc("report_date", "quarter").alias("quarter"))
        .agg(*sum_exprs)
    )
    is_first = (
        row_number().over(Window.partitionBy("country_name").orderBy("quarter")) == 1
    )
    base_totals = (
        quarterly.withColumn("is_first", is_first)
        .join(
            countries.select("country_name", "continent", "income_bucket"),
            "country_name",
        )
        .groupBy(*dimensions)
        .agg(count("*").alias("present"), count_if("is_first").alias("new"), *sum_exprs)
        .withColumn("quarter", year_quarter("quarter"))
    )
    country_count = when(grouping("quarter") == 1, F.sum("new")).otherwise(
        F.sum("present")
    )
    cube = base_totals.cube(*dimensions).agg(
        country_count.alias("countries"), *sum_exprs
    )
    fatality_rate = try_divide(100.0 * col("new_deaths"), "new_cases")
    return cube.withColumn("deaths_per_100_cases", fatality_rate)


def monthly_map_frames(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate case rates by country and month for the frames of the animated wave map."""
    return build_map_frames(map_spread(read_staged_countries(spark, source_dir)))


def wave_peak_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each continent's countries by the month of their highest wave."""
    return build_peak_heatmap(
        wave_peaks(wave_milestones(read_staged_countries(spark, source_dir)))
    )


def vaccination_impact_headline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize how death rates changed after 50% vaccination, per continent and overall."""
    return summarize_vaccination_impact(
        vaccination_impact(read_staged_countries(spark, source_dir))
    )


def dashboard_rollup(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish cases and deaths by continent, income bucket and quarter, with all subtotals."""
    staged = read_staged_countries(spark, source_dir)
    cube = build_quarterly_cube(staged, country_profiles(staged))
    return publish("dashboards.quarterly_rollup", cube, warehouse)
