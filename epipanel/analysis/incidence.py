"""Distribution of daily rates per million: exact percent ranks and approximate quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, percentile_approx

from epipanel.functions.dates import month_start, year_month
from epipanel.functions.numbers import zero_if_null
from epipanel.models.staging import read_staged_countries
from epipanel.operators.ranking import Rank, with_ranks_by_range

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def compute_incidence_ranks(staged: DataFrame) -> DataFrame:
    """Compute each report's global percent ranks: case rate ascending, death rate descending."""
    measures = {
        "cases_rank": col("new_cases_per_million"),
        "deaths_rank": -zero_if_null("new_deaths_per_million"),
    }
    return with_ranks_by_range(staged, ["id"], measures).select(
        "id",
        "country_name",
        "report_date",
        *(Rank(name).percent.alias(name) for name in measures),
    )


def estimate_incidence_quantiles(
    staged: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate daily case rate quantiles by continent and month using mergeable sketches."""
    estimates = percentile_approx(
        "new_cases_per_million", list(QUANTILES.values()), round(1 / rank_error)
    )
    monthly = (
        staged.filter(isnotnull("new_cases_per_million"))
        .groupBy("continent", month_start("report_date").alias("month"))
        .agg(count("*").alias("reports"), estimates.alias("estimates"))
    )
    return monthly.select(
        "continent",
        year_month("month").alias("month"),
        "reports",
        *(col("estimates")[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def daily_incidence_percent_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each daily report's global percent rank by cases and by deaths per million."""
    return compute_incidence_ranks(read_staged_countries(spark, source_dir))


def approx_incidence_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of daily case rates, for colour scales."""
    return estimate_incidence_quantiles(read_staged_countries(spark, source_dir))
