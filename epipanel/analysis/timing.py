"""Wave timing by country and continent, lags between continents, and state hospital surges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_diff,
    date_sub,
    desc,
    desc_nulls_last,
    explode,
    isnotnull,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from epipanel.functions.dates import week_start
from epipanel.functions.numbers import floor_at_zero, per_million
from epipanel.functions.statistics import pearson
from epipanel.models.staging import (
    read_country_days,
    read_staged_states,
    deduplicate_state_days,
)
from epipanel.scratch import materialize

# A wave is at least WAVE_WEEKS consecutive weeks with at least WAVE_LEVEL daily cases per million.
WAVE_WEEKS = 3
WAVE_LEVEL = 50

MAX_LAG_WEEKS = 8
MIN_MATCHED_WEEKS = 10


def _aggregate_weekly_cases(days: DataFrame, *group_cols: str) -> DataFrame:
    """Sum cases and person-days by week, over days with a case count and a positive population."""
    valid_days = days.filter("new_cases IS NOT NULL AND population > 0")
    return valid_days.groupBy(
        *group_cols, week_start("report_date").alias("week_start")
    ).agg(
        count("*").alias("reports"),
        F.sum(floor_at_zero("new_cases")).alias("new_cases"),
        F.sum("population").alias("person_days"),
    )


def country_waves(
    days: DataFrame, level: int = WAVE_LEVEL, weeks: int = WAVE_WEEKS
) -> DataFrame:
    """Find each country's runs of consecutive high-incidence weeks, numbered chronologically."""
    week_window = Window.partitionBy("country_name").orderBy("week_start")
    # Gaps and islands: week minus row number is constant within a run of consecutive weeks.
    run_key = date_sub("week_start", 7 * row_number().over(week_window))
    peak = F.min(struct((-col("level")).alias("depth"), "week_start"))
    waves = (
        _aggregate_weekly_cases(days, "country_name")
        .withColumn("level", per_million("new_cases", "person_days"))
        .filter(col("level") >= level)
        .withColumn("run", run_key)
        .groupBy("country_name", "run")
        .agg(
            F.min("week_start").alias("first_week"),
            F.max("week_start").alias("last_week"),
            count("*").alias("weeks"),
            F.sum("new_cases").alias("new_cases"),
            peak["week_start"].alias("peak_week"),
            F.max("level").alias("peak_level"),
        )
        .filter(col("weeks") >= weeks)
    )
    wave_number = row_number().over(Window.partitionBy("country_name").orderBy("run"))
    return waves.withColumn("run", wave_number).withColumnRenamed("run", "wave")


def build_continent_curves(days: DataFrame) -> DataFrame:
    """Compute population-weighted case rates by continent and week, flagging the earliest maximum."""
    cases = F.sum("new_cases")
    weekly = (
        _aggregate_weekly_cases(days, "country_name", "continent")
        .groupBy("continent", "week_start")
        .agg(
            count("*").alias("countries"),
            F.sum("reports").alias("reports"),
            cases.alias("new_cases"),
            per_million(cases, F.sum(col("person_days").cast("double"))).alias(
                "daily_cases_per_million"
            ),
        )
    )
    sort_order = [desc("daily_cases_per_million"), "week_start"]
    rank_window = Window.partitionBy("continent").orderBy(sort_order)
    return weekly.withColumn("is_peak", row_number().over(rank_window) == 1)


def compute_lagged_correlations(
    curves: DataFrame, max_lag: int = MAX_LAG_WEEKS
) -> DataFrame:
    """Cross-correlate each pair of continents' weekly curves at positive and negative lags.

    The input has one row per continent and week, regardless of the number of underlying reports.
    """
    lags = explode(sequence(lit(-max_lag), lit(max_lag)))
    shifted = curves.withColumn("lag_weeks", lags).selectExpr(
        "continent AS continent_a",
        "lag_weeks",
        "date_add(week_start, 7 * lag_weeks) AS week_start",
        "daily_cases_per_million AS a",
    )
    unshifted = curves.selectExpr(
        "continent AS continent_b", "week_start", "daily_cases_per_million AS b"
    )
    pair_cols = ("continent_a", "continent_b")
    correlations = (
        shifted.join(unshifted, "week_start")
        .filter("continent_a < continent_b")
        .groupBy(*pair_cols, "lag_weeks")
        .agg(count("*").alias("weeks"), pearson("a", "b").alias("correlation"))
        .filter(col("weeks") >= MIN_MATCHED_WEEKS)
    )
    window = Window.partitionBy(*pair_cols).orderBy(
        desc_nulls_last("correlation"), "lag_weeks"
    )
    is_best = isnotnull("correlation") & (row_number().over(window) == 1)
    return correlations.withColumn("is_best", is_best)


def find_hospital_surges(staged: DataFrame) -> DataFrame:
    """Find each state's surge (at least half its peak load) and its lag from the national peak."""
    patients = col("currently_hospitalized")
    day = col("report_date")
    state_days = deduplicate_state_days(staged).filter(patients.isNotNull())
    national_totals = state_days.groupBy(day).agg(F.sum(patients).alias("patients"))
    national_peak = (
        national_totals.orderBy(desc("patients"), day).limit(1).select(day).scalar()
    )

    peak = col("peak")
    surge_day = when(2 * patients >= peak, day)
    surges = (
        state_days.withColumn(
            "peak", F.max(patients).over(Window.partitionBy("state_code"))
        )
        .groupBy("state_code")
        .agg(
            F.max(patients).alias("peak_hospitalized"),
            F.min(when(patients == peak, day)).alias("peak_date"),
            F.min(surge_day).alias("surge_start"),
            F.max(surge_day).alias("surge_end"),
            count(surge_day).alias("surge_days"),
        )
    )
    return surges.withColumn(
        "days_after_national_peak", date_diff("peak_date", national_peak)
    )


def wave_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split each country's history into waves, with their start, end, size and peak week."""
    return country_waves(read_country_days(spark, source_dir))


def continent_wave_curves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each continent's case rate by week and flag its peak week."""
    return build_continent_curves(read_country_days(spark, source_dir))


def continent_wave_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the lag in weeks between the waves of each pair of continents."""
    curves = continent_wave_curves(spark, source_dir)
    rates = curves.select("continent", "week_start", "daily_cases_per_million")
    return compute_lagged_correlations(materialize(rates, "curves"))


def state_surge_timing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find each state's hospital surge dates and compare its peak date with the national peak."""
    return find_hospital_surges(read_staged_states(spark, source_dir))
