"""Marts for each country's epidemic curve: onset, early growth and highest peak.

All three derive from one milestones table, computed in a single pass over the daily rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_diff, struct, when

from epipanel.functions.dates import year_month
from epipanel.functions.labels import RangeLabels, surrogate_key
from epipanel.functions.numbers import MILLION, to_integer_units, round_ratio, wide
from epipanel.models.daily import COUNT_MEANS, MEAN_ROWS
from epipanel.models.dimensions import country_profiles
from epipanel.models.staging import REPORT_ORDER, read_staged_countries
from epipanel.operators.trailing import with_trailing
from epipanel.sources.warehouse import Warehouse, publish

# Spread is sustained once the rolling average of daily cases exceeds this threshold.
SUSTAINED_CASES = 5
# Offset from day 1 to day 14.
EARLY_SPAN_DAYS = 13

# Buckets for days from onset to peak, and for the case growth factor over the first two weeks.
RESPONSE_SPEEDS = RangeLabels(
    "Fast (< 2 months)",
    {
        60: "Moderate (2-4 months)",
        120: "Slow (4-6 months)",
        180: "Very slow (> 6 months)",
    },
)
SPREAD_TIERS = RangeLabels(
    "Slow (< 2x in 14 days)",
    {
        2: "Moderate (2-5x in 14 days)",
        5: "Rapid (5-10x in 14 days)",
        10: "Explosive (≥10x in 14 days)",
    },
)

# Scale factor that turns any mean of up to MEAN_ROWS integers into an exact integer.
_MEAN_UNITS = math.lcm(*range(1, MEAN_ROWS + 1))


def _onset_date(avg_cases: Column) -> Column:
    return F.min(when(avg_cases > SUSTAINED_CASES, col("report_date")))


def may_be_milestone(stretch: WindowSpec) -> Column:
    """Flag candidates for :func:`pick_milestones` within each partition of window ``stretch``."""
    avg_cases = col("new_cases_7d_avg")
    day = col("report_date")
    # If the onset is in an earlier window partition, day 14 may fall in this one's first days.
    is_early = date_diff(day, F.min(day).over(stretch)) <= EARLY_SPAN_DAYS
    is_day_1_or_14 = date_diff(day, _onset_date(avg_cases).over(stretch)).isin(
        0, EARLY_SPAN_DAYS
    )
    return (
        is_early
        | is_day_1_or_14
        | ((avg_cases > 0) & (avg_cases == F.max(avg_cases).over(stretch)))
    )


def wave_milestones(staged: DataFrame) -> DataFrame:
    """Compute each country's onset and peak dates, and average cases at onset, day 14 and peak.

    The rolling averages are exact integers scaled by ``_MEAN_UNITS``. Tied peaks resolve to the
    earliest date.
    """
    flags = {"is_milestone": may_be_milestone}
    return pick_milestones(
        with_trailing(staged, "country_name", REPORT_ORDER, COUNT_MEANS, flags)
    )


def pick_milestones(marked: DataFrame) -> DataFrame:
    """Compute :func:`wave_milestones` from reports with a rolling average and ``is_milestone``."""
    avg_cases = col("level")
    day = col("report_date")

    def get_avg_after_onset(offset_days: int) -> Column:
        is_target_date = date_diff(day, "first_spread_date") == offset_days
        return to_integer_units(F.max(when(is_target_date, avg_cases)), _MEAN_UNITS)

    peak_sort_key = struct((-avg_cases).alias("depth"), day, "id", "continent")
    peak = F.min("top")
    return (
        marked.filter("is_milestone")
        .withColumnRenamed("new_cases_7d_avg", "level")
        .groupBy("country_name", day)
        .agg(F.max(avg_cases).alias("level"), F.min(peak_sort_key).alias("top"))
        .withColumn(
            "first_spread_date",
            _onset_date(avg_cases).over(Window.partitionBy("country_name")),
        )
        .groupBy("country_name")
        .agg(
            F.min("first_spread_date").alias("first_spread_date"),
            get_avg_after_onset(0).alias("onset_level"),
            get_avg_after_onset(EARLY_SPAN_DAYS).alias("day_14_level"),
            to_integer_units(F.max(avg_cases), _MEAN_UNITS).alias("peak_level"),
            peak["report_date"].alias("peak_date"),
            peak["continent"].alias("peak_continent"),
        )
    )


def _peak_per_million() -> Column:
    rate = round_ratio("peak_level", wide("population") * _MEAN_UNITS, 2, scale=MILLION)
    return rate.alias("peak_cases_per_million")


def wave_peaks(milestones: DataFrame) -> DataFrame:
    """Return the date and value of each country's peak rolling average of daily cases."""
    return milestones.select(
        surrogate_key("country_name").alias("country_sk"),
        "country_name",
        col("peak_continent").alias("continent"),
        "peak_date",
        year_month("peak_date").alias("peak_year_month"),
        round_ratio("peak_level", _MEAN_UNITS, 2).alias("peak_new_cases_7d_avg"),
    )


def wave_response_speed(milestones: DataFrame, countries: DataFrame) -> DataFrame:
    """Compute the days from onset to peak for countries that peaked after their onset."""
    days_to_peak = date_diff("peak_date", "first_spread_date")
    return (
        milestones.filter(days_to_peak > 0)
        .join(countries, "country_name")
        .select(
            "country_name",
            "continent",
            "income_bucket",
            "population",
            "first_spread_date",
            "peak_date",
            days_to_peak.alias("days_first_to_peak"),
            _peak_per_million(),
            "case_fatality_rate_pct",
            RESPONSE_SPEEDS.label(days_to_peak).alias("response_speed_bucket"),
        )
    )


def early_warning_signals(milestones: DataFrame, countries: DataFrame) -> DataFrame:
    """Compute case growth in the first two weeks of spread for countries with a day 14 report."""
    onset_avg = col("onset_level")
    day_14_avg = col("day_14_level")
    daily_factor = F.pow(
        day_14_avg.cast("double") / onset_avg.cast("double"), 1 / EARLY_SPAN_DAYS
    )
    return (
        milestones.filter(day_14_avg.isNotNull())
        .join(countries, "country_name")
        .select(
            "country_name",
            "continent",
            "income_bucket",
            round_ratio(onset_avg, _MEAN_UNITS, 1).alias("cases_day_1"),
            round_ratio(day_14_avg, _MEAN_UNITS, 1).alias("cases_day_14"),
            round_ratio(day_14_avg, onset_avg, 1).alias("growth_multiplier_14d"),
            F.round(100 * (daily_factor - 1), 2).alias("daily_growth_rate_pct"),
            _peak_per_million(),
            "case_fatality_rate_pct",
            SPREAD_TIERS.label(day_14_avg, per=onset_avg).alias("initial_spread_tier"),
        )
    )


def fct_wave_peaks(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the date on which each country's rolling average of daily cases peaked."""
    peaks = wave_peaks(wave_milestones(read_staged_countries(spark, source_dir)))
    return publish("marts.fct_wave_peaks", peaks, warehouse)


def fct_wave_response_speed(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish each country's time from the onset of sustained spread to its highest peak."""
    staged = read_staged_countries(spark, source_dir)
    speed = wave_response_speed(wave_milestones(staged), country_profiles(staged))
    return publish("marts.fct_wave_response_speed", speed, warehouse)


def fct_early_warning_signals(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish each country's case growth rate over its first two weeks of spread."""
    staged = read_staged_countries(spark, source_dir)
    signals = early_warning_signals(wave_milestones(staged), country_profiles(staged))
    return publish("marts.fct_early_warning_signals", signals, warehouse)
