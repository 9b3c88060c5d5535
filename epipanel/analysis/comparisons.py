"""Compare fatality rates by country group, hospital load by state and death rates by week."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_diff,
    exp,
    floor,
    max_by,
    sqrt,
    try_divide,
    upper,
    when,
)

from epipanel.functions.dates import week_start
from epipanel.functions.numbers import floor_at_zero, per_million
from epipanel.models.dimensions import read_countries
from epipanel.models.staging import (
    read_country_days,
    read_staged_states,
    deduplicate_state_days,
)
from epipanel.models.vaccination import VACCINATED_THRESHOLD_PCT, threshold_date
from epipanel.operators.ranking import Rank, with_ranks
from epipanel.sources.tables import read_source

GROUPINGS = ("continent", "income_bucket")
# Family-wise error rate: the probability of at least one false positive across all groups.
SIGNIFICANCE_LEVEL = 0.05


def compute_fatality_rank_tests(countries: DataFrame) -> DataFrame:
    """Run a Wilcoxon rank-sum test of each group's fatality rates against all other countries.

    A positive ``z_score`` means higher rates. Unlike means, ranks are robust to outliers from
    countries with very few cases. The score is null if there are no other countries or all rates
    are equal. Significance is Bonferroni-corrected for multiple comparisons.
    """
    rate = col("case_fatality_rate_pct")
    rank = Rank("rate_rank")
    country_rates = countries.filter(rate.isNotNull()).select(
        "country_name", *GROUPINGS, rate
    )
    group_stats = (
        with_ranks(country_rates, ["country_name"], {rank.name: rate})
        .unpivot(rank.name, list(GROUPINGS), "grouped_by", "label")
        .groupBy("grouped_by", "label")
        .agg(
            count("*").alias("countries"),
            avg(rank.mean).alias("mean_rank"),
            F.sum(rank.ties**2).alias("tie_weight"),
        )
    )
    grouping_window = Window.partitionBy("grouped_by")
    group_size = col("countries")
    total = F.sum("countries").over(grouping_window)
    rank_variance = (total**2 - F.sum("tie_weight").over(grouping_window) / total) / 12
    mean_variance = try_divide(
        rank_variance * (total - group_size) / group_size, total - 1
    )
    rank_diff = col("mean_rank") - (total + 1) / 2
    abs_z = F.abs("z_score")
    num_tests = count("z_score").over(Window.partitionBy())
    # Mills' inequality bounds the two-sided normal p-value and is tight for large |z|.
    p_value = try_divide(math.sqrt(2 / math.pi) * exp(-(abs_z**2) / 2), abs_z)
    return (
        group_stats.withColumn(
            "z_score", when(mean_variance > 0, rank_diff / sqrt(mean_variance))
        )
        .withColumn(
            "is_significant",
            (p_value * num_tests < SIGNIFICANCE_LEVEL).eqNullSafe(True),
        )
        .drop("tie_weight")
    )


def get_latest_state_populations(estimates: DataFrame) -> DataFrame:
    """Return the latest positive population estimate for each uppercased state code."""
    by_state = estimates.filter("population > 0").groupBy(
        upper("state").alias("state_code")
    )
    return by_state.agg(max_by("population", "estimate_id").alias("population"))


def compute_sustained_hospital_load(state_days: DataFrame) -> DataFrame:
    """Summarize each state's weekly ranks by mean number of hospitalized patients.

    A state is in a week's top decile if at most 10% of the other states had more patients.
    """
    patients = col("currently_hospitalized")
    rank = Rank("load_rank")
    weekly = (
        state_days.filter(patients.isNotNull())
        .groupBy("state_code", week_start("report_date").alias("week_start"))
        .agg(F.sum(patients).alias("patient_days"), avg(patients).alias("patients"))
    )
    ranked = with_ranks(
        weekly, ["state_code"], {rank.name: -col("patients")}, ["week_start"]
    )
    return ranked.groupBy("state_code").agg(
        count("*").alias("weeks"),
        count_if(10 * rank.below <= rank.others).alias("weeks_in_top_tenth"),
        avg(rank.percent).alias("avg_share_with_more"),
        F.sum("patient_days").alias("patient_days"),
    )


def compute_death_rates_around_threshold(
    country_days: DataFrame, threshold_pct: float = VACCINATED_THRESHOLD_PCT
) -> DataFrame:
    """Compute the pooled death rate by week relative to each country's vaccination threshold date.

    Week 0 starts on that date. Days without a death count or a positive population are excluded.
    """
    event_date = threshold_date(threshold_pct, Window.partitionBy("country_name"))
    relative_week = floor(date_diff("report_date", event_date) / 7).cast("int")
    deaths = F.sum("new_deaths")
    person_days = F.sum("population")
    valid_days = (
        country_days.withColumn("week", relative_week)
        .filter("week IS NOT NULL AND new_deaths IS NOT NULL AND population > 0")
        .withColumn("new_deaths", floor_at_zero("new_deaths"))
    )
    country_weeks = valid_days.groupBy("country_name", "week").agg(
        count("*").alias("reports"),
        deaths.alias("new_deaths"),
        person_days.cast("double").alias("population"),
    )
    return country_weeks.groupBy("week").agg(
        count("*").alias("countries"),
        F.sum("reports").alias("reports"),
        deaths.alias("new_deaths"),
        per_million(deaths, person_days).alias("daily_deaths_per_million"),
    )


def fatality_group_differences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test which continents and income buckets differ significantly in fatality rate."""
    return compute_fatality_rank_tests(read_countries(spark, source_dir))


def state_hospital_burden(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare states by sustained hospital load rather than by a single peak.

    ``patient_days_per_million`` normalizes for population and is null if the population is missing.
    """
    load = compute_sustained_hospital_load(
        deduplicate_state_days(read_staged_states(spark, source_dir))
    )
    populations = get_latest_state_populations(
        read_source(spark, source_dir, "state_population")
    )
    rate = per_million("patient_days", "population")
    return load.join(populations, "state_code", "left").withColumn(
        "patient_days_per_million", rate
    )


def vaccination_event_study(
    spark: SparkSession, source_dir: str, threshold_pct: int = VACCINATED_THRESHOLD_PCT
) -> DataFrame:
    """Compute death rates by week before and after the vaccination threshold (default 50%)."""
    return compute_death_rates_around_threshold(
        read_country_days(spark, source_dir), threshold_pct
    )
