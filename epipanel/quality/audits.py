"""Audits of constraints that are expected of the operational tables but not enforced."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    inline,
    isnotnull,
    last,
    lit,
    struct,
    upper,
    when,
)

from epipanel.models.dimensions import country_dimension
from epipanel.models.staging import read_staged_countries, stg_country_summary
from epipanel.operators.frames import union_all
from epipanel.operators.versions import latest_per_day
from epipanel.sources.schemas import TECHNICAL_COLUMNS
from epipanel.sources.tables import read_country_reports, read_state_reports

# Cumulative columns of each operational table.
COUNTERS = {
    "global": ("total_cases", "total_deaths", "total_vaccinations"),
    "state": ("positive", "death", "total_test_results"),
}

_RECONCILED_COLUMNS = (
    "continent",
    "days_with_data",
    "first_reported_date",
    "gdp_per_capita",
    "last_reported_date",
    "median_age",
    "peak_total_cases",
    "peak_total_deaths",
    "population",
)


def audit_both_tables(
    spark: SparkSession,
    source_dir: str,
    audit_fn: Callable[[str, DataFrame], DataFrame],
) -> DataFrame:
    """Union ``audit_fn(source, reports_df)`` for countries and states, both keyed by ``entity``."""
    states_df = read_state_reports(spark, source_dir)
    tables = {
        "global": read_country_reports(spark, source_dir).withColumnRenamed(
            "location", "entity"
        ),
        "state": states_df.withColumn("entity", upper("state")).drop("state"),
    }
    return union_all(
        audit_fn(source, reports_df).select(lit(source).alias("source"), "*")
        for source, reports_df in tables.items()
    )


def find_duplicate_days(reports_df: DataFrame) -> DataFrame:
    """Return duplicate (entity, date) keys with their row and distinct version counts."""
    data_cols = reports_df.drop(*TECHNICAL_COLUMNS).columns
    versions_df = reports_df.groupBy(*data_cols).agg(
        count("*").alias("copies"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
    )
    daily_df = versions_df.groupBy("entity", "date").agg(
        F.sum("copies").alias("row_count"),
        count("*").alias("versions"),
        F.min("first_id").alias("first_id"),
        F.max("last_id").alias("last_id"),
    )
    return daily_df.filter("row_count > 1")


def find_counter_decreases(reports_df: DataFrame, counters: Sequence[str]) -> DataFrame:
    """Return the days on which a cumulative counter is below its previous non-null value."""
    date_window = Window.partitionBy("entity").orderBy("date")
    preceding_window = date_window.rowsBetween(Window.unboundedPreceding, -1)

    def pair_with_previous(counter: str) -> Column:
        reported_date = when(isnotnull(counter), col("date"))
        return struct(
            lit(counter).alias("counter"),
            "date",
            col(counter).alias("value"),
            F.max(reported_date).over(preceding_window).alias("previous_date"),
            last(counter, ignorenulls=True)
            .over(preceding_window)
            .alias("previous_value"),
        )

    return (
        latest_per_day(reports_df, "entity", "date")
        .select(
            "entity",
            *(pair_with_previous(counter).alias(counter) for counter in counters),
        )
        .select("entity", inline(array(*counters)))
        .filter("value < previous_value")
        .withColumn("fall", col("previous_value") - col("value"))
    )


def reconcile_summary(summary_df: DataFrame, countries_df: DataFrame) -> DataFrame:
    """Compare each staged summary row with the country dimension and list mismatched columns."""
    dim_df = countries_df.select(
        "country_name", struct(*_RECONCILED_COLUMNS).alias("dimension")
    )
    differences = [
        when(~col(name).eqNullSafe(col(f"dimension.{name}")), name)
        for name in _RECONCILED_COLUMNS
    ]
    differing_cols = when(isnotnull("dimension"), concat_ws(",", *differences))
    status = when(differing_cols.isNull(), "not_in_dimension").when(
        differing_cols == "", "match"
    )
    return summary_df.join(dim_df, "country_name", "left").select(
        "country_name",
        "continent",
        status.otherwise("differs").alias("status"),
        differing_cols.alias("differing_columns"),
    )


def repeated_day_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the days with duplicate reports for a country or state."""
    return audit_both_tables(spark, source_dir, lambda _, df: find_duplicate_days(df))


def cumulative_counter_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """List retrospective corrections: the days on which a cumulative counter decreased."""
    return audit_both_tables(
        spark,
        source_dir,
        lambda source, df: find_counter_decreases(df, COUNTERS[source]),
    )


def country_summary_crosscheck(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile the operational summary with the country dimension."""
    summary_df = stg_country_summary(spark, source_dir)
    return reconcile_summary(
        summary_df, country_dimension(read_staged_countries(spark, source_dir))
    )
