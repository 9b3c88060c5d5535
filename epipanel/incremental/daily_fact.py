"""Incrementally refresh the daily country fact table, writing only new or changed rows.

Change detection compares hashes of ids and values rather than ingestion timestamps. A reload that
only updates timestamps therefore writes nothing, and late-arriving reports are still detected.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    desc,
    expr,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from epipanel.functions.dates import month_start, timestamp_ntz_literal
from epipanel.functions.labels import surrogate_key
from epipanel.models.daily import (
    COUNTRY_FACT_COLUMNS,
    MEAN_ROWS,
    enrich_country_reports,
)
from epipanel.models.staging import clamp_daily_counts, filter_trusted_reports
from epipanel.operators.frames import distinct_months
from epipanel.operators.sizing import broadcast_if_small
from epipanel.scratch import materialize, materialize_if_large
from epipanel.sources.schemas import to_ddl
from epipanel.sources.tables import read_country_reports
from epipanel.sources.versioned import Table
from epipanel.sources.warehouse import Warehouse

DEFAULT_FIRST_BUILD = datetime(2022, 7, 1)

_ROLLING_MEAN_COLUMNS = ("new_cases_7d_avg", "new_deaths_7d_avg")
_DERIVED_COLUMNS = (
    "country_sk",
    "year_month",
    "running_cfr_pct",
    *_ROLLING_MEAN_COLUMNS,
)
_REPORTED_COLUMNS = [
    name for name in COUNTRY_FACT_COLUMNS if name not in _DERIVED_COLUMNS
]
_STORED_COLUMNS = {**COUNTRY_FACT_COLUMNS, "fingerprint": "bigint"}
_COUNTRY_MONTH_KEY = ["country_name", "month"]


def daily_fact_table(warehouse: Warehouse) -> Table:
    """Return the incremental fact table. ``fingerprint`` is a hash of the row's reported values."""
    name = "incremental.fct_country_daily"
    schema_ddl = to_ddl(_STORED_COLUMNS)
    return warehouse.table(name, schema_ddl, key=["id"], day="report_date")


def _with_fingerprint(staged_df: DataFrame) -> DataFrame:
    # xxhash64 skips nulls, so include a null indicator for each column.
    return staged_df.withColumn(
        "fingerprint", xxhash64(*_REPORTED_COLUMNS, *map(isnull, _REPORTED_COLUMNS))
    )


def _build_fact_rows(staged_df: DataFrame) -> DataFrame:
    return enrich_country_reports(staged_df).withColumn(
        "country_sk", surrogate_key("country_name")
    )


def find_affected_months(target_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Find each country's months that ``may_change``, plus lookback months for their rolling means.

    Target and staged data are compared by monthly row counts and fingerprints to avoid shuffling
    individual reports. Countries with no inserted, updated or deleted reports are omitted.
    """
    comparison_cols = (
        "country_name",
        month_start("report_date").alias("month"),
        "fingerprint",
    )
    old_df = target_df.select(*comparison_cols, lit(-1).alias("sign"))
    new_df = staged_df.select(*comparison_cols, lit(1))
    months_df = (
        old_df.union(new_df)
        .groupBy(*_COUNTRY_MONTH_KEY)
        .agg(
            expr("count_if(sign > 0) AS rows"),
            expr("sum(sign) != 0 OR bit_xor(fingerprint) != 0 AS differs"),
        )
    )
    asc_window = Window.partitionBy("country_name").orderBy("month")
    desc_window = Window.partitionBy("country_name").orderBy(desc("month"))
    start_offset = col("end") - col("rows")
    end_offset = col("end")
    lookback_rows = MEAN_ROWS - 1
    rows_since_change = start_offset - F.max(when(col("differs"), end_offset)).over(
        asc_window
    )
    rows_until_change = (
        F.min(when(col("may_change"), start_offset)).over(desc_window) - end_offset
    )
    return (
        months_df.withColumn("end", F.sum("rows").over(asc_window))
        .withColumn("may_change", rows_since_change < lookback_rows)
        .withColumn("is_open", rows_until_change < lookback_rows)
        .filter("is_open")
        .select(*_COUNTRY_MONTH_KEY, "may_change")
    )


def compute_fact_changes(
    target_df: DataFrame, staged_df: DataFrame, months_df: DataFrame
) -> DataFrame:
    """Return the rows to ``insert``, ``update`` or ``delete``, one per id.

    Only the months in ``months_df``, the output of :func:`find_affected_months`, are considered.
    """

    def join_affected_months(df: DataFrame) -> DataFrame:
        with_month_df = df.withColumn("month", month_start("report_date"))
        return with_month_df.join(broadcast_if_small(months_df), _COUNTRY_MONTH_KEY)

    def select_for_comparison(df: DataFrame, alias: str) -> DataFrame:
        return df.filter("may_change").select(
            "id", struct(*_STORED_COLUMNS).alias(alias)
        )

    reports_df = join_affected_months(
        staged_df.select(*_REPORTED_COLUMNS, "fingerprint")
    )
    new_df = select_for_comparison(
        _build_fact_rows(materialize_if_large(reports_df, "reopened")), "new"
    )
    joined_df = select_for_comparison(join_affected_months(target_df), "old").join(
        new_df, "id", "full"
    )
    action = (
        when(isnull("old"), "insert").when(isnull("new"), "delete").otherwise("update")
    )
    changed_df = joined_df.filter("NOT old <=> new").withColumn(
        "row", coalesce("new", "old")
    )
    return changed_df.select("row.*", action.alias("action"))


def incremental_country_daily(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    first_build: datetime = DEFAULT_FIRST_BUILD,
) -> DataFrame:
    """Merge new and late reports into the stored daily fact, and return the rows written.

    Updates and deletes are also applied, so the table always matches a full rebuild. If the table
    does not exist, it is initialised from the reports created before ``first_build``.
    """
    table = daily_fact_table(warehouse or Warehouse.scratch(spark))
    reports_df = filter_trusted_reports(read_country_reports(spark, source_dir))
    staged_df = _with_fingerprint(clamp_daily_counts(reports_df))
    if not table.exists():
        table.replace(
            _build_fact_rows(
                staged_df.filter(col("created_at") < timestamp_ntz_literal(first_build))
            )
        )
    months_df = materialize(
        find_affected_months(table.read(), staged_df), "open-months"
    )
    affected_months = distinct_months(months_df, "month")
    is_recent = col("report_date") >= date_from_unix_date(
        lit(min(affected_months, default=None))
    )
    changes_df = compute_fact_changes(
        table.read(months=affected_months), staged_df.filter(is_recent), months_df
    )
    written_df = table.upsert(
        changes_df, notes=["action"], removed=col("action") == "delete"
    )
    table.compact_if_due()
    return written_df.select(
        "id", "country_name", "report_date", "action", *_ROLLING_MEAN_COLUMNS
    )
