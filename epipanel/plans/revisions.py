"""Apply a new download to an existing warehouse incrementally, without a full reload."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, struct, when

from epipanel.incremental.reports import (
    deduplicate_daily_reports,
    incremental_append_states,
    upsert_feed_revisions,
)
from epipanel.ingest.country_feed import country_table
from epipanel.ingest.serving import register_operational_tables
from epipanel.ingest.state_feed import state_table
from epipanel.ingest.summary import replace_summary
from epipanel.plans.build import read_marts
from epipanel.plans.models import MART_MODELS
from epipanel.plans.refresh import build_stage, publish_stage
from epipanel.session import run_in_parallel
from epipanel.sources.tables import (
    copy_source,
    read_country_reports,
    read_state_reports,
)
from epipanel.sources.warehouse import Warehouse

_HEADLINE_METRICS = ("last_date", "cases", "deaths", "score")


def _select_headline_metrics(
    marts: Mapping[str, DataFrame], struct_name: str
) -> DataFrame:
    scores_df = marts["fct_pandemic_scorecard"].select("country_name", "pandemic_score")
    countries_df = (
        marts["dim_country"]
        .join(scores_df, "country_name", "left")
        .selectExpr(
            *("'global'", "country_name", "last_reported_date"),
            *("peak_total_cases", "peak_total_deaths", "pandemic_score"),
        )
    )
    states_df = marts["fct_us_state_severity"].selectExpr(
        *("'state'", "state_code", "last_reported_date"),
        *("peak_cumulative_positive", "peak_cumulative_deaths", "NULL"),
    )
    metrics_df = countries_df.union(states_df).toDF(
        "source", "entity", *_HEADLINE_METRICS
    )
    return metrics_df.select(
        "source", "entity", struct(*_HEADLINE_METRICS).alias(struct_name)
    )


def compare_headline_metrics(
    old_marts: Mapping[str, DataFrame], new_marts: Mapping[str, DataFrame]
) -> DataFrame:
    """Compare each country's and state's headline metrics between two builds of the marts."""
    joined_df = _select_headline_metrics(old_marts, "before").join(
        _select_headline_metrics(new_marts, "after"), ["source", "entity"], "full"
    )
    status = (
        when(isnull("before"), "added")
        .when(isnull("after"), "removed")
        .when(col("before") == col("after"), "unchanged")
        .otherwise("changed")
    )
    metric_exprs = (
        f"{side}.{name} AS {name}_{side}"
        for name in _HEADLINE_METRICS
        for side in ("before", "after")
    )
    return joined_df.select(
        "source", "entity", status.alias("status"), *map(expr, metric_exprs)
    )


def _rebuild_marts(warehouse: Warehouse) -> dict[str, DataFrame]:
    replace_summary(country_table(warehouse).read(), warehouse)
    publish_stage(warehouse)
    build_stage(warehouse)
    return read_marts(warehouse)


def propagate_revisions_to_marts(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge both feeds into the stored tables, rebuild the marts and report metric changes.

    A new warehouse is first bootstrapped from the source tables. The country table ends up with
    one row per location and day. Every step is idempotent, so an interrupted run can be retried.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    countries = country_table(warehouse)
    states = state_table(warehouse)
    for table, read_reports in (
        (countries, read_country_reports),
        (states, read_state_reports),
    ):
        if not table.exists():
            copy_source(table, read_reports(spark, source_dir))
    old_marts = read_marts(warehouse)
    if len(old_marts) < len(MART_MODELS):
        old_marts = _rebuild_marts(warehouse)

    # Deduplicate first, while there are fewer changes to resolve; the merge adds no duplicate days.
    deduplicate_daily_reports(countries)
    loaders = upsert_feed_revisions, incremental_append_states
    run_in_parallel(
        spark, *(partial(loader, spark, source_dir, warehouse) for loader in loaders)
    )
    register_operational_tables(warehouse)
    return compare_headline_metrics(old_marts, _rebuild_marts(warehouse))
