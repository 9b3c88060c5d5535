"""Nightly pipeline, split into stages that each read the previous stage's persisted output.

Every table is replaced atomically, so an interrupted run can be restarted from the beginning or
resumed from the stage where it stopped.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, when

from epipanel.analysis.leaders import get_top_locations_by_deaths
from epipanel.ingest.bronze import (
    BRONZE_TABLES,
    WITH_IDS_SUFFIX,
    copy_to_bronze,
    read_bronze,
)
from epipanel.ingest.country_feed import (
    country_quarantine,
    country_table,
    load_country_lines,
)
from epipanel.ingest.serving import DESCRIPTIONS_TABLE, register_operational_tables
from epipanel.ingest.state_feed import (
    load_state_responses,
    state_quarantine,
    state_table,
)
from epipanel.ingest.summary import replace_summary, summary_table
from epipanel.models.scores import SCORECARD_WEIGHTS
from epipanel.plans.build import (
    BuildResult,
    build_models,
    check_models,
    read_marts,
    record_tests,
)
from epipanel.plans.models import MART_MODELS, MARTS, VIEW_STEPS
from epipanel.quality.profiles import operational_extents
from epipanel.session import run_in_parallel
from epipanel.sources.schemas import to_ddl
from epipanel.sources.tables import read_source
from epipanel.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STAGES = ("load", "publish", "build", "test")
LEDGER = "audit.feed_ledger"

_SCORECARD_COLUMNS = {
    "country_name": "string",
    "continent": "string",
    "income_bucket": "string",
    "case_fatality_rate_pct": "double",
    **dict.fromkeys(
        [*SCORECARD_WEIGHTS, "vulnerability_score", "pandemic_score"], "double"
    ),
    "pandemic_tier": "string",
}


def load_stage(source_dir: str, warehouse: Warehouse) -> None:
    """Load both feeds into the three operational tables and the quarantine tables."""
    spark = warehouse.spark

    def load_countries() -> None:
        country_df = load_country_lines(
            read_source(spark, source_dir, "global_feed"), warehouse
        )
        replace_summary(country_df, warehouse)

    def load_states() -> None:
        load_state_responses(read_source(spark, source_dir, "state_feed"), warehouse)

    run_in_parallel(spark, load_countries, load_states)
    register_operational_tables(warehouse)


def _operational_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    return {
        "global_epidemiology": country_table(warehouse).read(),
        "us_state_tracking": state_table(warehouse).read(),
        "country_summary": summary_table(warehouse).read(),
    }


def publish_stage(warehouse: Warehouse) -> None:
    """Copy the operational tables to bronze, keeping ``id`` to order same-day reports."""
    table_getters = (country_table, state_table, summary_table)
    if not all(get_table(warehouse).exists() for get_table in table_getters):
        raise FileNotFoundError(
            f"Nothing to publish: no load has finished in {warehouse.root}."
        )
    copy_to_bronze(_operational_tables(warehouse), warehouse, with_ids=True)


def build_stage(warehouse: Warehouse) -> None:
    """Build all marts from the bronze tables."""
    build_models(read_bronze(warehouse, with_ids=True), warehouse)


def check_stage(warehouse: Warehouse, strict: bool = False) -> None:
    """Run all data tests on the views over bronze and the stored marts, and record the results."""
    views, marts = run_in_parallel(
        warehouse.spark,
        lambda: build_models(
            read_bronze(warehouse, with_ids=True), warehouse, VIEW_STEPS
        ),
        lambda: read_marts(warehouse),
    )
    if missing := [model.name for model in MART_MODELS if model.name not in marts]:
        raise FileNotFoundError(
            f"Cannot test marts that were never built: {', '.join(missing)}."
        )
    build_results = views | {name: BuildResult(df) for name, df in marts.items()}
    record_tests(check_models(build_results), warehouse, strict)


def register_published_tables(warehouse: Warehouse) -> None:
    """Register all published tables for SQL access in a session with a new catalog."""
    register_operational_tables(warehouse)
    names = [
        f"bronze.{name}{suffix}"
        for name in BRONZE_TABLES
        for suffix in ("", WITH_IDS_SUFFIX)
    ]
    names += [f"{MARTS}.{model.name}" for model in MART_MODELS]
    names += ["audit.test_results", LEDGER, DESCRIPTIONS_TABLE]
    run_in_parallel(
        warehouse.spark, *(partial(warehouse.attach, name) for name in names)
    )


def describe_operational_tables(warehouse: Warehouse) -> DataFrame:
    """Return the size, date range and quarantined row count of each operational table."""
    quarantine_dfs = {
        "global_epidemiology": country_quarantine(warehouse).read(),
        "us_state_tracking": state_quarantine(warehouse)
        .read()
        .filter(isnotnull("position")),
    }
    quarantine_counts = [
        when(col("table_name") == name, df.agg(count("*")).scalar())
        for name, df in quarantine_dfs.items()
    ]
    table_stats_df = operational_extents(_operational_tables(warehouse))
    return table_stats_df.withColumn(
        "quarantined", coalesce(*quarantine_counts, lit(0))
    )


def ingest_and_validate(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load both feeds, rebuild the summary and return statistics for the three written tables."""
    warehouse = warehouse or Warehouse.scratch(spark)
    load_stage(source_dir, warehouse)
    for row in get_top_locations_by_deaths(summary_table(warehouse).read()).collect():
        log.info(
            "Most deaths %d: %s with %s", row.place, row.location, row.peak_total_deaths
        )
    return describe_operational_tables(warehouse)


def refresh_end_to_end(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    stages: Sequence[str] = STAGES,
    strict: bool = False,
) -> DataFrame:
    """Run the full pipeline from both feeds to tested marts, and return the stored scorecard.

    To resume an interrupted run, omit the completed stages from ``stages``. Data test failures are
    recorded, and raise an error at the end only if ``strict`` is set.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    stage_fns = {
        "load": partial(load_stage, source_dir, warehouse),
        "publish": partial(publish_stage, warehouse),
        "build": partial(build_stage, warehouse),
        "test": partial(check_stage, warehouse, strict),
    }
    if unknown := set(stages) - set(stage_fns):
        raise ValueError(f"Unknown stages {sorted(unknown)}; choose from {STAGES}.")
    for name, run_stage in stage_fns.items():
        if name in stages:
            log.info("Starting stage %s", name)
            run_stage()
    scorecard = warehouse.table(
        "marts.fct_pandemic_scorecard", to_ddl(_SCORECARD_COLUMNS)
    )
    if not scorecard.exists():
        log.warning(
            "The result is empty: no scorecard has been built in %s yet", warehouse.root
        )
    return scorecard.read()
