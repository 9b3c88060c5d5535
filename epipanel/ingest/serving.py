"""Register the operational and quarantine tables, with descriptions, for analysts to query."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from epipanel.functions.dates import month_start, year_month
from epipanel.ingest.country_feed import country_quarantine, country_table
from epipanel.ingest.state_feed import state_quarantine, state_table
from epipanel.ingest.summary import summary_table
from epipanel.operators.frames import local_frame, union_all
from epipanel.session import run_in_parallel
from epipanel.sources.descriptions import GRAINS, column_comment, meaning_and_unit
from epipanel.sources.tables import (
    copy_source,
    read_country_reports,
    read_state_reports,
)
from epipanel.sources.versioned import Table
from epipanel.sources.warehouse import Warehouse

DESCRIPTIONS_TABLE = "operational.descriptions"

_SERVED_TABLES = {
    "global_epidemiology": country_table,
    "us_state_tracking": state_table,
    "country_summary": summary_table,
    "country_lines": country_quarantine,
    "state_records": state_quarantine,
}


def register_operational_tables(warehouse: Warehouse) -> None:
    """Register any existing ``operational`` and ``quarantine`` tables for SQL access."""
    for name, get_table in _SERVED_TABLES.items():
        if (table := get_table(warehouse)).exists():
            warehouse.offer(
                table, GRAINS[name], {n: column_comment(n) for n in table.schema.names}
            )


def _build_descriptions(spark: SparkSession, tables: Mapping[str, Table]) -> DataFrame:
    rows = [
        (name, GRAINS[name], column, *meaning_and_unit(column))
        for name, table in tables.items()
        for column in table.schema.names
    ]
    schema = "table_name string, grain string, column_name string, meaning string, unit string"
    return local_frame(spark, rows, schema).coalesce(1)


def build_monthly_inventory(table_name: str, table: Table) -> DataFrame:
    """Count the rows, entities and entity-days per month in an operational table."""
    entity_months = (
        table.read()
        .groupBy(col(table.key[0]).alias("entity"), month_start("date"))
        .agg(
            count("*").alias("rows"),
            expr("bit_count(bit_or(shiftleft(1L, day(date)))) AS days"),
            F.min("date").alias("first"),
            F.max("date").alias("last"),
        )
    )
    month = year_month("first").alias("year_month")
    return entity_months.groupBy(lit(table_name).alias("table_name"), month).agg(
        F.sum("rows").alias("row_count"),
        count("*").alias("entities"),
        F.sum("days").alias("entity_days"),
        F.min("first").alias("first_date"),
        F.max("last").alias("last_date"),
        F.min("entity").alias("first_entity"),
        F.max("entity").alias("last_entity"),
    )


def serve_operational_tables(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish both operational tables for lookups and SQL, and return their monthly inventory."""
    warehouse = warehouse or Warehouse.scratch(spark)
    countries = country_table(warehouse)
    states = state_table(warehouse)
    tables = {"global_epidemiology": countries, "us_state_tracking": states}
    run_in_parallel(
        spark,
        partial(
            copy_source, countries, read_country_reports(spark, source_dir), gather=True
        ),
        partial(
            copy_source, states, read_state_reports(spark, source_dir), gather=True
        ),
        partial(
            warehouse.publish, DESCRIPTIONS_TABLE, _build_descriptions(spark, tables)
        ),
    )
    register_operational_tables(warehouse)
    return union_all(
        build_monthly_inventory(name, table) for name, table in tables.items()
    )
