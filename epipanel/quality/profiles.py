"""Table profiling: row counts, date ranges and column completeness."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    when,
)

from epipanel.functions.numbers import zero_if_null
from epipanel.ingest.summary import read_operational_sources
from epipanel.operators.frames import local_frame, union_all
from epipanel.sources.tables import read_country_reports

KEY_COLUMNS = ("new_cases", "new_deaths", "location", "date")

# The (entity, start date, end date) columns of each operational table.
_EXTENT_COLUMNS = {
    "global_epidemiology": ("location", "date", "date"),
    "us_state_tracking": ("state", "date", "date"),
    "country_summary": ("location", "first_reported_date", "last_reported_date"),
}


def extent(
    df: DataFrame, entity_col: str, start_col: str = "date", end_col: str = "date"
) -> DataFrame:
    """Return one row with the row count, distinct entity count and date range."""
    return df.agg(
        count("*").alias("row_count"),
        count_distinct(entity_col).alias("entities"),
        F.min(start_col).alias("first_date"),
        F.max(end_col).alias("last_date"),
    )


def operational_extents(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the :func:`extent` of each operational table, labelled by ``table_name``."""
    return union_all(
        extent(tables[name], *columns).select(lit(name).alias("table_name"), "*")
        for name, columns in _EXTENT_COLUMNS.items()
    )


def log_extent(log: logging.Logger, label: str, df: DataFrame, entity_col: str) -> None:
    """Log the :func:`extent` of a job's output. Unparseable dates are ignored."""
    parsed_df = df.withColumn("date", col("date").try_cast("date"))
    row_count, entity_count, first_date, last_date = extent(
        parsed_df, entity_col
    ).collect()[0]
    log.info(
        "%s: %d rows, %d values of %s, %s to %s",
        label,
        row_count,
        entity_count,
        entity_col,
        first_date,
        last_date,
    )


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row with ``total_rows`` and a ``null_<column>`` count for each column."""
    null_count_exprs = [
        count_if(isnull(name)).alias(f"null_{name}") for name in columns
    ]
    return df.agg(count("*").alias("total_rows"), *null_count_exprs)


def column_profiles(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row, null and exact distinct counts for every column of every table.

    Multiple ``count_distinct`` calls in one aggregation would copy each full row once per column.
    Instead, columns of the same data type are unpivoted into narrow (column index, value) rows.
    """
    spark = next(iter(tables.values())).sparkSession
    columns, dfs_by_type = [], defaultdict(list)
    for table, df in tables.items():
        pairs_by_type = defaultdict(list)
        for name, dtype in df.dtypes:
            pairs_by_type[dtype].append(f"{len(columns)}, `{name}`")
            columns.append((len(columns), table, name))
        for dtype, pairs in pairs_by_type.items():
            stack_expr = f"stack({len(pairs)}, {', '.join(pairs)}) AS (number, value)"
            dfs_by_type[dtype].append(df.selectExpr(stack_expr))

    value_counts_df = union_all(
        union_all(dfs)
        .groupBy("number", "value")
        .count()
        .select("number", "count", isnull("value").alias("is_null"))
        for dfs in dfs_by_type.values()
    )
    metrics = {
        "row_count": F.sum("count"),
        "null_count": F.sum(when(col("is_null"), col("count"))),
        "distinct_count": count_if(~col("is_null")),
    }
    stats_df = value_counts_df.groupBy("number").agg(
        *(expr.alias(name) for name, expr in metrics.items())
    )
    columns_df = local_frame(
        spark, columns, "number int, table_name string, column_name string"
    )
    return columns_df.join(broadcast(stats_df), "number", "left").select(
        "table_name",
        "column_name",
        *(zero_if_null(name).alias(name) for name in metrics),
    )


def null_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the nulls in the key columns of the country table."""
    return null_counts(read_country_reports(spark, source_dir), KEY_COLUMNS)


def operational_table_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the row counts, entity counts and date ranges of the three operational tables."""
    return operational_extents(read_operational_sources(spark, source_dir))
