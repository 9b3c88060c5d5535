"""Utilities for building and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, unix_date
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from epipanel.functions.dates import month_start


def local_frame(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from literal rows, with a size known to the query planner."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All inputs must have the same columns."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def distinct_months(df: DataFrame, date_col: str) -> list[int]:
    """Collect the distinct months in ``date_col``, each as the ``unix_date`` of its first day."""
    return [
        month
        for (month,) in df.select(unix_date(month_start(date_col))).distinct().collect()
    ]


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column for use in a filter or join, blocking predicate pushdown.

    Pushdown would inline the expression into the filter or join condition. Spark cannot inline
    through a generator, so the value is wrapped in a single-element array and exploded.
    """
    return df.withColumn(name, explode(array(expr)))
