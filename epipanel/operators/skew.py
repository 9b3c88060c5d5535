"""Detect skewed keys and prevent them from overloading a single task.

Non-skewed keys use the regular Spark plan. Only skewed keys incur the overhead of splitting.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from epipanel.operators.sizing import is_small, max_rows_per_task

# Any key outside the top MAX_SKEWED_KEYS holds less than 1 / MAX_SKEWED_KEYS of the rows.
MAX_SKEWED_KEYS = 10_000

_SAMPLES_PER_TASK = 200


def find_skewed_keys(df: DataFrame, key: str) -> dict[Any, int]:
    """Return the ``key`` values that exceed the per-task row limit, with estimated row counts.

    Counts are estimated from a small sample of the key column.
    """
    if is_small(df):
        return {}
    max_rows = max_rows_per_task(df.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_TASK / max_rows)
    skewed_keys_df = (
        df.select(key)
        .sample(fraction, seed=0)
        .groupBy(key)
        .agg(count("*").alias("_sampled"))
        .filter(col("_sampled") > max_rows * fraction)
        .orderBy(desc("_sampled"))
        .limit(MAX_SKEWED_KEYS)
    )
    return {
        value: math.ceil(sample_count / fraction)
        for value, sample_count in skewed_keys_df.collect()
    }


def null_safe_isin(key: str, values: Collection[Any]) -> Column:
    """Return whether the key is in ``values``, which may include null. The result is never null."""
    column = col(key)
    is_match = column.isin([value for value in values if value is not None])
    return (
        column.isNull() | is_match if None in values else column.isNotNull() & is_match
    )


def reduce_skewed_keys(
    df: DataFrame, key: str, reducer: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``reducer`` to the rows of skewed keys so that it is safe to partition by ``key``.

    ``reducer`` must preserve the columns and return a bounded number of rows per key, e.g. one per
    day. Other rows pass through unshuffled, so downstream steps must give the same result for
    reduced and unreduced rows.
    """
    skewed_keys = find_skewed_keys(df, key)
    if not skewed_keys:
        return df
    is_skewed = null_safe_isin(key, skewed_keys)
    return df.filter(~is_skewed).unionByName(reducer(df.filter(is_skewed)))


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    crowded: Mapping[Any, int] | None = None,
) -> DataFrame:
    """Inner or left join to a lookup table with few rows per key, salting any skewed keys.

    Rows of a skewed key are spread across tasks by row hash, and the matching lookup rows are
    replicated for each salt. Pass ``crowded``, a mapping of skewed keys to row counts, if sampling
    ``df`` would be expensive.
    """
    crowded = find_skewed_keys(df, key) if crowded is None else crowded
    if not crowded:
        return df.join(lookup_df, key, how)
    max_salts = math.ceil(max(crowded.values()) / max_rows_per_task(df.sparkSession))
    num_salts = when(null_safe_isin(key, crowded), max_salts).otherwise(1)
    salted_df = df.withColumn(
        "_salt", pmod(F.hash(struct("*").cast("string")), num_salts)
    )
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Broadcast join a materialized ``lookup_df`` if it is small; otherwise use :func:`salted_join`."""
    if is_small(lookup_df):
        return df.join(broadcast(lookup_df), key, how)
    return salted_join(df, lookup_df, key, how)
