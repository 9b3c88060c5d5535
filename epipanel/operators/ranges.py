"""Split a column's values into contiguous ranges of similar size.

``repartitionByRange`` samples new bounds on every run. Here the bounds are sampled once and
materialized, so range assignment is deterministic across passes and retries.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, get, lit, sort_array, when

from epipanel.operators.frames import with_column_no_pushdown
from epipanel.operators.sizing import max_rows_per_task
from epipanel.scratch import materialize

# These cap the number of ranges and the sample size. They never exclude rows from the result.
MAX_RANGES = 25_000
_MAX_SAMPLE_ROWS = 1_000_000

_RANGES_PER_CORE = 4
_MAX_SPLIT_FACTOR = 32
_SAMPLES_PER_RANGE = 256


@dataclass(frozen=True)
class RangeBounds:
    """An ascending array of at most ``capacity`` range bounds, shared by all rows."""

    values: Column
    capacity: int

    def with_count_below(
        self, df: DataFrame, output_col: str, value: Column
    ) -> DataFrame:
        """Add a column with the number of bounds less than ``value``, or 0 if it is null.

        The binary search is unrolled into one projection per step. A loop in a higher-order
        function would be interpreted and many times slower.
        """
        search_df = df.withColumns({"_sought": value, output_col: lit(0)})
        index = col(output_col)
        target = col("_sought")
        for power in reversed(range(self.capacity.bit_length())):
            step = 2**power
            is_smaller = get(self.values, index + (step - 1)) < target
            search_df = search_df.withColumn(
                output_col, when(is_smaller, index + step).otherwise(index)
            )
        # If inlined into a filter or join key, the expression would triple in size with every step.
        return with_column_no_pushdown(search_df.drop("_sought"), output_col, index)

    def with_range(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add a range ID column that increases with ``value``.

        Even IDs cover the values between bounds. Odd IDs hold a single value: a bound, or null,
        which sorts last. A very frequent value is sure to be a bound, so it gets its own range.
        """
        count_below = col(output_col)
        is_bound = get(self.values, count_below).eqNullSafe(value).cast("int")
        range_id = when(value.isNull(), 2 * self.capacity + 1).otherwise(
            2 * count_below + is_bound
        )
        return self.with_count_below(df, output_col, value).withColumn(
            output_col, range_id
        )


def is_single_value_range(range_id: Column) -> Column:
    """Return whether a range from :meth:`RangeBounds.with_range` covers only one value."""
    return range_id.bitwiseAND(1) == 1


def materialize_bounds(
    df: DataFrame, agg_exprs: Mapping[str, Column], capacity: int
) -> dict[str, RangeBounds]:
    """Evaluate sorted-array aggregates and materialize the first ``capacity`` values of each."""
    bounds_df = df.agg(
        *(F.slice(expr, 1, capacity).alias(name) for name, expr in agg_exprs.items())
    )
    materialized_df = materialize(bounds_df, "bounds")
    return {
        name: RangeBounds(materialized_df.select(name).scalar(), capacity)
        for name in agg_exprs
    }


def _number_of_ranges(spark: SparkSession, row_count: int) -> int:
    """Return the range count: one per full task, or up to ``_MAX_SPLIT_FACTOR`` to use idle cores."""
    num_tasks = row_count / max_rows_per_task(spark)
    target_parallelism = _RANGES_PER_CORE * spark.sparkContext.defaultParallelism
    return math.ceil(
        min(
            max(num_tasks, target_parallelism),
            _MAX_SPLIT_FACTOR * num_tasks,
            MAX_RANGES,
        )
    )


def sample_bounds(
    df: DataFrame, exprs: Mapping[str, Column], row_count: int, margin: int = 0
) -> dict[str, RangeBounds]:
    """For each expression, sample bounds that split about ``row_count`` rows into task-sized ranges.

    With a ``margin``, bounds come in pairs that are ``margin`` sampled rows apart. If the values
    are unique, at least that many rows fall in each pair's interval ``(lower, upper]``.
    """
    row_count = max(row_count, 1)
    num_ranges = _number_of_ranges(df.sparkSession, row_count)
    sample_size = min(num_ranges * _SAMPLES_PER_RANGE, _MAX_SAMPLE_ROWS, row_count)
    stride = max(sample_size // num_ranges, margin + 1)

    def select_bounds(name: str) -> Column:
        sorted_values = sort_array(collect_list(name))
        last = stride - 1
        return F.filter(
            sorted_values, lambda _, index: (index % stride).isin(last - margin, last)
        )

    columns = [expr.alias(name) for name, expr in exprs.items()]
    sample_df = df.sample(sample_size / row_count, seed=0).select(*columns)
    expected_bounds = (2 if margin else 1) * (sample_size // stride + 1)
    # The sample can be larger than requested, so allow 50% extra capacity.
    return materialize_bounds(
        sample_df,
        {name: select_bounds(name) for name in exprs},
        expected_bounds * 3 // 2,
    )
