"""Skew-tolerant trailing windows over a fixed number of preceding rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import array, avg, col, expr, lag, struct, when

from epipanel.functions.numbers import rounded_array_mean
from epipanel.operators.ranges import sample_bounds
from epipanel.operators.skew import find_skewed_keys, null_safe_isin


@dataclass(frozen=True)
class TrailingMetric:
    """A metric over the current row and up to ``reach`` preceding rows.

    ``over`` builds the window expression and ``then`` post-processes its result.
    """

    reach: int
    over: Callable[[WindowSpec], Column]
    then: Callable[[Column], Column] = lambda value: value


def trailing_mean(input_col: str, window_size: int) -> TrailingMetric:
    """Return the moving average of the last ``window_size`` rows, allowing partial windows."""
    lookback = window_size - 1
    return TrailingMetric(
        lookback, lambda window: avg(input_col).over(window.rowsBetween(-lookback, 0))
    )


def rounded_trailing_mean(
    input_col: str, window_size: int, digits: int
) -> TrailingMetric:
    """Return the :func:`trailing_mean` of decimal fractions, rounded based on its exact value."""

    def collect_values(window: WindowSpec) -> Column:
        return array(
            input_col,
            *(lag(input_col, offset).over(window) for offset in range(1, window_size)),
        )

    return TrailingMetric(
        window_size - 1,
        collect_values,
        lambda values: rounded_array_mean(values, window_size, digits),
    )


def row_difference(input_col: str) -> TrailingMetric:
    """Return the difference from the previous row, which is null for the first row."""
    return TrailingMetric(
        1, lambda window: col(input_col) - lag(input_col).over(window)
    )


def with_trailing(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    metrics: Mapping[str, TrailingMetric],
    markers: Mapping[str, Callable[[WindowSpec], Column]] | None = None,
    split: bool = True,
) -> DataFrame:
    """Add ``metrics``, partitioned by ``key`` and sorted by ``order``, which must be unique per key.

    The input is shuffled once. Skewed keys are split into slices that overlap by a few rows, so the
    results match those of a single window over the key.

    ``markers`` are extra columns for filtering the result before the next shuffle. Each receives
    an unbounded window over its slice. For a non-skewed key, the slice is all of its rows.

    Set ``split=False`` if the added columns will not be read. Spark then prunes the windows, and
    the skew detection scan is skipped.
    """
    skewed_keys = find_skewed_keys(df, key) if split else {}
    if skewed_keys:
        lookback = max(1, *(metric.reach for metric in metrics.values()))
        df = _assign_overlapping_slices(df, key, order, skewed_keys, lookback)
    window = Window.partitionBy([key, "_slice"] if skewed_keys else [key]).orderBy(
        *order
    )
    df = df.withColumns({name: metric.over(window) for name, metric in metrics.items()})
    df = df.withColumns(
        {name: metric.then(col(name)) for name, metric in metrics.items()}
    )
    if skewed_keys:
        df = df.filter(~col("_borrowed"))
    if markers:
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        df = df.withColumns(
            {name: marker(full_window) for name, marker in markers.items()}
        )
    return df.drop("_slice", "_borrowed")


def _assign_overlapping_slices(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    skewed_keys: Mapping[Any, int],
    lookback: int,
) -> DataFrame:
    """Add ``_slice`` and replicate at least the last ``lookback`` rows of each slice into the next."""
    is_skewed = null_safe_isin(key, skewed_keys)
    sort_key = struct(key, *order)
    row_count = sum(skewed_keys.values())
    bounds = sample_bounds(
        df.filter(is_skewed), {"place": sort_key}, row_count, margin=lookback
    )["place"]
    # Every second bound ends a slice. The preceding bound starts its overlap with the next slice.
    ranged_df = bounds.with_count_below(df, "_passed", when(is_skewed, sort_key))
    is_replica = expr("explode(if(_passed % 2 = 1, array(false, true), array(false)))")
    return (
        ranged_df.withColumn("_borrowed", is_replica)
        .withColumn("_slice", expr("shiftright(_passed, 1) + int(_borrowed)"))
        .drop("_passed")
    )
