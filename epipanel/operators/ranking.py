"""Exact global ranks, row numbers and medians.

``Window.orderBy`` without a high-cardinality partition key sorts everything in one task. These
operators use it only after checking that the input fits in one task. Otherwise they rank within
value ranges and offset each rank by the row count of the lower ranges.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    greatest,
    lit,
    pmod,
    rank,
    struct,
    when,
)

from epipanel.operators.ranges import is_single_value_range, sample_bounds
from epipanel.operators.sizing import is_small
from epipanel.scratch import materialize, materialize_if_large


@dataclass(frozen=True)
class Rank:
    """Accessor for the rank struct column that :func:`with_ranks` adds for a measure."""

    name: str

    @property
    def below(self) -> Column:
        """The number of rows with a smaller value."""
        return col(f"{self.name}.below")

    @property
    def ties(self) -> Column:
        """The number of rows with the same value, including the current row."""
        return col(f"{self.name}.ties")

    @property
    def others(self) -> Column:
        """The percent rank denominator: the number of other rows, with a minimum of 1."""
        return greatest(col(f"{self.name}.total") - 1, lit(1))

    @property
    def percent(self) -> Column:
        """The fraction of other rows with a smaller value, as in SQL's ``percent_rank``."""
        return self.below / self.others

    @property
    def mean(self) -> Column:
        """The 1-based rank, with ties assigned their average rank."""
        return self.below + (self.ties + 1) / 2

    def median(self, value: Column) -> Column:
        """Return an aggregate expression for the exact median of the ranked value, ignoring nulls.

        Spark's ``median`` would collect all of a group's distinct values in one task.
        """
        non_null_count = col(f"{self.name}.known")
        is_middle = (2 * self.below <= non_null_count) & (
            non_null_count <= 2 * (self.below + self.ties)
        )
        middle_value = when(is_middle, value)
        return (F.min(middle_value) + F.max(middle_value)) / 2


def with_ranks(
    df: DataFrame,
    key: Sequence[str],
    measures: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Rank every row by each measure in ascending order, with nulls tied last.

    Each name in ``measures`` becomes a struct column that :class:`Rank` reads. Negate a measure to
    rank it descending. ``key`` uniquely identifies a row, and ``within`` partitions the ranking.
    """
    df = materialize_if_large(df, "unranked")
    if not is_small(df):
        return with_ranks_by_range(df, key, measures, within)

    def build_rank(value: Column) -> Column:
        window = Window.partitionBy(*within).orderBy(value.asc_nulls_last())
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        below = rank().over(window).cast("bigint") - 1
        ties = count("*").over(window) - below
        return _rank_struct(
            below, ties, count("*").over(full_window), count(value).over(full_window)
        )

    measures_df = df.withColumns(dict(measures))
    return measures_df.withColumns({name: build_rank(col(name)) for name in measures})


def with_ranks_by_range(
    df: DataFrame,
    key: Sequence[str],
    measures: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Compute :func:`with_ranks` for an input of any size, shuffling it once per measure.

    ``df`` is scanned more than once, so it should be read directly from storage.
    """
    bounds = sample_bounds(df, measures, df.count())
    ranged_df = df.withColumns(dict(measures))
    for name in measures:
        ranged_df = bounds[name].with_range(ranged_df, _range_column(name), col(name))
    all_offsets_df = materialize(
        _range_offsets(ranged_df, list(measures), within), "offsets"
    )
    ranked_df = ranged_df
    for name in measures:
        # All rows of a frequent value share a rank, so they can be salted across tasks.
        hash_bucket = pmod(F.hash(*key), lit(bounds[name].capacity))
        salt = when(
            is_single_value_range(col(_range_column(name))), hash_bucket
        ).otherwise(0)
        offsets_df = all_offsets_df.filter(col("_measure") == name)
        salted_keys_df = ranged_df.select(
            _range_partition_key(name, within).alias("_cell"), salt.alias("_salt")
        )
        offsets_df = (
            broadcast(offsets_df)
            if is_small(offsets_df)
            else salted_keys_df.distinct().join(offsets_df, "_cell")
        )
        ranked_df = _with_global_rank(
            ranked_df.withColumn("_salt", salt), name, within, offsets_df
        )
    return ranked_df


def _rank_struct(
    below: Column, ties: Column, total: Column, non_null_count: Column
) -> Column:
    return struct(
        below.alias("below"),
        ties.alias("ties"),
        total.alias("total"),
        non_null_count.alias("known"),
    )


def _range_column(measure: str) -> str:
    return f"_range_of_{measure}"


def _range_partition_key(measure: str, within: Sequence[str]) -> Column:
    return struct(*within, col(_range_column(measure)).alias("_range"))


def _range_offsets(
    ranged_df: DataFrame, measures: Sequence[str], within: Sequence[str]
) -> DataFrame:
    """Compute the row count, rank offset and group totals for each measure, group and range."""
    stack_args = ", ".join(
        f"'{name}', {_range_column(name)}, isnotnull({name})" for name in measures
    )
    counts_df = (
        ranged_df.selectExpr(
            *within,
            f"stack({len(measures)}, {stack_args}) AS (_measure, _range, _known)",
        )
        .groupBy("_measure", *within, "_range")
        .agg(count("*").alias("_size"), count_if("_known").alias("_known"))
    )
    # Partitions stay small: a group has at most two ranges per bound, and the bound count is capped.
    window = Window.partitionBy("_measure", *within).orderBy("_range")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts_df.select(
        "_measure",
        struct(*within, "_range").alias("_cell"),
        "_size",
        (F.sum("_size").over(window) - col("_size")).alias("_offset"),
        F.sum("_size").over(full_window).alias("_total"),
        F.sum("_known").over(full_window).alias("_known"),
    )


def _with_global_rank(
    ranged_df: DataFrame, measure: str, within: Sequence[str], offsets_df: DataFrame
) -> DataFrame:
    """Replace the measure with its global rank: its rank within its range plus the range offset.

    If ``offsets_df`` is too large to broadcast, it has one row per range and ``_salt`` value.
    """
    range_id = col(_range_column(measure))
    local_rank = col("_smaller")
    is_single_value = is_single_value_range(range_id)
    window = Window.partitionBy(range_id, *within, "_salt").orderBy(measure)
    count_exprs = {
        "_smaller": rank().over(window) - 1,
        "_not_greater": count("*").over(window),
    }
    ties = when(is_single_value, col("_size")).otherwise(
        col("_not_greater") - local_rank
    )
    global_rank = _rank_struct(
        col("_offset") + local_rank, ties, col("_total"), col("_known")
    )
    return (
        ranged_df.withColumns(count_exprs)
        .withColumn("_cell", _range_partition_key(measure, within))
        .join(
            offsets_df,
            [key for key in ("_cell", "_salt") if key in offsets_df.columns],
            "left",
        )
        .withColumn(measure, global_rank)
        .drop(_range_column(measure), "_salt", *count_exprs, *offsets_df.columns)
    )


def with_row_numbers(df: DataFrame, output_col: str, order: Sequence[str]) -> DataFrame:
    """Add consecutive 1-based row numbers to a materialized ``df``. ``order`` must be a unique key."""
    if is_small(df):
        return df.withColumn(
            output_col, F.row_number().over(Window.orderBy(*order)).cast("bigint")
        )
    ranked_df = with_ranks_by_range(df, order, {output_col: struct(*order)})
    return ranked_df.withColumn(output_col, Rank(output_col).below + 1)


def top_rows(df: DataFrame, order: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the first ``limit`` rows by ``order``, numbered in a leading ``place`` column."""
    row_number = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(limit).select(row_number.alias("place"), "*")
