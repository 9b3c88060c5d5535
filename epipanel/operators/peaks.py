"""Compute maxima and exact distinct date counts per key without shuffling every row."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, expr, shiftright, unix_date


def _max_aggregates(source_cols: Mapping[str, str]) -> list[Column]:
    return [expr(f"max({source}) AS {name}") for name, source in source_cols.items()]


def _merge_max_aggregates(*names: str) -> list[Column]:
    return _max_aggregates({name: name for name in names})


def peaks_by_key(
    df: DataFrame,
    key: Sequence[str],
    peak_cols: Mapping[str, str],
    label_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per key with the maximum of each given column.

    ``peak_cols`` maps output names to numeric columns. ``label_cols`` are string columns with low
    cardinality per key, whose maxima keep the original names. They are used as grouping keys in the
    first aggregation, because ``max`` on a string would force a sort aggregate over all rows
    instead of a hash aggregate.
    """
    maxima = df.groupBy(*key, *label_cols).agg(*_max_aggregates(peak_cols))
    return (
        maxima.groupBy(*key).agg(*_merge_max_aggregates(*label_cols, *peak_cols))
        if label_cols
        else maxima
    )


def peaks_and_span(
    df: DataFrame,
    key: Sequence[str],
    date_col: str,
    peak_cols: Mapping[str, str],
    label_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute :func:`peaks_by_key` plus each key's first date, last date and distinct date count.

    ``count_distinct`` would shuffle one row per key and date. Instead, each 64-day block is packed
    into a bitmap in a single row.
    """
    blocks = df.groupBy(
        *key, *label_cols, shiftright(unix_date(date_col), 6).alias("_block")
    ).agg(
        *_max_aggregates(peak_cols),
        F.min(date_col).alias("first_reported_date"),
        F.max(date_col).alias("last_reported_date"),
        expr(f"bit_or(shiftleft(1L, unix_date({date_col}) & 63)) AS _days"),
    )
    merge_aggs = [
        *_merge_max_aggregates(*label_cols, *peak_cols, "last_reported_date"),
        F.min("first_reported_date").alias("first_reported_date"),
    ]
    if label_cols:
        by_block = blocks.repartition(*key).groupBy(*key, "_block")
        blocks = by_block.agg(*merge_aggs, bit_or("_days").alias("_days"))
    return blocks.groupBy(*key).agg(
        *merge_aggs, F.sum(bit_count("_days")).alias("days_with_data")
    )
