"""Declarative column checks. All checks run in a single query that scans each table once.

Null values fail only the :func:`not_null` check.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, lit, stack, when

from epipanel.operators.frames import local_frame, union_all


@dataclass(frozen=True)
class Check:
    """A data quality check on one column.

    ``suspect`` maps candidate failures to strings and all other values to null. Candidates found
    in the ``parent`` (table, column) pass, and ``counts`` selects how the rest are counted.
    """

    column: str
    test: str
    suspect: Callable[[Column], Column]
    counts: Literal["rows", "values", "repeated_values"] = "rows"
    parent: tuple[str, str] | None = None


class CheckResult(NamedTuple):
    """The outcome of one check on one model."""

    model: str
    column_name: str
    test: str
    rows_checked: int
    failures: int
    passed: bool


_ROW_COUNT = "_row_count"
_RESULT_SCHEMA = (
    "model string, column_name string, test string, "
    "rows_checked bigint, failures bigint, passed boolean"
)


def satisfies(
    column: str, test_name: str, condition: Callable[[Column], Column]
) -> Check:
    """Build a check that counts rows where ``condition`` is false."""
    return Check(column, test_name, lambda value: when(~condition(value), ""))


def not_null(column: str) -> Check:
    """Build a check that counts rows with a null value."""
    return satisfies(column, "not_null", isnotnull)


def non_negative(column: str) -> Check:
    """Build a check that counts rows with a negative value."""
    return satisfies(column, "non_negative", lambda value: value >= 0)


def unique(column: str) -> Check:
    """Build a check that counts distinct values that occur more than once."""
    return Check(column, "unique", _as_text, "repeated_values")


def primary_key(column: str) -> tuple[Check, Check]:
    """Build the :func:`unique` and :func:`not_null` checks for a primary key."""
    return unique(column), not_null(column)


def accepted_values(column: str, accepted: Sequence[object]) -> Check:
    """Build a check that counts distinct values not in ``accepted``."""

    def get_invalid_value(value: Column) -> Column:
        return when(~value.isin(*accepted), _as_text(value))

    return Check(column, "accepted_values", get_invalid_value, "values")


def relationships(column: str, parent_table: str, parent_column: str) -> Check:
    """Build a referential integrity check that counts rows with no match in the parent table."""
    return Check(
        column, "relationships", _as_text, parent=(parent_table, parent_column)
    )


def _as_text(value: Column) -> Column:
    return value.cast("string")


def _unpivot_check_values(
    df: DataFrame, exprs: Mapping[int, Column], in_parent: bool
) -> DataFrame:
    """Unpivot ``exprs`` into one row per non-null value, tagged with its check ID."""
    stack_args = [
        arg for check_id, expr in exprs.items() for arg in (lit(check_id), expr)
    ]
    stacked = stack(lit(len(exprs)), *stack_args).alias("number", "value")
    return df.select(stacked, lit(in_parent).alias("in_parent")).filter(
        "value IS NOT NULL"
    )


def _count_unmatched_values(values_df: DataFrame) -> dict[int, Row]:
    """Count the rows, distinct values and duplicated values with no parent match, per check ID."""
    # Group child and parent values together to avoid a join that a hot key would skew.
    value_counts_df = values_df.groupBy("number", "value").agg(
        F.count("*").alias("seen"), F.max("in_parent").alias("in_parent")
    )
    check_counts_df = (
        value_counts_df.filter("NOT in_parent")
        .groupBy("number")
        .agg(
            F.sum("seen").alias("rows"),
            F.count("*").alias("values"),
            count_if(col("seen") > 1).alias("repeated_values"),
        )
    )
    return {row["number"]: row for row in check_counts_df.collect()}


def run_checks(
    tables: Mapping[str, DataFrame], checks: Mapping[str, Sequence[Check]]
) -> list[CheckResult]:
    """Run all ``checks`` for each named table, without stopping on failures."""
    # Get each table's row count from an extra check that every row fails.
    all_checks = [
        (name, check)
        for name, table_checks in checks.items()
        if table_checks
        for check in (
            Check(table_checks[0].column, _ROW_COUNT, lambda _: lit("")),
            *table_checks,
        )
    ]
    if not all_checks:
        return []

    candidates = defaultdict(dict)
    parent_keys = defaultdict(dict)
    for check_id, (name, check) in enumerate(all_checks):
        candidates[name][check_id] = check.suspect(col(check.column))
        if check.parent:
            table, column = check.parent
            parent_keys[table][check_id] = _as_text(col(column))
    value_dfs = [
        _unpivot_check_values(tables[name], exprs, False)
        for name, exprs in candidates.items()
    ]
    value_dfs += [
        _unpivot_check_values(tables[name], exprs, True)
        for name, exprs in parent_keys.items()
    ]
    counts_by_check = _count_unmatched_values(union_all(value_dfs))

    results, row_counts = [], {}
    for check_id, (name, check) in enumerate(all_checks):
        count = (
            counts_by_check[check_id][check.counts]
            if check_id in counts_by_check
            else 0
        )
        if check.test == _ROW_COUNT:
            row_counts[name] = count
        else:
            result = CheckResult(
                name, check.column, check.test, row_counts[name], count, not count
            )
            results.append(result)
    return results


def results_frame(spark: SparkSession, results: Sequence[CheckResult]) -> DataFrame:
    """Convert check results to a DataFrame."""
    return local_frame(spark, results, _RESULT_SCHEMA)
