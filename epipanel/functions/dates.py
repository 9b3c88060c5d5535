"""Column expressions for calendar periods and timezone-naive timestamps."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import date_format, expr, lit, trunc


def year_month(date_col: Column | str) -> Column:
    """Format a date as year and month, e.g. ``2021-07``."""
    return date_format(date_col, "yyyy-MM")


def year_quarter(date_col: Column | str) -> Column:
    """Format a date as year and quarter, e.g. ``2021-Q3``."""
    return date_format(date_col, "yyyy-'Q'Q")


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return trunc(date_col, "week")


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def is_in_days(column: str, epoch_days: Collection[int]) -> Column:
    """Check if a date is in ``epoch_days`` (``unix_date`` values). Supports predicate pushdown."""
    dates_sql = ", ".join(f"date_from_unix_date({day})" for day in sorted(epoch_days))
    return expr(f"{column} IN ({dates_sql})" if epoch_days else "false")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal to match the tables' timestamp type.

    Passing a datetime directly to ``lit`` would apply the system time zone.
    """
    return lit(timestamp.isoformat()).cast("timestamp_ntz")
