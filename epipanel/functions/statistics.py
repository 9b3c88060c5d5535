"""Bivariate aggregates over non-null pairs. Undefined results return null instead of raising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, covar_pop, sqrt, try_divide, var_pop, when

MIN_OBSERVATIONS = 3


def _has_variance(column: Column | str) -> Column:
    return (count(column) >= MIN_OBSERVATIONS) & (F.min(column) < F.max(column))


def pearson(x: Column | str, y: Column | str) -> Column:
    """Compute the Pearson correlation; null if there are too few pairs or x or y is constant.

    The built-in ``corr`` raises an error on a constant column in ANSI mode.
    """
    coefficient = try_divide(covar_pop(x, y), sqrt(var_pop(x)) * sqrt(var_pop(y)))
    clamped = (
        when(coefficient > 1, 1.0).when(coefficient < -1, -1.0).otherwise(coefficient)
    )
    return when(_has_variance(x) & _has_variance(y), clamped)


def slope(x: Column | str, y: Column | str) -> Column:
    """Compute the least-squares slope of y on x; null with too few pairs or a constant x."""
    return when(_has_variance(x), try_divide(covar_pop(x, y), var_pop(x)))
