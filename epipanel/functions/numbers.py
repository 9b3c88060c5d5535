"""Arithmetic expressions that avoid floating-point rounding errors.

Published figures are rounded half away from zero. A quotient such as 1.005 has no exact double
representation, so rounding the double would break ties up or down depending on how it was computed.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    col,
    get,
    greatest,
    lit,
    rint,
    try_divide,
    try_sum,
    when,
)

MILLION = 1_000_000

_LARGEST_EXACT_DOUBLE = float(2**53)
_SAFE_BIGINT = float(2**62)
_FLOAT_NOISE = 1e-14
_FRACTION = "decimal(36,22)"
_LARGEST_FRACTION = 1e13


def as_column(value: Column | str | int | float) -> Column:
    """Convert a column name or number to a Column; return an existing Column unchanged."""
    if isinstance(value, Column):
        return value
    return col(value) if isinstance(value, str) else lit(value)


def wide(value: Column | str | int) -> Column:
    """Cast an integer to ``decimal(38,0)`` for products that would overflow a bigint."""
    return as_column(value).cast("decimal(38,0)")


def to_integer_units(value: Column | str, scale_factor: int) -> Column:
    """Convert a double known to be a multiple of ``1 / scale_factor`` to a scaled integer."""
    return wide(rint(as_column(value) * scale_factor))


def round_count_ratio(
    numerator: Column | str, denominator: Column | int, digits: int, scale: int = 1
) -> Column:
    """Compute :func:`round_ratio` much faster for small integers such as row counts.

    Below 2**52, a single double division yields a rounding tie if and only if the exact quotient
    is a tie.
    """
    multiplier = float(10**digits)
    return (
        F.round(
            try_divide(as_column(numerator) * (scale * multiplier), lit(denominator))
        )
        / multiplier
    )


def round_ratio(
    numerator: Column | str,
    denominator: Column | str | int,
    digits: int,
    scale: int = 1,
) -> Column:
    """Round ``scale * numerator / denominator`` exactly for integer inputs; null if undefined."""
    numerator = as_column(numerator)
    denominator = as_column(denominator)
    # Truncating the quotient after one extra digit preserves enough precision to round correctly.
    multiplier = 10 ** (digits + 1)
    factor = scale * multiplier
    dividend = numerator * float(factor)
    # Decimals are far slower than bigints, so use them only for rows that could overflow.
    truncated = when(
        F.abs(dividend) < _SAFE_BIGINT,
        call_function("div", numerator.cast("bigint") * factor, denominator),
    ).otherwise(call_function("div", wide(numerator) * factor, denominator))
    estimate = try_divide(dividend, denominator)
    exact = when(F.abs(estimate) < _LARGEST_EXACT_DOUBLE, F.round(truncated, -1))
    return exact.otherwise(estimate) / float(multiplier)


def _round_double(value: Column, digits: int) -> Column:
    # Small negative values round to -0.0; adding zero normalises that to 0.0.
    return rint(value * float(10**digits)) / float(10**digits) + 0.0


def _round_decimal_mean(total: Column, count: Column, digits: int) -> Column:
    truncated = call_function("div", total, count * lit(Decimal(1).scaleb(-digits - 1)))
    return F.round(truncated, -1) / float(10 ** (digits + 1))


def rounded_mean(value: Column | str, digits: int) -> Column:
    """Aggregate doubles to an exactly rounded mean using decimal arithmetic.

    Values too large to sum as decimals have little fractional precision and are summed as doubles.
    """
    value = as_column(value)
    exact = _round_decimal_mean(
        try_sum(value.try_cast(_FRACTION)), F.count(value), digits
    )
    fits_decimal = F.max(F.abs(value)) < _LARGEST_FRACTION
    return coalesce(when(fits_decimal, exact), _round_double(avg(value), digits))


def rounded_array_mean(values: Column, max_length: int, digits: int) -> Column:
    """Compute :func:`rounded_mean` over an array of up to ``max_length`` values.

    The slower decimal arithmetic is used only when the mean is close to a rounding tie.
    """
    items = [zero_if_null(get(values, index)) for index in range(max_length)]
    count = sum(
        get(values, index).isNotNull().cast("int") for index in range(max_length)
    )
    mean = try_divide(sum(items), count)
    abs_sum = sum(map(F.abs, items))
    scaled_mean = mean * float(10**digits)
    is_near_tie = 0.5 - F.abs(scaled_mean - rint(scaled_mean)) <= abs_sum * (
        _FLOAT_NOISE * 10**digits
    )
    total = reduce(
        lambda acc, x: (acc + x).cast(_FRACTION),
        (item.cast(_FRACTION) for item in items),
    )
    exact = when(
        is_near_tie & (abs_sum < _LARGEST_FRACTION),
        _round_decimal_mean(total, count, digits),
    )
    return exact.otherwise(_round_double(mean, digits))


def mean_of_rounded(value: Column | str, value_digits: int, digits: int) -> Column:
    """Aggregate values with ``value_digits`` decimal places to an exactly rounded mean."""
    scale_factor = 10**value_digits
    total = F.sum(rint(as_column(value) * scale_factor))
    rescale_divisor = 10 ** (value_digits - digits)
    return round_count_ratio(total, F.count(value) * rescale_divisor, 0) / float(
        10**digits
    )


def fatality_rate(deaths: Column | str, cases: Column | str) -> Column:
    """Return deaths per 100 cases to four decimal places; null unless ``cases`` is positive."""
    return when(as_column(cases) > 0, round_ratio(deaths, cases, 4, scale=100))


def per_million(count: Column | str, population: Column | str) -> Column:
    """Return the unrounded count per million people; null unless ``population`` is positive."""
    return as_column(count) * float(MILLION) / null_unless_positive(population)


def zero_if_null(value: Column | str) -> Column:
    """Replace nulls with 0."""
    return coalesce(value, lit(0))


def floor_at_zero(value: Column | str) -> Column:
    """Replace nulls and negative values with 0."""
    return greatest(value, lit(0))


def clip_negative(value: Column | str) -> Column:
    """Replace negative values with 0. Unlike :func:`floor_at_zero`, this preserves nulls."""
    return when(as_column(value) < 0, 0).otherwise(as_column(value))


def null_unless_positive(value: Column | str) -> Column:
    """Replace non-positive values with null so the result is safe to use as a divisor."""
    return when(as_column(value) > 0, as_column(value))
