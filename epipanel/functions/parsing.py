"""Strict parsers for numeric and date strings. Invalid input returns null.

Spark's casts alone are both too lenient (``inf``, ``1d``, ``2021-1-5``) and too strict
(``12.0`` as a bigint) for downloaded data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, expr, when

_NUMBER = r"^ *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
_PLAIN_INTEGER = r"^ *+[+-]?+[0-9]{1,18}+(?:\.0*+)?+ *+\z"
_ISO_DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_COMPACT_DATE = r"^(?!0000)[0-9]{8}\z"


def parse_double(column: str) -> Column:
    """Parse a finite decimal number with optional sign, exponent and surrounding spaces."""
    value_sql = f"if(`{column}` RLIKE r'{_NUMBER}', double(`{column}`), NULL)"
    # Infinity times zero is NaN, which nanvl turns into null.
    return expr(f"nanvl({value_sql} + {value_sql} * 0, NULL)")


def parse_whole(column: str) -> Column:
    """Parse an integer value that fits a bigint, such as ``12``, ``12.0`` or ``2.1e1``.

    A value is an integer if rounding it drops only zeros. Checking it as a double would lose
    precision on large counts and incorrectly accept values very close to an integer.
    """
    rounded_sql = "try_cast(try_cast(numeral AS decimal(38, 0)) AS bigint)"
    nonzero_digits_sql = "regexp_replace(numeral, '[eE].*|[^1-9]', '')"
    # Handle rare formats in a lambda to exclude them from codegen. Otherwise, the generated code
    # for a full row would be too large for the JVM to optimise.
    return expr(f"""
        CASE
            WHEN `{column}` RLIKE r'{_PLAIN_INTEGER}' THEN bigint(substring_index(`{column}`, '.', 1))
            WHEN `{column}` RLIKE r'{_NUMBER}' THEN transform(array(`{column}`), numeral -> CASE
                WHEN {nonzero_digits_sql} = '' THEN 0
                WHEN abs(double(numeral)) NOT BETWEEN 1 AND 1e19 THEN NULL
                WHEN {nonzero_digits_sql} = translate(string({rounded_sql}), '-0', '') THEN {rounded_sql}
            END)[0]
        END
    """)


def parse_measure(column: str, data_type: str) -> Column:
    """Parse a measure as the given SQL type, either ``bigint`` or ``double``."""
    return {"bigint": parse_whole, "double": parse_double}[data_type](column)


def parse_iso_date(text: Column) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format."""
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def parse_compact_date(text: Column) -> Column:
    """Parse a valid date in strict ``yyyyMMdd`` format."""
    iso_text = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(text.rlike(_COMPACT_DATE), iso_text.try_cast("date"))
