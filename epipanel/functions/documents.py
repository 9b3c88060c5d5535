"""Parse complete CSV and JSON documents stored in a string column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    concat,
    exists,
    forall,
    from_json,
    get,
    isnotnull,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    startswith,
    substr,
    transform,
    when,
    xxhash64,
)

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_FIELD_AND_COMMA = '("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


def csv_lines(content: Column | str) -> Column:
    """Split file content into non-empty lines, removing the byte-order mark and line endings."""
    start = when(startswith(content, lit(_BYTE_ORDER_MARK)), 2).otherwise(1)
    text = replace(substr(content, start), lit("\r\n"), lit("\n"))
    return array_remove(split(text, "\n"), "")


def csv_first_line(content: Column | str) -> Column:
    """Return the first of :func:`csv_lines`, or an empty string, without splitting the file."""
    pattern = rf"^{_BYTE_ORDER_MARK}?+(?:\r?\n)*+([^\n]*?)(?:\r?\n|\z)"
    return regexp_extract(content, pattern, 1)


def csv_fields(line: Column) -> Column:
    """Split a line into unquoted fields. ``from_csv`` would need the field count in advance."""

    def unquote(field: Column) -> Column:
        is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
        inner = field.substr(lit(2), length(field) - 2)
        return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)

    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_AND_COMMA), 1)
    return when(line.contains('"'), transform(raw_fields, unquote)).otherwise(
        split(line, ",")
    )


def is_json_object_array(body: Column | str) -> Column:
    """Check whether the entire body is a single valid JSON array of objects.

    Spark stops parsing after the first JSON value and would miss trailing content. To detect it,
    the body is wrapped in an outer array with its own hash appended as a sentinel. The sentinel
    is the second element only if the body contains exactly one value.
    """
    sentinel = xxhash64(body).cast("string")
    wrapped = concat(lit("["), body, lit(',[{"seal":"'), sentinel, lit('"}]]'))
    parsed = from_json(wrapped, "array<array<struct<seal: string>>>", STRICT_JSON)

    def is_valid(outer: Column) -> Column:
        is_single_value = get(get(outer, 1), 0)["seal"].eqNullSafe(sentinel)
        return is_single_value & forall(get(outer, 0), isnotnull).eqNullSafe(True)

    # The one-element array lets both conditions share a single parse.
    return exists(array(parsed), is_valid)
