"""Test helpers for building small source tables and comparing results."""

from __future__ import annotations

import io
import math
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime, time, timedelta
from operator import itemgetter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from epipanel.definitions import build_sql_query
from epipanel.sources.schemas import COUNTRY_COLUMNS, SOURCE_TABLES

FIRST_DAY = date(2021, 1, 4)
FETCHED_AT = datetime(2023, 2, 1)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_ARROW_TYPES[SOURCE_TABLES["global_changes"]["new_row"]] = pa.struct(
    {name: _ARROW_TYPES[dtype] for name, dtype in COUNTRY_COLUMNS.items()}
)
_SPARK_TYPE_NAMES = {"VARCHAR": "string", "INTEGER": "int"}


def day(number: int) -> date:
    """Return the date ``number`` days after ``FIRST_DAY``, which is a Monday."""
    return FIRST_DAY + timedelta(number)


def _make_date_fields(number: int) -> dict:
    return {
        "date": day(number),
        "created_at": datetime.combine(day(number + 1), time(6)),
    }


def make_country_report(location: str, number: int, **overrides) -> dict:
    """Build a row for the country table."""
    return {
        "location": location,
        "continent": "Europe",
        **_make_date_fields(number),
        **overrides,
    }


def make_state_report(state: str, number: int, **overrides) -> dict:
    """Build a row for the state table."""
    return {"state": state, **_make_date_fields(number), **overrides}


def make_feed_line(**overrides) -> dict:
    """Build a country feed record from valid defaults and any ``overrides``."""
    return {
        "country": "Aland",
        "continent": "Europe",
        "date": "2021-01-04",
        **overrides,
    }


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    """Write one Parquet file for a source table. Missing IDs default to the 1-based row number."""
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in SOURCE_TABLES[name].items()}
    )
    records = [
        {schema.names[0]: n, "fetched_at": FETCHED_AT, **row}
        for n, row in enumerate(rows, 1)
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_sources(source_dir: Path, **tables: list[dict]) -> str:
    """Write all source tables, leaving unspecified tables empty."""
    for name in SOURCE_TABLES:
        write_table(source_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(source_dir)


def connect_duckdb(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each source table in ``source_dir``."""
    connection = duckdb.connect()
    for name in SOURCE_TABLES:
        path = Path(source_dir, f"{name}.parquet")
        if path.exists():
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(name)
    return connection


def run_reference_sql(name: str, source_dir: str) -> list[dict]:
    """Run the named reference query in DuckDB and return its rows as dicts."""
    result = connect_duckdb(source_dir).execute(build_sql_query(name))
    column_names = [column[0] for column in result.description]
    return [dict(zip(column_names, row, strict=True)) for row in result.fetchall()]


def _sort_key(row):
    non_float_keys = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_keys, [value for value in row if isinstance(value, float)]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, allowing for floating-point summation error."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected, strict=True):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"


def assert_matches_reference_sql(df, name: str, source_dir: str) -> None:
    """Assert that the DataFrame's columns, types and rows match the named reference query."""
    expected = connect_duckdb(source_dir).execute(build_sql_query(name))
    expected_dtypes = [
        (column, _SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower()))
        for column, dtype, *_ in expected.description
    ]
    assert df.dtypes == expected_dtypes, f"{df.dtypes} is not {expected_dtypes}"
    assert_same_rows(df.collect(), expected.fetchall())


def values(df, *columns: str, by: str | None = None):
    """Collect column values as a sorted list, or as a dict keyed on the ``by`` column if given."""
    rows = df.collect()
    selected = list(map(itemgetter(*columns), rows))
    if by is None:
        return sorted(selected)
    values_by_key = {row[by]: value for row, value in zip(rows, selected, strict=True)}
    assert len(values_by_key) == len(rows), f"{by} is not unique"
    return values_by_key


@contextmanager
def only_readable(warehouse, *months: str):
    """Temporarily corrupt files outside the given month partitions so that reading them fails."""
    files = Path(warehouse.root.removeprefix("file:")).rglob("_month=*/*.parquet")
    backups = {
        file: file.read_bytes()
        for file in files
        if file.parent.name[7:14] not in months
    }
    assert backups
    for file, content in backups.items():
        file.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for file, content in backups.items():
            file.write_bytes(content)


def get_physical_plan(df) -> str:
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


@contextmanager
def setting(spark, name: str, value):
    """Temporarily set a Spark config. Use only for keys the session leaves at their default."""
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)
