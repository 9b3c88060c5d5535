"""Test column expressions against exact arithmetic and Python's built-in parsers.

All numeric strings, CSV lines and JSON bodies are synthetic, and many are intentionally
malformed.
"""

from __future__ import annotations

import csv
import io
import math
import re
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, struct, transform

from epipanel.functions import dates, documents, numbers, parsing, statistics
from epipanel.functions.labels import RangeLabels, surrogate_key
from epipanel.operators.frames import local_frame

BIGINT = range(-(2**63), 2**63)
bigints = st.integers(BIGINT.start, BIGINT.stop - 1)
batch_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def batches_of(element_strategy):
    """Return a strategy that generates a batch per example to amortize Spark job startup."""
    return st.lists(element_strategy, min_size=60, max_size=60)


def evaluate(spark, column, schema: str, rows) -> list:
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [row[0] for row in local_frame(spark, rows, schema).select(column).collect()]


def round_half_away_from_zero(value: Fraction, digits: int) -> float:
    units = math.floor(abs(value) * 10**digits + Fraction(1, 2))
    return float(Fraction(units if value > 0 else -units, 10**digits))


@batch_settings
@given(batches_of(st.tuples(bigints, bigints)))
@example(
    [(1, 3200), (-1, 3200), (1, -3200), (5, 0), (2**56 + 1, 128 * (2**56 + 1) // 2)]
)
@example([(10**15, 3200 * 10**15), (10**15, 3200 * 10**15 + 1), (BIGINT.start, -1)])
def test_round_ratio_matches_exact_arithmetic(spark, pairs):
    actual = evaluate(
        spark, numbers.round_ratio("a", "b", 4, scale=100), "a long, b long", pairs
    )
    for (a, b), ratio in zip(pairs, actual, strict=True):
        if b == 0:
            assert ratio is None
        else:
            assert math.isclose(
                ratio, round_half_away_from_zero(Fraction(100 * a, b), 4), rel_tol=1e-14
            )


def test_round_count_ratio_matches_exact_arithmetic(spark):
    pairs = [(a, b) for b in (16, 80, 400, 2000, 1999) for a in range(b + 1)]
    ratio = numbers.round_count_ratio("a", col("b"), 1, scale=100)
    expected = [round_half_away_from_zero(Fraction(100 * a, b), 1) for a, b in pairs]
    assert evaluate(spark, ratio, "a long, b long", pairs) == expected


def test_rounded_mean_uses_exact_decimal_value(spark):
    expected_means = {
        (1.005,): "1.01",
        (-2.675, None): "-2.68",
        (-0.001,): "0.0",
        (None,): "None",
        (0.04499999995,): "0.04",
        (1e9 + 0.015, -1e9, 0.0): "0.01",
        (0.1, 0.2, 0.014999999999999998): "0.1",
        (1e30, 1e30): "1e+30",
    }
    df = local_frame(
        spark, enumerate(map(list, expected_means)), "n int, xs array<double>"
    )
    array_means_df = df.select("n", numbers.rounded_array_mean(col("xs"), 3, 2))
    groups = df.selectExpr("n", "explode(xs) AS x").groupBy("n")
    for result_df in (array_means_df, groups.agg(numbers.rounded_mean("x", 2))):
        assert [str(mean) for _, mean in sorted(result_df.collect())] == list(
            expected_means.values()
        )


def test_extreme_exponent_returns_null_without_raising(spark):
    numeric_strings = [
        "1e2147483647",
        "-1e2147483647",
        "1e-2147483648",
        "0e2147483647",
        "9e18",
    ]
    actual = evaluate(spark, parsing.parse_whole("x"), "x string", numeric_strings)
    assert actual == [None, None, None, 0, 9 * 10**18]


def test_composite_keys_distinguish_nulls_and_field_boundaries(spark):
    key_parts = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("a-", "b"),
        ("a", "-b"),
        (None, None),
    ]
    keys = evaluate(spark, surrogate_key("x", "y"), "x string, y string", key_parts)
    assert len(set(keys) - {None}) == len(key_parts)


def test_mean_of_rounded_values_is_exact(spark):
    mean = numbers.mean_of_rounded("x", 2, 1)
    assert evaluate(spark, mean, "x double", [0.1, 0.6, None]) == [0.4]
    assert evaluate(spark, mean, "x double", [None]) == [None]


def test_fatality_rate_requires_positive_case_count(spark):
    pairs = [(3, 400), (3, 0), (3, -1), (3, None), (None, 400)]
    actual = evaluate(spark, numbers.fatality_rate("d", "c"), "d long, c long", pairs)
    assert actual == [0.75, None, None, None, None]


def test_clip_negative_preserves_null_and_floor_at_zero_fills_it(spark):
    counts = [-5, None, 12]
    assert evaluate(spark, numbers.clip_negative("x"), "x long", counts) == [
        0,
        None,
        12,
    ]
    assert evaluate(spark, numbers.floor_at_zero("x"), "x long", counts) == [0, 0, 12]


def test_range_label_lower_bounds_are_inclusive(spark):
    label = RangeLabels("low", {2: "middle", 5: "high"}, unknown="unknown").label(
        "x", per=3
    )
    actual = evaluate(spark, label, "x long", [5, 6, 14, 15, None])
    assert actual == ["low", "middle", "middle", "high", "unknown"]


def test_surrogate_key_is_md5_hex_digest(spark):
    actual = evaluate(spark, surrogate_key("x"), "x string", ["Spain"])
    assert actual == ["907eba32d950bfab68227fd7ea22999b"]


def test_date_periods_for_sunday_at_year_boundary(spark):
    periods = struct(
        dates.year_month("x"), dates.year_quarter("x"), dates.week_start("x")
    )
    actual = evaluate(spark, periods, "x date", [date(2021, 1, 3)])
    assert actual == [("2021-01", "2021-Q1", date(2020, 12, 28))]


def parse_number_exactly(text: str) -> tuple[float | None, int | None]:
    is_numeric = re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text, re.ASCII
    )
    if not is_numeric or math.isinf(float(text)):
        return None, None
    exact = Decimal(text)
    return float(text), (
        int(exact) if exact == int(exact) and int(exact) in BIGINT else None
    )


@batch_settings
@given(
    batches_of(
        st.from_regex(
            r" ?[+-]?[019]{0,20}\.?[05]{0,3}([eE][+-]?[0-9]{1,2})?", fullmatch=True
        )
    )
)
@example(
    [
        "12",
        "12.0",
        " 37 ",
        "+18",
        "2.1e1",
        "12.5",
        "5.",
        ".5",
        "7e30",
        "1e999",
        "1e-999",
    ]
)
@example(
    [
        "",
        " ",
        "NA",
        "NaN",
        "inf",
        "1,204",
        "1d",
        "0x1F",
        "\t4",
        "4\n",
        "١٢",
        "--1",
        "1e",
        ".",
    ]
)
@example(
    [str(2**63 - 1), str(2**63), str(-(2**63)), f"{2**53 + 1}.0", "1." + "0" * 40 + "1"]
)
@example(
    [
        "0e999",
        "-0.0",
        "0" * 50 + "7",
        "1" + "0" * 50 + "e-49",
        "0.0001e4",
        "9.5",
        "99.99e0",
    ]
)
def test_number_parsers_return_exact_value_or_null(spark, texts):
    parsed = struct(parsing.parse_double("x"), parsing.parse_whole("x"))
    assert evaluate(spark, parsed, "x string", texts) == [
        parse_number_exactly(text) for text in texts
    ]


def test_date_parsers_reject_invalid_dates_and_formats(spark):
    iso = [
        "2020-02-29",
        "2021-02-29",
        "2021-1-5",
        " 2021-01-05",
        "2021-01-05\n",
        "0000-01-01",
    ]
    compact = [
        "20200229",
        "20210132",
        "2021011",
        "2021-01-05",
        "20210105.0",
        "00000101",
    ]
    for parse, texts in [
        (parsing.parse_iso_date, iso),
        (parsing.parse_compact_date, compact),
    ]:
        actual = evaluate(spark, parse(col("x")), "x string", [*texts, None])
        assert actual == [date(2020, 2, 29)] + [None] * 6


@batch_settings
@given(batches_of(st.lists(st.text('a,"\\ é', max_size=5), min_size=1, max_size=5)))
def test_csv_fields_round_trip(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    fields = transform(documents.csv_lines("x"), documents.csv_fields)
    assert evaluate(spark, fields, "x string", [buffer.getvalue()]) == [records]


def test_csv_first_line_skips_empty_lines(spark):
    contents = ["\ufeff\r\n\na,b\r\n1,2", "a\rb", "\ufeff", "\n\ufeffa"]
    first_lines = evaluate(spark, documents.csv_first_line("x"), "x string", contents)
    lines = evaluate(spark, documents.csv_lines("x"), "x string", contents)
    assert first_lines == ["a,b", "a\rb", "", "\ufeffa"]
    assert lines == [["a,b", "1,2"], ["a\rb"], [], ["\ufeffa"]]


def test_json_validation_requires_single_complete_object_array(spark):
    valid = ["[]", " [{}]\n", '[{"a": [1, {"b": null}]}, {"seal": {"c": 1}}]']
    invalid = [None, "", "null", "{}", "[1]", "[null]", "[[]]", '[""]']
    invalid += ["[{}", "[{}] x", "[{}],[{}]"]
    invalid += [
        "[{}]]",
        "[{},]",
        "[{'a': 1}]",
        '[{"a": NaN}]',
        '[{"a": 01}]',
        '[{"a": "\n"}]',
    ]
    actual = evaluate(
        spark, documents.is_json_object_array("x"), "x string", valid + invalid
    )
    assert actual == [True] * len(valid) + [False] * len(invalid)


@pytest.mark.parametrize(
    ("points", "expected"),
    [
        ([(1.0, 5.0), (2.0, 3.0), (3.0, 1.0)], (-1.0, -2.0)),
        ([(1.0, 0.1), (2.0, 0.1), (3.0, 0.1)], (None, 0.0)),
        ([(0.1, 1.0), (0.1, 2.0), (0.1, 3.0)], (None, None)),
        ([(1.0, 1.0), (2.0, 2.0)], (None, None)),
    ],
)
def test_correlation_and_slope_are_null_where_undefined(spark, points, expected):
    stats = struct(statistics.pearson("x", "y"), statistics.slope("x", "y"))
    (actual,) = evaluate(spark, stats, "x double, y double", points)
    assert tuple(actual) == pytest.approx(expected)
