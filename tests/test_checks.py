"""Test that each data quality check detects violations and that nulls fail only ``not_null``."""

from __future__ import annotations

from epipanel.operators.frames import local_frame
from epipanel.quality import checks

ALL_CHECK_TYPES = [
    checks.not_null("code"),
    checks.unique("code"),
    checks.accepted_values("code", ["a"]),
    checks.relationships("code", "parents", "known"),
    checks.non_negative("amount"),
    checks.satisfies("amount", "even", lambda amount: amount % 2 == 0),
]


def get_check_results(spark, rows) -> dict[str, tuple]:
    tables = {
        "children": local_frame(spark, rows, "code string, amount int"),
        "parents": local_frame(
            spark, [("a",), ("a",), ("",), ("z",), (None,)], "known string"
        ),
    }
    results = checks.run_checks(tables, {"children": ALL_CHECK_TYPES, "parents": []})
    return {
        result.test: (result.rows_checked, result.failures, result.passed)
        for result in results
    }


def test_failures_are_counted_per_check(spark):
    rows = [("a", 0), ("a", -1), ("A", -2), ("A", 2), ("A", 2), ("", 4), (None, None)]
    assert get_check_results(spark, rows) == {
        "not_null": (7, 1, False),
        "unique": (7, 2, False),
        "accepted_values": (7, 2, False),
        "relationships": (7, 3, False),
        "non_negative": (7, 2, False),
        "even": (7, 1, False),
    }


def test_nulls_fail_only_the_not_null_check(spark):
    results = get_check_results(spark, [("a", 0), (None, None), (None, None)])
    assert results.pop("not_null") == (3, 2, False)
    assert set(results.values()) == {(3, 0, True)}


def test_empty_table_passes_all_checks(spark):
    assert get_check_results(spark, []) == {
        check.test: (0, 0, True) for check in ALL_CHECK_TYPES
    }
