"""Tests for data quality audits and monitors, using hand-computed results.

The feed lines and CSV files are synthetic and deliberately malformed.
"""

from __future__ import annotations

from epipanel.quality import audits, consistency, downloads, monitors
from epipanel.sources.schemas import COUNTRY_COLUMNS
from tests.support import (
    day,
    make_feed_line,
    make_country_report,
    make_state_report,
    values,
)


def test_reports_first_rule_violation_per_field(spark, sources):
    invalid_line = make_feed_line(
        date="2021-1-4", new_cases="-1.5", new_deaths=" -2 ", median_age="inf"
    )
    valid_line = make_feed_line(
        total_cases="-3", population="2.1e1", gdp_per_capita=" ", median_age="7e30"
    )
    violations_df = downloads.feed_rule_violations(
        spark, sources(global_feed=[invalid_line, valid_line])
    )
    assert values(violations_df, "rule", "value", "blocks_load", by="column_name") == {
        "date": ("bad_date", "2021-1-4", True),
        "new_cases": ("not_whole", "-1.5", False),
        "new_deaths": ("negative", " -2 ", False),
        "median_age": ("not_a_number", "inf", False),
    }


def test_header_drift_treats_country_as_rename_only_if_location_is_missing(
    spark, sources
):
    columns = list(COUNTRY_COLUMNS)
    headers = [
        columns[::-1],
        ["country", *columns[1:]],
        ["country", *columns],
        columns[1:],
    ]
    files = [{"content": ",".join(header)} for header in headers]
    drift_df = downloads.csv_header_drift(spark, sources(global_files=files))
    assert values(drift_df, "column_name", "finding", by="file_id") == {
        2: ("country", "renamed"),
        3: ("country", "extra"),
        4: ("location", "missing"),
    }


def test_distinguishes_exact_duplicates_from_conflicting_versions(spark, sources):
    source_dir = sources(
        global_epidemiology=[
            make_country_report("Aland", 0, new_cases=cases)
            for cases in (0, None, None)
        ],
        us_state_tracking=[
            make_state_report("ny", 0),
            make_state_report("NY", 0),
            make_state_report("NY", 1),
        ],
    )
    duplicates_df = audits.repeated_day_report(spark, source_dir)
    assert values(duplicates_df, "row_count", "versions", by="entity") == {
        "Aland": (3, 2),
        "NY": (2, 1),
    }


def test_counter_decrease_is_measured_from_last_non_null_total(spark, sources):
    totals = [(0, 9), (1, 2), (1, None), (30, 7), (31, 7)]
    rows = [
        make_state_report("NY", day_offset, death=total) for day_offset, total in totals
    ]
    decreases_df = audits.cumulative_counter_audit(
        spark, sources(us_state_tracking=rows)
    )
    assert values(decreases_df, "date", "previous_date", "fall") == [
        (day(30), day(0), 2)
    ]


def test_seven_day_lag_is_not_stale(spark, sources):
    rows = [
        make_country_report("Stale", 0),
        make_country_report("Behind", 1),
        make_country_report("Fresh", 8),
    ]
    freshness_df = monitors.source_freshness(spark, sources(global_epidemiology=rows))
    assert values(freshness_df, "stale", by="days_behind") == {
        8: True,
        7: False,
        0: False,
    }


def test_load_exactly_at_drift_threshold_does_not_alert(spark, sources):
    def make_load(day_offset: int, row_count: int, null_count: int = 0) -> list[dict]:
        return [
            make_country_report(
                "Aland", day_offset, new_cases=None if n < null_count else 1
            )
            for n in range(row_count)
        ]

    rows = (
        make_load(0, 70)
        + make_load(7, 20, null_count=1)
        + make_load(100, 70)
        + make_load(107, 21, null_count=2)
    )
    drift_df = monitors.load_drift_monitor(spark, sources(global_epidemiology=rows))
    assert values(
        drift_df, "baseline_rows", "volume_alert", "null_alert", by="load_date"
    ) == {
        day(1): (None, False, False),
        day(8): (10, False, False),
        day(101): (None, False, False),
        day(108): (10, True, True),
    }


def test_name_variants_map_to_most_frequent_spelling(spark, sources):
    rows = [
        make_country_report(name, 0)
        for name in ("Åland", "Åland", "ÅLAND", "Åland ", "Aland")
    ]
    variants_df = consistency.location_name_variants(
        spark, sources(global_epidemiology=rows)
    )
    canonical_names = values(variants_df, "usual_spelling", by="location")
    assert canonical_names == {"ÅLAND": "Åland", "Åland ": "Åland"}


def test_counts_are_reconciled_only_between_consecutive_days(spark, sources):
    case_counts = [
        (0, 9, 10),
        (1, 5, 15),
        (2, 0, 12),
        (3, 4, 13),
        (5, 1, 99),
        (6, None, 100),
    ]
    rows = [
        make_country_report("Aland", n, new_cases=new, total_cases=total)
        for n, new, total in case_counts
    ]
    result_df = consistency.daily_count_reconciliation(
        spark, sources(global_epidemiology=rows)
    )
    assert result_df.collect() == [("Aland", "new_cases", 3, 1, 3)]


def test_reverted_revision_is_not_counted(spark, sources):
    rows = [make_country_report("Aland", 0, new_cases=cases) for cases in (5, 9, 5)]
    rows += [
        make_country_report("Aland", 1, new_cases=8),
        make_country_report("Aland", 4, date=day(1), new_cases=2),
    ]
    revisions_df = consistency.report_revisions(
        spark, sources(global_epidemiology=rows)
    )
    assert revisions_df.collect() == [("Aland", 2, 1, -6, 6, 3)]


def test_name_variants_include_unicode_casing_and_whitespace_differences(
    spark, sources
):
    expected = {"STRASSE": "Straße", "KIRAL": "Kıral", " New  Aland": "New Aland"}
    names = [*expected, *expected.values(), *expected.values(), "NewAland"]
    source_dir = sources(
        global_epidemiology=[make_country_report(name, 0) for name in names]
    )
    variants_df = consistency.location_name_variants(spark, source_dir)
    assert values(variants_df, "usual_spelling", by="location") == expected
