"""Test the analysis queries on synthetic data with known results."""

from __future__ import annotations

import math

import pytest

from epipanel.analysis import comparisons, dashboards, leaders, reporting, timing
from tests.support import day, make_country_report, make_state_report, values


def make_weekly_reports(
    location: str, cases: list[int | None], **overrides
) -> list[dict]:
    """Build one report per Monday for a country with a population of one million."""
    return [
        make_country_report(
            location, 7 * week, new_cases=count, population=10**6, **overrides
        )
        for week, count in enumerate(cases)
    ]


def test_wave_requires_three_consecutive_high_incidence_weeks(spark, sources):
    rows = make_weekly_reports("Aland", [50, 70, 70, 49, 90, 90, None, 90, 60, 55, 50])
    waves_df = timing.wave_episodes(spark, sources(global_epidemiology=rows))
    assert values(
        waves_df, "first_week", "weeks", "peak_week", "new_cases", by="wave"
    ) == {
        1: (day(0), 3, day(7), 190),
        2: (day(49), 4, day(49), 255),
    }


def test_delayed_curve_has_positive_lag(spark, sources):
    curve = [week**2 % 23 for week in range(20)]
    rows = make_weekly_reports("Early", curve, continent="Asia") + make_weekly_reports(
        "Late", [0, 0, 0, *curve]
    )
    lags_df = timing.continent_wave_lag(spark, sources(global_epidemiology=rows))
    (best,) = lags_df.filter("is_best").collect()
    assert (best.continent_a, best.lag_weeks, best.correlation) == (
        "Asia",
        3,
        pytest.approx(1),
    )


def test_reporting_gaps_are_detected_and_forward_filled(spark, sources):
    rows = [
        make_country_report("Aland", 0, new_cases=6, total_cases=6),
        make_country_report("Aland", 2),
    ]
    rows.append(make_country_report("Aland", 3, new_cases=0, total_cases=5))
    source_dir = sources(global_epidemiology=rows)
    assert reporting.reporting_gaps(spark, source_dir).collect() == [
        ("Aland", day(1), day(2), 2)
    ]
    filled_df = reporting.calendar_filled_daily(spark, source_dir)
    assert values(
        filled_df, "reported", "total_cases", "new_cases_7day_avg", by="report_date"
    ) == {
        day(0): (True, 6, 6),
        day(1): (False, 6, 3),
        day(2): (True, 6, 2),
        day(3): (True, 5, 1.5),
    }


def test_rollup_counts_distinct_countries_across_quarters(spark, sources):
    rows = [
        make_country_report("Aland", 0),
        make_country_report("Aland", 100),
        make_country_report("Bland", 100),
    ]
    cube_df = dashboards.dashboard_rollup(spark, sources(global_epidemiology=rows))
    totals_df = cube_df.filter("continent IS NULL AND income_bucket IS NULL")
    assert values(totals_df, "countries", by="quarter") == {
        "2021-Q1": 1,
        "2021-Q2": 2,
        None: 2,
    }


def test_nulls_rank_last_by_deaths_and_first_by_fatality_rate(spark, sources):
    deaths = {"Bland": 5, "Aland": 5, "Unknown": None}
    rows = [
        make_country_report(name, 0, total_cases=100_001, total_deaths=n)
        for name, n in deaths.items()
    ]
    rows.append(make_country_report("Small", 0, total_cases=100_000, total_deaths=9))
    source_dir = sources(global_epidemiology=rows)
    by_deaths = values(
        leaders.top_locations_by_deaths(spark, source_dir), "location", by="place"
    )
    by_rate = values(
        leaders.top_locations_by_fatality(spark, source_dir), "location", by="place"
    )
    assert by_deaths == {1: "Small", 2: "Aland", 3: "Bland", 4: "Unknown"}
    assert by_rate == {1: "Unknown", 2: "Aland", 3: "Bland"}


def test_mann_whitney_z_score_for_non_overlapping_groups(spark, sources):
    rows = [
        make_country_report(
            str(n),
            0,
            continent="Asia" if n < 4 else "Europe",
            total_cases=100,
            total_deaths=n,
        )
        for n in range(10)
    ]
    result_df = comparisons.fatality_group_differences(
        spark, sources(global_epidemiology=rows)
    )
    # The Mann-Whitney U statistic is 0, with mean 4 * 6 / 2 and variance 4 * 6 * 11 / 12.
    z_score = 12 / math.sqrt(22)
    assert values(result_df, "z_score", "is_significant", by="label") == {
        "Asia": (pytest.approx(-z_score), True),
        "Europe": (pytest.approx(z_score), True),
        "Unknown": (None, False),
    }


def test_sustained_hospital_burden_outranks_higher_peak(spark, sources):
    patients_by_state = {"NY": [900, 1, 1, 1], "TX": [50, 50, 50, 50]}
    rows = [
        make_state_report(state, 7 * week, hospitalized_currently=count)
        for state, counts in patients_by_state.items()
        for week, count in enumerate(counts)
    ]
    burden_df = comparisons.state_hospital_burden(
        spark, sources(us_state_tracking=rows)
    )
    actual = values(
        burden_df, "weeks_in_top_tenth", "avg_share_with_more", by="state_code"
    )
    assert actual == {"NY": (1, 0.75), "TX": (3, 0.25)}


def test_event_study_aligns_each_country_on_its_threshold_date(spark, sources):
    rows = [
        make_country_report(
            name, event_day + offset, new_deaths=deaths, population=10**6
        )
        | {"people_vaccinated_per_hundred": vaccinated_pct}
        for name, event_day in [("Aland", 3), ("Bland", 200)]
        for offset, vaccinated_pct, deaths in [
            (-1, 49, 8),
            (0, 50, 4),
            (6, None, 2),
            (7, 10, 1),
        ]
    ]
    study_df = comparisons.vaccination_event_study(
        spark, sources(global_epidemiology=rows)
    )
    actual = values(study_df, "countries", "daily_deaths_per_million", by="week")
    assert actual == {-1: (2, 8), 0: (2, 3), 1: (2, 1)}
