"""Unit tests for the models, using hand-computed results and cases on both sides of each boundary."""

from __future__ import annotations

from datetime import date

import pytest

from epipanel.models import daily, dimensions, outcomes, staging, states, waves
from tests.support import (
    assert_matches_reference_sql,
    day,
    make_country_report,
    make_state_report,
    values,
)


@pytest.fixture
def staged(spark, sources):
    return lambda rows: staging.read_staged_countries(
        spark, sources(global_epidemiology=rows)
    )


@pytest.fixture
def staged_states(spark, sources):
    return lambda rows: staging.read_staged_states(
        spark, sources(us_state_tracking=rows)
    )


def get_values_ordered_by_id(df, column: str) -> list:
    return [value for _, value in sorted(values(df, column, by="id").items())]


def make_reports_with_mean(country: str, day_offset: int, cases: int) -> list[dict]:
    """Build enough same-day reports for the trailing mean to equal ``cases``."""
    return [
        make_country_report(country, day_offset, new_cases=cases, population=2_000_000)
    ] * daily.MEAN_ROWS


def test_staging_view_excludes_aggregates_and_early_dates(spark, sources):
    rows = [
        make_country_report("Kept", 0, date=date(2020, 1, 1), continent=""),
        make_country_report("Early", 0, date=date(2019, 12, 31)),
        make_country_report("World", 0, continent=None),
    ]
    staging.stg_global_epidemiology(spark, sources(global_epidemiology=rows))
    assert values(spark.table("stg_global_epidemiology"), "country_name") == ["Kept"]


def test_trailing_mean_uses_row_based_window(staged):
    cases = [7, -3, None, 14, 7, 7, 7, 7]
    rows = [
        make_country_report("Aland", 3 * index, new_cases=count)
        for index, count in enumerate(cases)
    ]
    means = get_values_ordered_by_id(
        daily.enrich_country_reports(staged(rows)), "new_cases_7d_avg"
    )
    assert means == pytest.approx([7, 3.5, 7 / 3, 5.25, 5.6, 35 / 6, 6, 6])


def test_map_spread_keeps_negative_corrections(staged):
    rates = [1.01, None, -4.0]
    rows = [
        make_country_report("Aland", n, new_cases_per_million=rate)
        for n, rate in enumerate(rates)
    ]
    smoothed = get_values_ordered_by_id(
        daily.map_spread(staged(rows)), "new_cases_7d_avg_per_million"
    )
    assert smoothed == [1.01, 0.51, -1.0]


def test_daily_deltas_treat_null_total_as_zero(staged_states):
    totals = [("ny", 5), ("NY", None), ("Ny", 9)]
    rows = [
        make_state_report(code, n, positive=total)
        for n, (code, total) in enumerate(totals)
    ]
    enriched_df = daily.enrich_state_reports(staged_states(rows))
    assert get_values_ordered_by_id(enriched_df, "new_positive_tests") == [None, -5, 9]


def test_income_buckets(staged):
    expected = {
        3999.99: "Low income",
        4000: "Lower-middle",
        12999: "Lower-middle",
        13000: "Upper-middle",
        39999: "Upper-middle",
        40000: "High income",
        None: "Unknown",
    }
    rows = [
        make_country_report(str(income), 0, gdp_per_capita=income)
        for income in expected
    ]
    countries_df = dimensions.country_dimension(staged(rows))
    assert values(countries_df, "income_bucket", by="gdp_per_capita") == expected


def test_date_dimension(spark, empty_dir):
    calendar_df = dimensions.date_dimension(spark)
    assert_matches_reference_sql(calendar_df, "dim_date", empty_dir)
    days = values(calendar_df, "day_name", "is_weekend", "quarter", by="date_day")
    assert (len(days), max(days)) == (2556, date(2026, 12, 30))
    assert days[date(2020, 1, 5)] == ("Sunday", True, 1)


def test_continent_summary_weights_cfr_by_cases_and_counts_each_country_once(staged):
    rows = [
        make_country_report(
            "Small", 0, total_cases=100, total_deaths=10, continent="Asia"
        ),
        make_country_report("Small", 1, total_cases=90),
        make_country_report("Large", 0, total_cases=900, total_deaths=9),
    ]
    summary_df = outcomes.continent_summary(dimensions.country_profiles(staged(rows)))
    actual = values(summary_df, "num_countries", "continent_cfr_pct", by="continent")
    assert actual == {"Europe": (2, 1.9)}


def test_tied_peaks_resolve_to_earliest_date(staged):
    rows = [
        make_country_report("Tied", n, new_cases=cases)
        for n, cases in enumerate([4, 14, 9, 1])
    ]
    rows += [make_country_report("Spared", n, new_cases=0) for n in range(30)]
    peaks_df = waves.wave_peaks(waves.wave_milestones(staged(rows)))
    actual = values(peaks_df, "peak_date", "peak_new_cases_7d_avg", by="country_name")
    assert actual == {"Tied": (day(1), 9.0), "Spared": (day(0), 0.0)}


def test_response_speed_buckets(staged):
    rows = []
    for days in (0, 59, 60, 119, 120, 179, 180):
        rows += (
            make_reports_with_mean(str(days), -9, 5)
            + make_reports_with_mean(str(days), 0, 6)
            + make_reports_with_mean(str(days), days, 50)
        )
    reports_df = staged(rows)
    countries_df = dimensions.country_profiles(reports_df)
    speed_df = waves.wave_response_speed(
        waves.wave_milestones(reports_df), countries_df
    )
    fast, moderate, slow, very_slow = waves.RESPONSE_SPEEDS.labels
    expected = {
        59: fast,
        60: moderate,
        119: moderate,
        120: slow,
        179: slow,
        180: very_slow,
    }
    assert (
        values(speed_df, "response_speed_bucket", by="days_first_to_peak") == expected
    )


def test_early_growth_tier_uses_unrounded_multiplier(staged, tiny_tasks):
    rows = (
        make_reports_with_mean("Tenfold", 0, 6)
        + make_reports_with_mean("Tenfold", 13, 60)
        + make_reports_with_mean("Tenfold", 40, 90)
    )
    rows += make_reports_with_mean("Nearly", 0, 100) + make_reports_with_mean(
        "Nearly", 13, 996
    )
    rows += (
        make_reports_with_mean("Silent", 0, 6)
        + make_reports_with_mean("Silent", 12, 60)
        + make_reports_with_mean("Silent", 14, 60)
    )
    reports_df = staged(rows)
    countries_df = dimensions.country_profiles(reports_df)
    signals_df = waves.early_warning_signals(
        waves.wave_milestones(reports_df), countries_df
    )
    metric_columns = (
        "growth_multiplier_14d",
        "daily_growth_rate_pct",
        "peak_cases_per_million",
    )
    assert values(
        signals_df, *metric_columns, "initial_spread_tier", by="country_name"
    ) == {
        "Tenfold": (10.0, 19.38, 45.0, "Explosive (≥10x in 14 days)"),
        "Nearly": (10.0, 19.34, 498.0, "Rapid (5-10x in 14 days)"),
    }


def test_unmapped_state_codes_are_grouped_as_other_territories(staged_states):
    patients = {"ny": 1, "VT": 2, "DC": None, "PR": 5, "NY001": 8}
    rows = [
        make_state_report(code, 0, hospitalized_currently=n)
        for code, n in patients.items()
    ]
    regions_df = states.regional_summary(states.state_severity(staged_states(rows)))
    assert values(
        regions_df, "num_states", "avg_peak_hospitalized_per_state", by="region"
    ) == {
        "Northeast": (2, 2.0),
        "South": (1, None),
        "Other Territories": (2, 7.0),
    }


@pytest.fixture
def ladder(sources):
    """Five countries with increasing median age and deaths, and decreasing GDP and vaccination."""
    rows = [
        make_country_report(
            name,
            0,
            median_age=20 + n,
            gdp_per_capita=900 - n,
            total_cases=100,
            total_deaths=n,
        )
        | {"people_vaccinated_per_hundred": 40 - 10 * n or None}
        for n, name in enumerate("ABCDE")
    ]
    return sources(global_epidemiology=rows)
