"""Query plan tests for performance at scale: few shuffles, pruned scans and no Python UDFs."""

from __future__ import annotations

import re

import pytest

from epipanel.analysis import lookups, reporting, timing
from epipanel.incremental.history import attribute_versions
from epipanel.ingest.country_feed import parse_valid_lines
from epipanel.ingest.summary import read_operational_sources
from epipanel.learning.features import monthly_features
from epipanel.models import daily, staging, waves
from epipanel.plans.build import views_to_test
from epipanel.plans.models import VIEW_MODELS
from epipanel.sources.tables import read_source
from tests.support import get_physical_plan


def count_shuffles(df) -> int:
    return len(re.findall(r"\bExchange ", get_physical_plan(df)))


def get_scanned_columns(df) -> list[set[str]]:
    scans = re.findall(r"FileScan parquet \[(.*?)\]", get_physical_plan(df))
    return [set(re.findall(r"(\w+)#", columns)) for columns in scans]


@pytest.fixture
def staged(spark, awkward_dir):
    return staging.read_staged_countries(spark, awkward_dir)


@pytest.mark.parametrize(
    "model",
    [
        daily.enrich_country_reports,
        daily.map_spread,
        waves.wave_milestones,
    ],
)
def test_daily_rows_are_scanned_and_shuffled_once(staged, model):
    assert count_shuffles(model(staged)) == len(get_scanned_columns(model(staged))) == 1


@pytest.mark.parametrize(
    "analysis",
    [
        attribute_versions,
        monthly_features,
        reporting.fill_calendar,
        timing.country_waves,
    ],
)
def test_per_country_analysis_reuses_deduplication_shuffle(
    spark, awkward_dir, analysis
):
    assert count_shuffles(analysis(staging.read_country_days(spark, awkward_dir))) == 1


def test_splitting_skewed_country_adds_no_report_scan_or_shuffle(staged, tiny_tasks):
    enriched_df = daily.enrich_country_reports(staged)
    assert "_slice" in get_physical_plan(enriched_df)
    assert count_shuffles(enriched_df) == 1
    assert (
        sum("location" in columns for columns in get_scanned_columns(enriched_df)) == 1
    )


def test_unused_columns_are_pruned(staged):
    required_columns = {"id", "location", "continent", "date", "new_cases"}
    assert get_scanned_columns(waves.wave_milestones(staged)) == [required_columns]


def test_filters_are_pushed_down_to_file_scans(spark, staged, awkward_dir):
    assert "GreaterThanOrEqual(date,2020-01-01)" in get_physical_plan(staged)
    plan = get_physical_plan(lookups.latest_reports_of_location(spark, awkward_dir))
    assert "EqualTo(location,Orvandia)" in plan and "TakeOrderedAndProject" in plan


def test_latest_reports_apply_window_group_limit_before_shuffle(spark, awkward_dir):
    plan = get_physical_plan(lookups.latest_reports_per_location(spark, awkward_dir))
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan)


def test_feed_parsing_uses_no_shuffle_or_python_udf(spark, awkward_dir):
    parsed_df = parse_valid_lines(read_source(spark, awkward_dir, "global_feed"))
    assert count_shuffles(parsed_df) == 0
    assert "Python" not in get_physical_plan(parsed_df)


def test_view_checks_need_no_sampling_job_or_window(spark, awkward_dir, tiny_tasks):
    sources = read_operational_sources(spark, awkward_dir)
    status_tracker = spark.sparkContext.statusTracker()
    initial_job_ids = set(status_tracker.getJobIdsForGroup())
    views = views_to_test(sources)
    for model in VIEW_MODELS:
        checked_df = views[model.name].select(*{check.column for check in model.checks})
        assert "Window" not in get_physical_plan(checked_df)
    assert set(status_tracker.getJobIdsForGroup()) <= initial_job_ids
