"""End-to-end pipeline tests: failed checks block publishing, and interrupted runs can resume."""

from __future__ import annotations

import pytest
from epipanel.plans import refresh
from epipanel.plans.build import build_all_models, gated_model_build
from epipanel.plans.dictionary import mart_data_dictionary
from epipanel.plans.models import MART_MODELS, MODELS
from epipanel.sources.warehouse import Warehouse
from tests.support import assert_matches_reference_sql, values


@pytest.fixture(scope="module")
def built(spark, awkward_dir, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("built")), "built_")
    build_all_models(spark, awkward_dir, warehouse)
    return warehouse


def test_models_are_listed_in_dependency_order():
    available_tables = {"global_epidemiology", "us_state_tracking", "country_summary"}
    for model in MODELS:
        parents = {check.parent[0] for check in model.checks if check.parent}
        assert {*model.inputs, *parents} <= available_tables
        available_tables.add(model.name)


def test_data_dictionary_builds_missing_marts(spark, empty_dir):
    row_counts_df = (
        mart_data_dictionary(spark, empty_dir).select("model", "row_count").distinct()
    )
    expected = {model.name: 0 for model in MART_MODELS} | {"dim_date": 2556}
    assert values(row_counts_df, "row_count", by="model") == expected


def test_load_stage_runs_independently(spark, awkward_dir, warehouse):
    scorecard_df = refresh.refresh_end_to_end(
        spark, awkward_dir, warehouse, stages=["load"]
    )
    assert scorecard_df.isEmpty()
    summary_df = refresh.describe_operational_tables(warehouse)
    assert_matches_reference_sql(summary_df, "ingest_and_validate", awkward_dir)


def test_refresh_raises_on_unknown_stage_or_missing_input(spark, empty_dir, warehouse):
    with pytest.raises(ValueError, match="Unknown stages"):
        refresh.refresh_end_to_end(spark, empty_dir, warehouse, stages=["bake"])
    for stage in ("publish", "build", "test"):
        with pytest.raises(FileNotFoundError):
            refresh.refresh_end_to_end(spark, empty_dir, warehouse, stages=[stage])
