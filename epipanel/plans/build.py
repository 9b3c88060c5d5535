"""Build and test models concurrently, starting each as soon as its dependencies are ready."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, lit

from epipanel.ingest.summary import read_operational_sources
from epipanel.models.staging import register_temp_view
from epipanel.operators.frames import local_frame, union_all
from epipanel.plans.models import (
    MART_MODELS,
    MARTS,
    MODELS,
    SHARED,
    VIEW_MODELS,
    VIEW_STEPS,
    Model,
)
from epipanel.quality.checks import CheckResult, results_frame, run_checks
from epipanel.scratch import materialize
from epipanel.session import in_caller_context, run_in_parallel
from epipanel.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

PASSED = "passed"
FAILED = "failed"
SKIPPED = "skipped"

_PUBLISHED_MODELS = VIEW_MODELS + MART_MODELS


class DataTestsFailed(Exception):
    """Raised when a build completes with failing data tests."""


@dataclass(frozen=True)
class BuildResult:
    """A model's output DataFrame (``None`` if it was skipped) and its test results."""

    rows: DataFrame | None = None
    results: Sequence[CheckResult] = ()

    @property
    def failed_tests(self) -> int | None:
        """The number of failed tests, or ``None`` for a skipped model."""
        return (
            None
            if self.rows is None
            else sum(not result.passed for result in self.results)
        )

    @property
    def status(self) -> str:
        """The build status: ``PASSED``, ``FAILED`` or ``SKIPPED``."""
        if self.rows is None:
            return SKIPPED
        return FAILED if self.failed_tests else PASSED


def build_models(
    bronze_tables: Mapping[str, DataFrame],
    warehouse: Warehouse,
    models: Sequence[Model] = MODELS,
    gated: bool = False,
) -> dict[str, BuildResult]:
    """Build ``models`` from the bronze tables.

    If ``gated``, test each model as soon as it is built and skip models downstream of a failure.
    """
    futures: dict[str, Future[BuildResult]] = {}
    includes_marts = any(model.layer == MARTS for model in models)

    def wait_for(name: str) -> BuildResult:
        return (
            BuildResult(bronze_tables[name])
            if name in bronze_tables
            else futures[name].result()
        )

    def build_model(model: Model) -> BuildResult:
        checks = model.checks if gated else ()
        parent_tables = [check.parent[0] for check in checks if check.parent]
        dependencies = {
            name: wait_for(name) for name in [*model.inputs, *parent_tables]
        }
        if any(dependency.status != PASSED for dependency in dependencies.values()):
            log.warning("Skipped %s: an input has not passed its tests", model.name)
            return BuildResult()
        tables = {name: dependency.rows for name, dependency in dependencies.items()}
        build_args = [tables[name] for name in model.inputs] or [warehouse.spark]
        df = _materialize_model(
            model, model.build(*build_args), warehouse, includes_marts
        )
        return BuildResult(
            df, run_checks({**tables, model.name: df}, {model.name: checks})
        )

    with ThreadPoolExecutor(len(models)) as pool:
        for model in models:
            futures[model.name] = pool.submit(
                in_caller_context(warehouse.spark, build_model), model
            )
        return {name: future.result() for name, future in futures.items()}


def _materialize_model(
    model: Model, df: DataFrame, warehouse: Warehouse, includes_marts: bool
) -> DataFrame:
    if model.layer == MARTS:
        return warehouse.publish(f"{MARTS}.{model.name}", df)
    if model.layer == SHARED:
        return materialize(df, model.name) if includes_marts else df
    return register_temp_view(model.name, df)


def read_marts(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the marts that exist in the warehouse, keyed by name."""
    tables = {
        model.name: warehouse.table(f"{MARTS}.{model.name}") for model in MART_MODELS
    }
    readers = {name: table.read for name, table in tables.items() if table.exists()}
    return dict(
        zip(readers, run_in_parallel(warehouse.spark, *readers.values()), strict=True)
    )


def check_models(
    built: Mapping[str, BuildResult], models: Sequence[Model] = MODELS
) -> list[CheckResult]:
    """Run the declared tests of ``models`` against their build output."""
    tables = {name: build_result.rows for name, build_result in built.items()}
    return run_checks(tables, {model.name: model.checks for model in models})


def record_tests(
    results: Sequence[CheckResult], warehouse: Warehouse, strict: bool = False
) -> None:
    """Write test results and run status to the audit tables, then raise on failure if ``strict``."""
    spark = warehouse.spark
    failed = [result for result in results if not result.passed]
    for model, column, test, _, failure_count, _ in failed:
        log.warning(
            "Test %s of %s.%s has %d failures", test, model, column, failure_count
        )
    run_df = local_frame(
        spark,
        [(FAILED if failed else PASSED, len(results), len(failed))],
        "status string, tests bigint, failed_tests bigint",
    ).withColumn("finished_at", current_timestamp())
    run_in_parallel(
        spark,
        partial(
            warehouse.publish,
            "audit.test_results",
            results_frame(spark, results).coalesce(1),
        ),
        partial(warehouse.table("audit.runs").append, run_df),
    )
    if strict and failed:
        raise DataTestsFailed(
            f"{len(failed)} of {len(results)} failed; see audit.test_results."
        )


def _row_counts(built: Mapping[str, BuildResult]) -> dict[str, int]:
    """Return the row count of each published model that was built, reusing counts from its tests."""
    counts, uncounted_dfs = {}, []
    for name in (model.name for model in _PUBLISHED_MODELS):
        if built[name].results:
            counts[name] = built[name].results[0].rows_checked
        elif built[name].status != SKIPPED:
            counts[name] = 0
            uncounted_dfs.append(built[name].rows.select(lit(name).alias("model")))
    if uncounted_dfs:
        counts.update(
            map(tuple, union_all(uncounted_dfs).groupBy("model").count().collect())
        )
    return counts


def build_all_models(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build all staging views, intermediate views and marts, and report their row counts."""
    warehouse = warehouse or Warehouse.scratch(spark)
    counts = _row_counts(
        build_models(read_operational_sources(spark, source_dir), warehouse)
    )
    report = [
        (model.name, model.layer, counts[model.name]) for model in _PUBLISHED_MODELS
    ]
    return local_frame(spark, report, "model string, layer string, row_count bigint")


def gated_model_build(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build and test all models, skipping those downstream of a failed test.

    Skipped marts keep their existing tables. The run is recorded in ``audit.runs``. With
    ``strict``, a failed run also raises :class:`DataTestsFailed` after the build completes.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    built = build_models(
        read_operational_sources(spark, source_dir), warehouse, gated=True
    )
    results = [
        result for build_result in built.values() for result in build_result.results
    ]
    counts, _ = run_in_parallel(
        spark,
        partial(_row_counts, built),
        partial(record_tests, results, warehouse, strict),
    )
    names = [model.name for model in _PUBLISHED_MODELS]
    return local_frame(
        spark,
        [
            (name, built[name].status, built[name].failed_tests, counts.get(name))
            for name in names
        ],
        "model string, status string, failed_tests bigint, row_count bigint",
    )


def views_to_test(bronze_tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build the view DataFrames lazily, without running a job or registering temp views."""
    tables = dict(bronze_tables)
    for model in VIEW_STEPS:
        options = {"split": False} if model.untested_windows else {}
        tables[model.name] = model.build(
            *(tables[name] for name in model.inputs), **options
        )
    return tables


def staging_data_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the declared tests of the staging and intermediate views."""
    views = views_to_test(read_operational_sources(spark, source_dir))
    checks = {model.name: model.checks for model in VIEW_MODELS}
    return results_frame(spark, run_checks(views, checks))


def mart_data_tests(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the marts that have declared tests, and run the tests on the written tables."""
    warehouse = warehouse or Warehouse.scratch(spark)
    required_models = [
        model for model in MODELS if model.checks or model.layer != MARTS
    ]
    built = build_models(
        read_operational_sources(spark, source_dir), warehouse, required_models
    )
    return results_frame(spark, check_models(built, MART_MODELS))
