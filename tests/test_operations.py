"""Integration tests for jobs that share a warehouse."""

from __future__ import annotations

import json

import pytest

from epipanel.incremental.reports import upsert_feed_revisions
from epipanel.ingest.bronze import publish_bronze
from epipanel.ingest.country_feed import country_table
from epipanel.ingest.serving import serve_operational_tables
from epipanel.ingest.state_feed import state_table
from epipanel.plans.ledger import LedgerMismatch, check_ledger, reconcile_feed_loads
from epipanel.plans.refresh import refresh_end_to_end
from epipanel.plans.revisions import propagate_revisions_to_marts
from epipanel.sources.tables import read_country_reports
from tests.support import (
    assert_matches_reference_sql,
    day,
    make_feed_line,
    make_country_report,
    values,
)


def test_upserted_revision_propagates_to_marts(spark, sources, warehouse):
    initial_dir, revised_dir = (
        sources(global_feed=[make_feed_line(total_cases=n)]) for n in ("10", "99")
    )
    refresh_end_to_end(spark, initial_dir, warehouse, stages=["load"])
    upsert_feed_revisions(spark, revised_dir, warehouse)
    refresh_end_to_end(spark, revised_dir, warehouse, stages=["publish"])
    assert publish_bronze(spark, warehouse.root, warehouse).count() == 37
    refresh_end_to_end(spark, revised_dir, warehouse, stages=["build"])
    assert values(spark.table("test_marts.dim_country"), "peak_total_cases") == [99]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_ledger_reconciles_counts_and_detects_missing_rows(
    spark, warehouse, request, folder
):
    source_dir = request.getfixturevalue(folder)
    ledger_df = reconcile_feed_loads(spark, source_dir, warehouse)
    assert_matches_reference_sql(ledger_df.drop("ledger_sk"), "feed_ledger", source_dir)
    assert None not in values(ledger_df, "items", by="ledger_sk")
    state_table(warehouse).replace(state_table(warehouse).read().filter("id > 1"))
    with pytest.raises(LedgerMismatch, match="state_feed loaded"):
        check_ledger(ledger_df, warehouse)


def test_served_tables_are_registered_documented_partitioned_and_sorted(
    spark, sample_dir, warehouse
):
    serve_operational_tables(spark, sample_dir, warehouse)
    table_name = "test_operational.global_epidemiology"
    source_df = read_country_reports(spark, sample_dir)
    predicate = "location = 'Orvandia' AND date BETWEEN '2021-01-30' AND '2021-02-02'"
    actual = (
        spark.table(table_name).filter(predicate).select(*source_df.columns).collect()
    )
    assert actual and sorted(actual) == sorted(source_df.filter(predicate).collect())
    assert spark.catalog.getTable(table_name).description.startswith("One report")
    assert all(column.description for column in spark.catalog.listColumns(table_name))

    file_rows = spark.read.parquet(
        max(country_table(warehouse).read().inputFiles())
    ).collect()
    assert len({(row.date.year, row.date.month) for row in file_rows}) == 1
    assert [row.location for row in file_rows] == sorted(
        row.location for row in file_rows
    )
