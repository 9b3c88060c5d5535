"""Test that incremental jobs are idempotent and match a full rebuild."""

from __future__ import annotations

import json
from datetime import datetime

from epipanel.incremental.changes import bronze_as_of
from epipanel.incremental.daily_fact import (
    daily_fact_table,
    incremental_country_daily,
    find_affected_months,
)
from epipanel.incremental.history import country_attribute_history
from epipanel.incremental.reports import (
    incremental_append_by_date,
    incremental_append_states,
    upsert_feed_revisions,
)
from epipanel.ingest.country_feed import country_quarantine, country_table
from epipanel.ingest.state_feed import state_table
from epipanel.operators.frames import local_frame
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_reference_sql,
    day,
    make_feed_line,
    make_country_report,
    make_state_report,
    values,
)


def test_country_lines_after_cutoff_are_appended_once(spark, sources, warehouse):
    source_dir = sources(
        global_epidemiology=[make_country_report("Aland", 1, id=40)],
        global_feed=[make_feed_line(date=str(day(n))) for n in (3, 1, 2, 0)]
        + [make_feed_line(date="")],
    )
    assert values(
        incremental_append_by_date(spark, source_dir, warehouse), "line_id"
    ) == [1, 3]
    assert incremental_append_by_date(spark, source_dir, warehouse).isEmpty()
    stored_dates = values(country_table(warehouse).read(), "date", by="id")
    assert stored_dates == {40: day(1), 41: day(3), 42: day(2)}
    assert values(country_quarantine(warehouse).read(), "line_id") == [5]


def test_state_records_after_cutoff_are_appended_once(spark, sources, warehouse):
    records = [{"state": "NY", "date": f"{day(n):%Y%m%d}"} for n in (1, 2)]
    source_dir = sources(
        us_state_tracking=[make_state_report("TX", 1)],
        state_feed=[{"body": json.dumps(records)}],
    )
    assert values(
        incremental_append_states(spark, source_dir, warehouse), "position"
    ) == [1]
    assert incremental_append_states(spark, source_dir, warehouse).isEmpty()
    assert values(state_table(warehouse).read(), "state", by="id") == {1: "TX", 2: "NY"}


def test_feed_upserts_are_cumulative_and_idempotent(spark, sources, warehouse):
    existing_reports = [make_country_report("Aland", n, new_cases=1) for n in (0, 1)]

    def upsert_feed(cases_by_day: dict[int, str]) -> dict:
        lines = [
            make_feed_line(date=str(day(n)), new_cases=text)
            for n, text in cases_by_day.items()
        ]
        source_dir = sources(global_epidemiology=existing_reports, global_feed=lines)
        merged_df = upsert_feed_revisions(spark, source_dir, warehouse)
        return [
            row[1:]
            for row in sorted(merged_df.select("date", "new_cases", "action").collect())
        ]

    assert upsert_feed({1: "", 2: "7"}) == [
        (1, "kept"),
        (None, "updated"),
        (7, "inserted"),
    ]
    table = country_table(warehouse)
    rows_after_first_upsert = sorted(table.read().collect())
    assert upsert_feed({1: "", 2: "7"}) == [
        (1, "kept"),
        (None, "updated"),
        (7, "updated"),
    ]
    assert sorted(table.read().collect()) == rows_after_first_upsert
    assert upsert_feed({0: "9"}) == [(9, "updated"), (None, "kept"), (7, "kept")]
    assert values(spark.read.parquet(table.versions.latest()), "id", "date") == [
        (1, day(0))
    ]


def test_bronze_as_of_returns_point_in_time_snapshot(spark, sources):
    changes = [
        {
            "op": op,
            "row_id": 1,
            "changed_at": datetime(2023, 2, n),
            "new_row": {"new_cases": n},
        }
        for n, op in enumerate("UDI", 2)
    ]
    snapshot = [make_country_report("Aland", 0, new_cases=1)]
    source_dir = sources(global_epidemiology=snapshot, global_changes=changes)
    timestamps = [datetime(2023, 2, n) for n in (1, 2, 3, 4)]
    actual = [
        values(bronze_as_of(spark, source_dir, as_of=ts), "new_cases")
        for ts in timestamps
    ]
    assert actual == [[1], [2], [], [4]]


def test_incremental_daily_fact_matches_full_rebuild(spark, sources, warehouse):
    reports = sorted(
        generate_edge_case_tables()["global_epidemiology"],
        key=lambda row: row["created_at"],
    )
    # The first batch boundary splits reports that share the same created_at timestamp.
    midpoint = len(reports) // 2
    assert reports[midpoint - 1]["created_at"] == reports[midpoint]["created_at"]
    for report_count in (midpoint, len(reports) - 50, len(reports)):
        source_dir = sources(global_epidemiology=reports[:report_count])
        incremental_country_daily(
            spark, source_dir, warehouse, first_build=datetime(2020, 2, 1)
        )
    assert incremental_country_daily(spark, source_dir, warehouse).isEmpty()
    stored_df = daily_fact_table(warehouse).read().drop("fingerprint")
    assert_matches_reference_sql(stored_df, "fct_country_daily", source_dir)


def test_daily_fact_handles_reloads_updates_and_deletes(spark, sources, warehouse):
    reports = {
        n: make_country_report("Aland", 20 * n, id=n, new_cases=n) for n in range(1, 21)
    }
    reports[30] = make_country_report("Bland", 0, id=30)

    def refresh() -> dict:
        source_dir = sources(global_epidemiology=list(reports.values()))
        actions_by_id = values(
            incremental_country_daily(spark, source_dir, warehouse), "action", by="id"
        )
        stored_df = daily_fact_table(warehouse).read().drop("fingerprint")
        assert_matches_reference_sql(stored_df, "fct_country_daily", source_dir)
        return actions_by_id

    assert refresh() == {}
    reports = {
        n: {**row, "created_at": datetime(2023, 5, 1)} for n, row in reports.items()
    }
    assert refresh() == {}
    reports[18]["new_cases"], reports[3]["total_cases"] = 0, 7
    assert refresh() == dict.fromkeys([3, 18, 19, 20], "update")
    del reports[19]
    reports[20]["location"] = "Bland"
    assert refresh() == {19: "delete", 20: "update"}
    reports[40] = make_country_report(
        "Aland", 350, id=40, new_cases=99, created_at=datetime(2021, 1, 1)
    )
    assert refresh() == {40: "insert", 18: "update"}


def test_only_months_near_changes_are_recomputed_per_country(spark):
    schema = "id int, fingerprint int, country_name string, report_date date"
    rows = [
        (3 * n + k, 0, name, day(n)) for n in range(200) for k, name in enumerate("ABC")
    ]
    new_rows = [(-1, 0, "A", day(199)), (-2, 0, "B", day(130))]
    months_df = find_affected_months(
        *(local_frame(spark, snapshot, schema) for snapshot in (rows, rows + new_rows))
    )
    actual = [
        (name, month_start.month)
        for name, month_start in values(months_df, "country_name", "month")
    ]
    assert actual == [("A", 6), ("A", 7), ("B", 4), ("B", 5), ("B", 6)]


def test_reverting_to_earlier_attributes_creates_new_version(spark, sources):
    populations = [(0, 5), (2, 9), (2, 5), (4, None), (6, None), (8, 5)]
    rows = [
        make_country_report("Aland", n, population=population)
        for n, population in populations
    ]
    history_df = country_attribute_history(spark, sources(global_epidemiology=rows))
    assert values(history_df, "population", "valid_from", "valid_to", by="version") == {
        1: (5, day(0), day(4)),
        2: (None, day(4), day(8)),
        3: (5, day(8), None),
    }
