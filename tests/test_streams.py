"""Tests that streaming tables reach the same state regardless of arrival order or restarts."""

from __future__ import annotations

import random
import time
from concurrent.futures import ThreadPoolExecutor
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from epipanel.jobs import JOBS
from epipanel.operators.frames import local_frame
from epipanel.sources.versioned import VersionLog
from epipanel.streaming.alerts import alert_table, stream_escalation_alerts
from epipanel.streaming.feed import stream_feed_ingest
from epipanel.streaming.raw_files import (
    stream_files_evolving_schema,
    with_field_columns,
)
from epipanel.streaming.replica import replica_table, stream_apply_changes
from epipanel.streaming.runner import INTERVAL_SETTING, read_stored_rows_for_batch
from epipanel.streaming.state_deltas import stream_state_daily_deltas
from epipanel.streaming.weekly import stream_weekly_continent_totals
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_reference_sql,
    day,
    make_feed_line,
    only_readable,
    get_physical_plan,
    make_country_report,
    setting,
    make_state_report,
    values,
    write_table,
)

STREAMED_TABLES = {
    "stream_feed_ingest": "global_feed",
    "stream_files_evolving_schema": "global_files",
    "stream_apply_changes": "global_changes",
    "stream_country_summary": "global_epidemiology",
    "stream_weekly_continent_totals": "global_epidemiology",
    "stream_escalation_alerts": "global_epidemiology",
    "stream_state_daily_deltas": "us_state_tracking",
}
# Source row factories for streams with a daily grain. Each takes a row id and a day offset.
DATED_ROW_FACTORIES = {
    "stream_feed_ingest": lambda row_id, n: make_feed_line(
        line_id=row_id, date=str(day(n))
    ),
    "stream_weekly_continent_totals": lambda row_id, n: make_country_report(
        "Aland", n, id=row_id, new_cases=row_id
    ),
    "stream_escalation_alerts": lambda row_id, n: make_country_report(
        "Aland", n, id=row_id, new_cases=row_id
    ),
    "stream_state_daily_deltas": lambda row_id, n: make_state_report(
        "NY", n, id=row_id, positive=row_id
    ),
}


@pytest.fixture
def deliver(tmp_path):
    """Provide a function that adds a file to a source table and returns the source directory."""
    file_numbers = count()

    def add_file(table: str, rows: list[dict]) -> str:
        # Write to a hidden path and rename so a running stream never reads a partial file.
        temp_path = tmp_path / "in" / f"{table}.parquet" / "_arriving"
        write_table(temp_path, table, rows)
        temp_path.rename(temp_path.with_name(f"{next(file_numbers)}.parquet"))
        return str(tmp_path / "in")

    return add_file


@pytest.mark.parametrize(("name", "table"), STREAMED_TABLES.items())
def test_out_of_order_stream_recovers_from_failure_after_commit(
    spark, warehouse, deliver, monkeypatch, name, table
):
    tables = generate_edge_case_tables()
    if table == "global_changes":
        deliver("global_epidemiology", tables["global_epidemiology"])
    rows = [{"file_id": index, **row} for index, row in enumerate(tables[table])]
    random.Random(2).shuffle(rows)
    for batch_index in range(3):
        source_dir = deliver(table, rows[batch_index::4])

    original_commit = VersionLog.commit

    def commit_then_fail(self, write, kind, version):
        path = original_commit(self, write, kind, version)
        if version == 2:
            raise InterruptedError
        return path

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(VersionLog, "commit", commit_then_fail)
        JOBS[name](spark, source_dir, warehouse, files_per_batch=1)
    deliver(table, rows[3::4])
    result_df = JOBS[name](spark, source_dir, warehouse, files_per_batch=1)
    assert not result_df.isEmpty()
    assert_matches_reference_sql(result_df, name, source_dir)
    assert_matches_reference_sql(
        JOBS[name](spark, source_dir, warehouse), name, source_dir
    )


def test_late_arriving_older_line_is_counted_but_does_not_overwrite_latest(
    spark, warehouse, deliver
):
    deliver(
        "global_feed",
        [make_feed_line(line_id=9, new_cases="9"), make_feed_line(line_id=8, date="")],
    )
    source_dir = deliver(
        "global_feed", [make_feed_line(new_cases="1"), make_feed_line(country="")]
    )
    latest_df = stream_feed_ingest(spark, source_dir, warehouse, files_per_batch=1)
    assert values(latest_df, "new_cases", "versions") == [(9, 2)]
    assert values(
        warehouse.table("quarantine.streamed_country_lines").read(), "line_id"
    ) == [2, 8]


def test_schema_evolution_adds_column_without_rewriting_files(
    spark, warehouse, deliver
):
    bronze_table = warehouse.table("bronze.country_files")
    stream_files_evolving_schema(
        spark, deliver("global_files", [{"content": "A\n1"}]), warehouse
    )
    initial_files = set(bronze_table.read().inputFiles())
    next_batch = [{"file_id": 2, "content": "b,a\n2,3"}]
    stream_files_evolving_schema(spark, deliver("global_files", next_batch), warehouse)
    ingested_df = with_field_columns(bronze_table.read(), "a", "b").filter(
        "ingested_at IS NOT NULL"
    )
    assert values(ingested_df, "a", "b", by="file_id") == {
        1: ("1", None),
        2: ("3", "2"),
    }
    assert initial_files < set(ingested_df.inputFiles())


@pytest.mark.parametrize("files_per_batch", [None, 1])
def test_schema_evolution_handles_thousands_of_columns(
    spark, warehouse, deliver, files_per_batch
):
    headers = [",".join(f"c{file_id}_{n}" for n in range(14)) for file_id in range(750)]
    files = [
        {"file_id": n, "content": f"{header}\n1,,3"} for n, header in enumerate(headers)
    ]
    for batch_index in range(3):
        source_dir = deliver("global_files", files[batch_index::3])
    column_stats_df = stream_files_evolving_schema(
        spark, source_dir, warehouse, files_per_batch
    )
    assert values(
        column_stats_df, "first_file_id", "filled_rows", "total_rows", by="column_name"
    ) == {
        f"c{file_id}_{n}": (file_id, int(n in (0, 2)), 750)
        for file_id in range(750)
        for n in range(14)
    }


def test_late_update_does_not_restore_deleted_row(spark, warehouse, deliver):
    deliver(
        "global_epidemiology",
        [make_country_report("Aland", 0), make_country_report("Bland", 0)],
    )
    for change in ({"change_id": 5, "op": "D"}, {"change_id": 4, "op": "U"}):
        source_dir = deliver("global_changes", [{**change, "row_id": 1}])
        assert values(
            stream_apply_changes(spark, source_dir, warehouse), "location"
        ) == ["Bland"]
    assert replica_table(warehouse).read().filter("ingested_at IS NULL").isEmpty()


def test_revision_updates_continent_and_late_revision_is_counted_but_not_applied(
    spark, warehouse, deliver
):
    late_created_at = make_country_report("Aland", 20)["created_at"]
    deliver(
        "global_epidemiology",
        [make_country_report("Aland", 6, id=1, new_cases=5, continent="Asia")],
    )
    deliver("global_epidemiology", [make_country_report("Aland", 6, id=2, new_cases=7)])
    late_report = make_country_report(
        "Aland", 6, id=3, new_cases=9, created_at=late_created_at
    )
    source_dir = deliver("global_epidemiology", [late_report])
    weekly_df = stream_weekly_continent_totals(
        spark, source_dir, warehouse, files_per_batch=1
    )
    assert weekly_df.collect() == [("Europe", day(0), 1, 7, 0, 1)]


def test_late_reports_withdraw_and_reissue_alert(spark, warehouse, deliver):
    def ingest_and_get_alerts(*reports: tuple[int, int, int]) -> list:
        rows = [
            make_country_report("Aland", n, id=version, new_cases=cases)
            for version, n, cases in reports
        ]
        alerts_df = stream_escalation_alerts(
            spark, deliver("global_epidemiology", rows), warehouse
        )
        return values(alerts_df, "alert_date", "multiplier")

    assert ingest_and_get_alerts((1, 6, 6), (2, 19, 60)) == [(day(19), 10.0)]
    assert ingest_and_get_alerts((3, 0, 8)) == []
    assert values(alert_table(warehouse).read(), "is_withdrawn") == [True]
    assert ingest_and_get_alerts((4, 0, 6)) == [(day(19), 10.0)]


def test_late_report_updates_delta_of_next_report(spark, warehouse, deliver):
    for version, (day_offset, total) in enumerate(
        [(0, 10), (90, 50), (95, 51), (40, 30)]
    ):
        rows = [make_state_report("ny", day_offset, id=version, positive=total)]
        deltas_df = stream_state_daily_deltas(
            spark, deliver("us_state_tracking", rows), warehouse
        )
    assert values(
        deltas_df, "previous_date", "new_positive_tests", by="report_date"
    ) == {
        day(0): (None, None),
        day(40): (day(0), 20),
        day(90): (day(40), 20),
        day(95): (day(90), 1),
    }


def test_stream_with_lost_checkpoint_fails_without_modifying_table(
    spark, warehouse, deliver
):
    source_dir = deliver("global_changes", [{"op": "D", "row_id": 1}])
    replica = replica_table(warehouse)
    replica.replace(replica.read(), version=2)
    with pytest.raises(StreamingQueryException, match="older than its tables"):
        stream_apply_changes(spark, source_dir, warehouse)
    assert not replica.exists(before=2)


@pytest.mark.parametrize(("name", "table"), STREAMED_TABLES.items())
def test_new_checkpoint_is_rejected_even_after_one_batch(
    spark, warehouse, deliver, name, table
):
    deliver("global_epidemiology", [make_country_report("Aland", 0, id=-1)])
    rows = generate_edge_case_tables()[table]
    source_dir = deliver(table, rows[:20])
    JOBS[name](spark, source_dir, warehouse)
    deliver(table, rows[20:40])
    original_path = warehouse.path
    warehouse.path = lambda name: original_path(
        name.replace("checkpoints.", "new_checkpoints.")
    )
    with pytest.raises(StreamingQueryException, match="not the one that wrote"):
        JOBS[name](spark, source_dir, warehouse)


@pytest.mark.parametrize("name", DATED_ROW_FACTORIES)
def test_batch_with_new_and_old_dates_reads_only_affected_month_partitions(
    spark, warehouse, deliver, name
):
    table, ids = STREAMED_TABLES[name], count(1)
    for start_offset in range(3):
        day_offsets = range(start_offset, 360, 9)
        source_dir = deliver(
            table,
            [
                DATED_ROW_FACTORIES[name](next(ids), day_offset)
                for day_offset in day_offsets
            ],
        )
    JOBS[name](spark, source_dir, warehouse, files_per_batch=1)
    deliver(
        table,
        [DATED_ROW_FACTORIES[name](next(ids), day_offset) for day_offset in (9, 370)],
    )
    with only_readable(warehouse, "2021-01", "2021-02", "2021-12"):
        result_df = JOBS[name](spark, source_dir, warehouse)
    assert_matches_reference_sql(result_df, name, source_dir)


def test_batch_reads_only_stored_rows_with_matching_dates(spark, warehouse):
    schema = "day date, name string"
    table = warehouse.table("live.days", schema, key=["day", "name"], day="day")
    table.upsert(
        local_frame(spark, [(day(n), "Aland") for n in range(9)], schema), version=1
    )
    batch_df = local_frame(spark, [(day(2), "Aland"), (day(4), "Bland")], schema)
    stored_df = read_stored_rows_for_batch(table, 2, batch_df, "day")
    assert stored_df.collect() == [(day(2), "Aland")]
    with setting(spark, "spark.sql.maxMetadataStringLength", 1000):
        assert f"In(day, [{day(2)},{day(4)}])" in get_physical_plan(stored_df)
    assert read_stored_rows_for_batch(table, 2, batch_df.limit(0), "day").isEmpty()


def test_stream_with_trigger_interval_runs_until_stopped(spark, warehouse, deliver):
    source_dir = deliver("us_state_tracking", [make_state_report("NY", 0, positive=1)])
    with setting(spark, INTERVAL_SETTING, "100 milliseconds"), ThreadPoolExecutor(
        1
    ) as pool:
        future = pool.submit(stream_state_daily_deltas, spark, source_dir, warehouse)
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            deliver("us_state_tracking", [make_state_report("NY", 1, id=2, positive=5)])
            query.processAllAvailable()
        finally:
            query.stop()
    assert values(future.result(), "new_positive_tests", by="report_date") == {
        day(0): None,
        day(1): 4,
    }
