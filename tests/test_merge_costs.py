"""Test that copying and merging a large table shuffles little more than the changed rows."""

from __future__ import annotations

import re
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from epipanel.incremental.reports import deduplicate_daily_reports, build_upsert_rows
from epipanel.ingest.country_feed import country_table
from epipanel.operators.frames import local_frame
from epipanel.operators.matching import BLOOM_FILTER_WORDS, split_by_bloom_filter
from epipanel.scratch import materialize
from epipanel.sources.tables import copy_source, read_country_reports
from tests.support import (
    day,
    get_physical_plan,
    make_country_report,
    setting,
    values,
    write_table,
)

KEY_COLUMNS = ["location", "date"]
REPORTS = [
    make_country_report(f"Land {n}", day_offset, new_cases=1)
    for n in range(100)
    for day_offset in range(20)
]


@pytest.fixture
def large_plans(spark, tiny_tasks):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        yield


@pytest.fixture
def reports(spark, sources):
    return lambda rows: read_country_reports(spark, sources(global_epidemiology=rows))


def collect_with_max_shuffle_rows(df) -> tuple[list, int]:
    """Collect the DataFrame and return its rows and the row count of its largest shuffle."""
    rows = df.collect()
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    plan = explain(df._jdf.queryExecution(), "formatted")
    shuffle_row_counts = re.findall(r"ShuffleQueryStage .*rowCount=([\d.E+]+)", plan)
    return rows, int(max(map(float, shuffle_row_counts)))


@pytest.mark.parametrize("words", [1, 7, BLOOM_FILTER_WORDS])
def test_bloom_filter_split_preserves_rows_without_false_negatives(spark, words):
    keys = [
        (name, number)
        for name in (None, "", "a", "A")
        for number in (None, *range(-9, 40))
    ]
    schema = "name string, number bigint"
    lookup_keys = keys[::5]
    df = local_frame(spark, keys * 2, schema)
    lookup_df = local_frame(spark, lookup_keys * 2, schema)
    split_dfs = split_by_bloom_filter(df, lookup_df, ["name", "number"], words)
    candidate_counts, unmatched_counts = (
        Counter(map(tuple, split_df.collect())) for split_df in split_dfs
    )
    assert candidate_counts + unmatched_counts == Counter(keys * 2)
    assert all(candidate_counts[key] == 2 for key in lookup_keys)


def test_merge_on_read_avoids_shuffling_unchanged_rows(warehouse, reports, large_plans):
    table = country_table(warehouse)
    stored_df = copy_source(table, reports(REPORTS))
    table.upsert(stored_df.filter("id <= 20").replace(1, 2, "new_cases"))
    table.upsert(stored_df.filter("id IN (1, 2, 30)"), removed=True)
    last_batch_df = stored_df.filter("id IN (2, 3, 4, 40)").replace(1, 3, "new_cases")
    table.upsert(last_batch_df, removed=last_batch_df["id"] == 4)

    rows, max_shuffle_rows = collect_with_max_shuffle_rows(table.read())
    cases_by_id = {
        n: 2 if n <= 20 else 1 for n in range(1, 2001) if n not in (1, 4, 30)
    }
    expected = cases_by_id | {2: 3, 3: 3, 40: 3}
    assert sorted((row.id, row.new_cases) for row in rows) == sorted(expected.items())
    assert max_shuffle_rows < 100


def test_large_upsert_broadcasts_only_bloom_filter(warehouse, reports, tiny_tasks):
    table = country_table(warehouse)
    table.upsert(copy_source(table, reports(REPORTS)).filter("id <= 20"))
    joins = re.findall(r"BroadcastHashJoin .*", get_physical_plan(table.read()))
    assert joins and all("_word" in join for join in joins)


def test_merge_shuffles_only_revised_rows(reports, large_plans):
    feed_df = reports(
        [
            make_country_report("Land 1", 0, new_cases=5),
            make_country_report("Land 1", 20, new_cases=6),
        ]
    )
    revisions_df = feed_df.withColumnRenamed("id", "line_id").drop("created_at")
    rows, max_shuffle_rows = collect_with_max_shuffle_rows(
        build_upsert_rows(reports(REPORTS), revisions_df, 2000)
    )
    assert sorted((row.id, row.action) for row in rows) == [
        (21, "updated"),
        (2002, "inserted"),
    ]
    assert max_shuffle_rows < 100


def test_deduplicates_daily_reports_in_large_table(warehouse, reports, large_plans):
    duplicates = [
        make_country_report(None, 0),
        make_country_report("Land 0", 0, date=None),
        make_country_report("Land 0", -20_000),
    ] * 2
    table = country_table(warehouse)
    stored_df = copy_source(
        table, reports(REPORTS + REPORTS[::37] + REPORTS[:1] + duplicates)
    )
    latest_id_by_key = {
        (row.location, row.date): row.id for row in stored_df.orderBy("id").collect()
    }
    deduplicate_daily_reports(table)
    assert values(table.read(), "id") == sorted(latest_id_by_key.values())


def test_large_copy_is_sorted_within_partitions_and_compressed(
    spark, warehouse, tmp_path, large_plans
):
    for file_index in range(3):
        rows = [
            make_country_report(name, file_index, id=file_index * 9 + n)
            for n, name in enumerate("CAB")
        ]
        path = tmp_path / "global_epidemiology.parquet" / f"{file_index}.parquet"
        write_table(path, "global_epidemiology", rows)
    stored_df = copy_source(
        country_table(warehouse), read_country_reports(spark, str(tmp_path))
    )

    def open_parquet_files(df) -> list[pq.ParquetFile]:
        return [
            pq.ParquetFile(Path(uri.removeprefix("file:"))) for uri in df.inputFiles()
        ]

    contents = sorted(
        tuple(file.read(KEY_COLUMNS).to_pydict().values())
        for file in open_parquet_files(stored_df)
    )
    assert contents == [
        (["A", "B", "C"], [day(file_index)] * 3) for file_index in range(3)
    ]
    output_files = open_parquet_files(stored_df) + open_parquet_files(
        materialize(stored_df, "copy")
    )
    assert {
        file.metadata.row_group(0).column(0).compression for file in output_files
    } == {"ZSTD"}
