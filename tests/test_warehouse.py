"""Tests for atomic table writes and for materializing intermediate results to shared storage."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql.functions import col, lit

from epipanel.operators.frames import local_frame
from epipanel.scratch import materialize, shared_folder
from epipanel.session import run_in_parallel
from epipanel.sources.versioned import DELTA, FULL
from epipanel.sources.warehouse import Warehouse
from tests.support import day, get_physical_plan, values

SCHEMA = "name string, amount bigint"


@pytest.fixture
def amounts(spark):
    return lambda *rows: local_frame(spark, rows, SCHEMA).coalesce(1)


@pytest.fixture
def plain(warehouse):
    return warehouse.table("layer.plain", SCHEMA)


@pytest.fixture
def keyed(warehouse):
    return warehouse.table("layer.keyed", SCHEMA, key=["name"])


def get_amounts_by_name(df) -> dict:
    return values(df, "amount", by="name")


def test_unwritten_table_reads_as_empty_only_if_schema_is_declared(plain, warehouse):
    assert not plain.exists()
    assert get_amounts_by_name(plain.read()) == {}
    with pytest.raises(FileNotFoundError):
        warehouse.table("layer.unknown").read()


def test_reader_keeps_snapshot_when_table_is_overwritten_from_itself(plain, amounts):
    plain.replace(amounts(("a", 1)))
    snapshot_df = plain.read()
    plain.replace(snapshot_df.withColumn("amount", col("amount") + 1))
    assert (get_amounts_by_name(snapshot_df), get_amounts_by_name(plain.read())) == (
        {"a": 1},
        {"a": 2},
    )


def test_failed_write_leaves_table_unchanged(spark, plain, amounts):
    plain.replace(amounts(("a", 1)))
    fail_on_last_row_expr = "if(id < 7, id, raise_error('lost')) AS amount"
    failing_df = spark.range(8).selectExpr("'b' AS name", fail_on_last_row_expr)
    with pytest.raises(SparkRuntimeException):
        plain.replace(failing_df)
    assert get_amounts_by_name(plain.read()) == {"a": 1}
    plain.append(amounts(("c", 3)))
    assert get_amounts_by_name(plain.read()) == {"a": 1, "c": 3}


def test_write_rejects_missing_schema_columns(plain, amounts):
    with pytest.raises(AnalysisException):
        plain.replace(amounts(("a", 1)).drop("amount"))


def test_appending_same_version_is_idempotent(plain, amounts):
    for _ in range(2):
        plain.append(amounts(("a", 1)), version=1)
    assert get_amounts_by_name(plain.read()) == {"a": 1}
    assert get_amounts_by_name(plain.read(before=1)) == {}


def test_latest_commit_supersedes_earlier_commits_of_same_version(warehouse):
    version_log = warehouse.files("layer.rewritten")
    for kind in [FULL, DELTA] * 10:
        path = version_log.commit(lambda _: None, kind, version=1)
        assert [commit.path for commit in version_log.current()] == [path]


def test_upsert_moves_rows_across_month_partitions_and_deletes_rows(spark, warehouse):
    schema = "name string, day date"
    table = warehouse.table("layer.dated", schema, key=["name"], day="day")
    table.replace(local_frame(spark, [(name, day(0)) for name in "aabc"], schema))
    table.upsert(local_frame(spark, [("b", day(40)), ("b", day(41))], schema))
    table.upsert(local_frame(spark, [], schema))
    table.upsert(local_frame(spark, [("c", day(0))], schema), removed=True)
    january_epoch_day = (date(2021, 1, 1) - date(1970, 1, 1)).days
    assert values(table.read(months=[january_epoch_day]), "name") == ["a", "a"]
    warehouse.offer(table, "One row", {"name": "It's a name", "day": "A day"})
    for df in (table.read(), spark.table("test_layer.dated")):
        assert values(df, "name") == ["a", "a", "b", "b"]


def test_upsert_replaces_rows_using_null_safe_key_match(keyed, amounts):
    keyed.replace(amounts(("a", 1), ("b", 1), (None, 1)))
    keyed.upsert(amounts(("b", 2), (None, 2)))
    keyed.upsert(amounts(("b", None), ("c", 3)))
    assert get_amounts_by_name(keyed.read()) == {"a": 1, "b": None, "c": 3, None: 2}
    assert get_amounts_by_name(keyed.read(before=2)) == {"a": 1, "b": 2, None: 2}


def test_key_filter_is_pushed_down_to_every_file_scan(keyed, amounts):
    for amount in (1, 2, 3):
        keyed.upsert(amounts(("a", amount), ("b", amount)))
    filtered_df = keyed.read(where=col("name") > "a")
    assert get_amounts_by_name(filtered_df) == {"b": 3}
    scans = [
        line
        for line in get_physical_plan(filtered_df).splitlines()
        if "FileScan" in line
    ]
    assert scans and all("GreaterThan(name,a)" in scan for scan in scans)


def test_unkeyed_table_rejects_upsert_and_keyed_table_rejects_append(
    plain, keyed, amounts
):
    with pytest.raises(ValueError):
        plain.upsert(amounts())
    with pytest.raises(ValueError):
        keyed.append(amounts())


def test_compaction_preserves_upserted_rows(keyed, amounts):
    for index in range(19):
        keyed.upsert(amounts((f"name {index % 3}", index)))
        keyed.compact_if_due()
    assert get_amounts_by_name(keyed.read()) == {
        "name 0": 18,
        "name 1": 16,
        "name 2": 17,
    }
    active_paths = {commit.path for commit in keyed.versions.current()}
    assert len(active_paths) == 3
    assert len(set(keyed.versions.superseded()) - active_paths) == 17


def test_catalog_table_reflects_latest_published_data_and_schema(
    spark, warehouse, amounts
):
    for amount in (1, 2):
        warehouse.publish("layer.shown", amounts(("a", amount)))
        assert get_amounts_by_name(spark.sql("SELECT * FROM test_layer.shown")) == {
            "a": amount
        }
    warehouse.publish("layer.shown", amounts(("a", 3)).withColumn("note", lit("new")))
    assert spark.table("test_layer.shown").collect() == [("a", 3, "new")]


def test_publish_does_not_overwrite_existing_managed_table(spark, tmp_path, amounts):
    spark.sql("CREATE SCHEMA others_layer")
    amounts(("theirs", 1)).write.saveAsTable("others_layer.shown")
    with pytest.raises(ValueError):
        Warehouse(spark, str(tmp_path), "others_").publish(
            "layer.shown", amounts(("ours", 2))
        )
    assert get_amounts_by_name(spark.table("others_layer.shown")) == {"theirs": 1}


def test_warehouse_path_supports_spaces_and_quotes(spark, tmp_path, amounts):
    warehouse = Warehouse(spark, str(tmp_path / "the team's data"), "spaced_")
    for amount in (1, 2):
        warehouse.publish("layer.shown", amounts(("a", amount)))
        assert get_amounts_by_name(spark.table("spaced_layer.shown")) == {"a": amount}


def test_materialize_writes_to_session_checkpoint_dir(spark, amounts):
    (file_uri,) = materialize(amounts(("a", 1)), "step").inputFiles()
    assert file_uri.startswith(Path(spark.conf.get("spark.checkpoint.dir")).as_uri())


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_spark)


def test_parallel_actions_preserve_result_order_and_propagate_errors(spark):
    assert run_in_parallel(spark, spark.range(3).count, spark.range(2).count) == [3, 2]
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, spark.range(3).count, lambda: 1 / 0)
