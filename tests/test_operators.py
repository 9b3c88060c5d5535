"""Tests that operators match plain Python implementations and split skewed keys across tasks."""

from __future__ import annotations

import math
import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, pmod, spark_partition_id

from epipanel.operators.frames import local_frame
from epipanel.operators.peaks import peaks_and_span, peaks_by_key
from epipanel.operators.ranges import sample_bounds
from epipanel.operators.ranking import Rank, top_rows, with_ranks, with_row_numbers
from epipanel.operators.sizing import TASK_ROWS_SETTING, broadcast_if_small, is_small
from epipanel.operators.skew import find_skewed_keys
from epipanel.operators.trailing import (
    TrailingMetric,
    row_difference,
    trailing_mean,
    with_trailing,
)
from epipanel.operators.versions import last_rows, latest_per_day
from epipanel.scratch import materialize
from tests.support import day, get_physical_plan, setting, values

SCHEMA = "id bigint, key string, day date, amount bigint, score double"
ORDER_COLUMNS = ["day", "id"]
ROW_COUNT = 30_000


@pytest.fixture(scope="module")
def rows():
    """Skewed rows: a third share one key and day, half share a score, and null is also a hot key."""
    rng = random.Random(1)

    def make_row(index: int) -> tuple:
        key = rng.choice(
            ["hot", "hot", "hot", "hot", None, f"key {rng.randrange(300)}"]
        )
        row_date = day(rng.choice([50, rng.randrange(-30, 130)]))
        score = rng.choice(
            [0.0, 0.0, -0.0, None, rng.randrange(9) / 2, rng.gauss(0, 9)]
        )
        return (
            11 * index - 5000,
            key,
            row_date,
            rng.choice([None, *range(-2, 9)]),
            score,
        )

    return [make_row(index) for index in rng.sample(range(ROW_COUNT), ROW_COUNT)]


@pytest.fixture(scope="module")
def table(spark, rows):
    return materialize(local_frame(spark, rows, SCHEMA), "rows")


@pytest.fixture(params=[10**9, 2000, 3], ids=["whole", "sampled", "finest"])
def any_task_size(request, spark):
    with setting(spark, TASK_ROWS_SETTING, request.param):
        yield


@pytest.fixture
def modest_tasks(spark):
    with setting(spark, TASK_ROWS_SETTING, 2000):
        yield


def group_by_key(rows) -> dict:
    grouped = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[2], row[0])):
        grouped[row[1]].append(row)
    return grouped


def test_trailing_metrics_match_python_reference(table, rows, any_task_size):
    expected = {}
    for series in group_by_key(rows).values():
        amounts = [row[3] for row in series]
        for index, row in enumerate(series):
            non_null = [
                a for a in amounts[max(index - 6, 0) : index + 1] if a is not None
            ]
            previous = amounts[index - 1] if index else None
            change = None if None in (previous, row[3]) else row[3] - previous
            expected[row[0]] = (
                sum(non_null) / len(non_null) if non_null else None,
                change,
            )
    metrics = {"mean": trailing_mean("amount", 7), "change": row_difference("amount")}
    result_df = with_trailing(table, "key", ORDER_COLUMNS, metrics)
    assert result_df.columns == [*table.columns, *metrics]
    assert values(result_df, *metrics, by="id") == expected


def test_skewed_keys_and_days_are_split_across_window_partitions(table, modest_tasks):
    metrics = {"place": TrailingMetric(6, F.row_number().over)}
    assert (
        with_trailing(table, "key", ORDER_COLUMNS, metrics)
        .agg(F.max("place"))
        .first()[0]
        < 2000
    )


def test_only_keys_exceeding_task_size_are_skewed(table, rows, modest_tasks):
    sizes = {
        key: len(series)
        for key, series in group_by_key(rows).items()
        if key in ("hot", None)
    }
    assert find_skewed_keys(table, "key") == pytest.approx(sizes, rel=0.2)


def test_ranks_match_python_reference(table, rows, any_task_size):
    scores = sorted(math.inf if row[4] is None else row[4] for row in rows)
    first_index = {score: index for index, score in reversed(list(enumerate(scores)))}
    last_index = {score: index for index, score in enumerate(scores)}
    expected = {}
    for row in rows:
        score = math.inf if row[4] is None else row[4]
        expected[row[0]] = (
            first_index[score] / (ROW_COUNT - 1),
            (first_index[score] + last_index[score]) / 2 + 1,
        )
    rank = Rank("rank")
    ranked_df = with_ranks(table, ["id"], {"rank": col("score")})
    result_df = ranked_df.select(
        "id", rank.percent.alias("percent"), rank.mean.alias("mean")
    )
    assert values(result_df, "percent", "mean", by="id") == expected


@pytest.mark.parametrize(
    ("scores", "percents"),
    [
        ([], []),
        ([10.0], [0]),
        ([None, None], [0, 0]),
        ([7.0, 7.0, 7.0], [0, 0, 0]),
        ([10.0, 20.0, 20.0, 30.0, None], [0, 0.25, 0.25, 0.75, 1]),
        ([-math.inf, 0.0, math.inf, math.nan, None], [0, 0.25, 0.5, 0.75, 1]),
    ],
)
def test_percent_rank_edge_cases(spark, scores, percents):
    scores_df = materialize(
        local_frame(spark, enumerate(scores), "id int, score double"), "odd"
    )
    with setting(spark, TASK_ROWS_SETTING, 1):
        ranked_df = with_ranks(scores_df, ["id"], {"rank": col("score")})
    result_df = ranked_df.withColumn("percent", Rank("rank").percent)
    assert values(result_df, "percent", by="id") == dict(enumerate(percents))


def test_medians_within_groups_are_exact(table, rows, any_task_size):
    expected = {
        key: statistics.median(row[4] for row in series if row[4] is not None)
        for key, series in group_by_key(rows).items()
    }
    ranked_df = with_ranks(table, ["id"], {"rank": col("score")}, within=["key"])
    medians_df = ranked_df.groupBy("key").agg(
        Rank("rank").median(col("score")).alias("median")
    )
    assert values(medians_df, "median", by="key") == expected


def test_ranking_splits_skewed_value_across_partitions(spark, table, modest_tasks):
    ranked_df = with_ranks(table, ["id"], {"rank": col("score")})
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        partition_stats = (
            ranked_df.groupBy(spark_partition_id())
            .agg(count("*"), F.max("rank"))
            .collect()
        )
    assert max(stats[1] for stats in partition_stats) < ROW_COUNT / 4


def test_ranking_splits_skewed_value_without_broadcast_joins(spark, table):
    with (
        setting(spark, TASK_ROWS_SETTING, 3),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        setting(spark, "spark.sql.adaptive.enabled", False),
    ):
        ranked_df = with_ranks(table, ["id"], {"rank": col("score")})
        partition_stats = (
            ranked_df.groupBy(spark_partition_id())
            .agg(count("*"), F.max("rank"))
            .collect()
        )
    assert max(stats[1] for stats in partition_stats) < ROW_COUNT / 4


def test_row_numbers_have_no_gaps(table, rows, any_task_size):
    sorted_rows = sorted(rows, key=lambda row: (row[2], row[0]))
    expected = {row[0]: row_number for row_number, row in enumerate(sorted_rows, 1)}
    assert (
        values(with_row_numbers(table, "place", ORDER_COLUMNS), "place", by="id")
        == expected
    )


def test_sampled_bounds_produce_balanced_ranges(table, modest_tasks):
    bounds = sample_bounds(table, {"id": col("id")}, ROW_COUNT)["id"]
    sizes = values(
        bounds.with_count_below(table, "n", col("id")).groupBy("n").count(), "count"
    )
    assert sum(sizes) == ROW_COUNT
    assert max(sizes) < 1.5 * ROW_COUNT / len(sizes)


def test_deduplication_keeps_latest_version_per_key_and_day(table, rows, any_task_size):
    latest_ids = {
        (row[1], row[2]): row[0] for row in sorted(rows, key=lambda row: row[0])
    }
    assert values(latest_per_day(table, "key", "day"), "id") == sorted(
        latest_ids.values()
    )


def test_last_rows_are_numbered_newest_first(table, rows):
    expected = {
        row[0]: row_number
        for series in group_by_key(rows).values()
        for row_number, row in enumerate(series[:-4:-1], 1)
    }
    assert (
        values(last_rows(table, ["key"], ORDER_COLUMNS, 3, "place"), "place", by="id")
        == expected
    )


def test_top_rows_are_numbered_in_order(table, rows):
    top_ids = sorted((row[0] for row in rows), reverse=True)[:3]
    top_df = top_rows(table, [desc("id")], 3)
    assert values(top_df, "id", by="place") == dict(enumerate(top_ids, 1))


def test_peaks_and_distinct_days(table, rows):
    expected = {}
    for key, series in group_by_key(rows).items():
        days = {row[2] for row in series}
        label = max(str(row[0] % 3) for row in series)
        peak = max(row[0] for row in series)
        expected[key] = (label, peak, min(days), max(days), len(days))
    labelled_df = table.withColumn("label", pmod("id", lit(3)).cast("string"))
    span_columns = ("first_reported_date", "last_reported_date", "days_with_data")
    peaks_with_span_df = peaks_and_span(
        labelled_df, ["key"], "day", {"peak": "id"}, ["label"]
    )
    peaks_df = peaks_by_key(labelled_df, ["key"], {"peak": "id"}, ["label"])
    assert (
        values(peaks_with_span_df, "label", "peak", *span_columns, by="key") == expected
    )
    assert values(peaks_df, "label", "peak", by="key") == {
        k: v[:2] for k, v in expected.items()
    }


def test_join_side_is_broadcast_only_if_known_to_be_small(spark, table):
    def get_join_plan() -> str:
        return get_physical_plan(spark.range(9).join(broadcast_if_small(table), "id"))

    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        assert "BroadcastHashJoin" in get_join_plan()
        with setting(spark, TASK_ROWS_SETTING, 10):
            assert "BroadcastHashJoin" not in get_join_plan()
    assert not is_small(spark.sparkContext.parallelize([(1,)]).toDF("id int"))
