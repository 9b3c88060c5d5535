from __future__ import annotations

import math
from collections import Counter

import pytest

from epipanel.llm.mixing import listed_weights, mix_sources, plan_mix, source_mix
from epipanel.llm.tables import read_table
from tests.llm.corpora import generate_text, split_words

SCHEMA = "doc_id bigint, text string, source string, size string"


def test_plan_caps_and_redistributes_targets_and_fits_sampling_rates(spark):
    sizes = {
        "B": [10] * 4,
        "a": range(1, 81),
        "é": range(1, 61),
        None: [*range(1, 41), 0],
    }
    rows = [
        (n, generate_text(n, size), source, "own")
        for source in sizes
        for n, size in enumerate(sizes[source])
    ]
    plan = plan_mix(
        spark.createDataFrame([*rows, (None, None, "a", None)], SCHEMA)
    ).collect()
    # The budget is 1.5 * 5930 words. The sources weighted 3, 2 and 3 are capped at twice their
    # size, and "a" gets the remainder.
    targets = {"B": 80, "é": 3660, None: 1640, "a": 8895 - 5380}
    assert len(plan) == len(rows) + 1
    for source, target in targets.items():
        source_rows = [row for row in plan if row.row.source == source]
        assert {(row.target, row.source_size) for row in source_rows} == {
            (target, sum(sizes[source]))
        }
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            target, abs=1
        )
        assert (
            abs(sum(row.copies * row.size for row in source_rows) - target)
            <= max(sizes[source]) / 2
        )
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 2
            for row in source_rows
        )
    log_rates_per_word = [
        math.log(row.rate) / row.size
        for row in plan
        if row.row.source == "a" and row.size
    ]
    assert log_rates_per_word == pytest.approx([log_rates_per_word[0]] * 80, rel=1e-4)


def test_mix_preserves_columns_and_drops_unlisted_sources(spark):
    rows = [(1, "a b", "x", "own"), (1, "a b", "x", "own"), (2, "c d e f", "y", None)]
    weights = listed_weights(
        spark.createDataFrame([("x", 1)], "source string, weight int")
    )
    mixed = mix_sources(
        spark.createDataFrame(rows, SCHEMA), weights=weights, max_copies=3
    )
    assert mixed.columns == ["doc_id", "text", "source", "size"]
    assert list(map(tuple, mixed.collect())) == [rows[0]] * 6


def test_splitting_skewed_source_with_large_document_does_not_change_mix(
    spark, request
):
    rows = [
        (n, generate_text(n, 5 + n % 9), "hot" if n % 4 else "rest", None)
        for n in range(200)
    ]
    docs = spark.createDataFrame([*rows, (200, "w " * 50_000, "hot", None)], SCHEMA)
    expected = sorted(plan_mix(docs).collect())
    request.getfixturevalue("tiny_tasks")
    assert sorted(plan_mix(docs.repartition(5)).collect()) == expected


def test_sample_sources_meet_targets_within_tolerance(spark, sample_dir):
    docs = {
        doc.doc_id: doc for doc in read_table(spark, sample_dir, "documents").collect()
    }
    sampled_word_counts, targets = Counter(), {}
    for row in source_mix(spark, sample_dir).collect():
        doc = docs.pop(row.doc_id)
        assert row.size == len(split_words(doc.text)) and row.taken <= 2 * row.size
        sampled_word_counts[doc.source] += row.taken
        targets[doc.source] = row.target
    assert not docs and sampled_word_counts == pytest.approx(targets, rel=0.02)
