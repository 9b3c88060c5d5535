from __future__ import annotations

import zlib

import pytest

from epipanel.llm.quality import (
    drop_low_quality,
    fit_from_labels,
    fit_from_preferences,
    quality_ranking,
    score_quality,
    training_labels,
)
from epipanel.llm.tables import read_table
from tests.llm.corpora import create_documents_df, generate_text
from tests.support import values


def generate_junk_text(seed):
    """Generate synthetic low-quality text."""
    return generate_text(seed, 60).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def ranker(spark):
    pairs = [
        (generate_text(seed, 20 + 9 * seed), generate_junk_text(seed))
        for seed in range(30)
    ]
    return fit_from_preferences(
        spark.createDataFrame(pairs, "better string, worse string")
    )


def test_held_out_documents_are_classified_correctly(spark, sample_dir):
    labels = values(read_table(spark, sample_dir, "labels"), "quality", by="doc_id")
    rows = quality_ranking(spark, sample_dir).collect()
    held_out_ids = {row.doc_id for row in rows if row.held_out}
    assert held_out_ids == {
        doc_id for doc_id in range(1000) if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    assert held_out_ids.isdisjoint(values(training_labels(spark, sample_dir), "doc_id"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    for label, min_recall in ((0, 0.85), (1, 0.97)):
        is_correct = [
            r.predicted == label
            for r in rows
            if r.held_out and labels.get(r.doc_id) == label
        ]
        assert sum(is_correct) >= min_recall * len(is_correct)


def test_reject_share_rejects_lowest_scoring_fraction(spark, ranker):
    texts = [
        f"{generate_text(n, 200)} {generate_junk_text(0)[: 12 * n]}" for n in range(20)
    ]
    scored_df = score_quality(
        create_documents_df(spark, texts), ranker, reject_share=0.25
    )
    assert [predicted for _, predicted in values(scored_df, "score", "predicted")] == [
        0
    ] * 5 + [1] * 15


def test_filter_keeps_clean_documents_and_drops_junk(spark, ranker):
    clean_rows = [
        (None, generate_text(seed, 150), "own") for seed in (100, 101, 101, 102)
    ]
    schema = "doc_id bigint, text string, score string"
    for junk_rows in ([], [(1, generate_junk_text(200), None)]):
        filtered_df = drop_low_quality(
            spark.createDataFrame(clean_rows + junk_rows, schema), ranker
        )
        assert list(map(tuple, filtered_df.collect())) == clean_rows


def test_scores_null_empty_and_very_long_texts(spark, ranker):
    docs_df = create_documents_df(
        spark, [None, "", " ", "x", generate_text(1, 150_000)]
    ).selectExpr("*", "'own' score")
    scores = values(score_quality(docs_df, ranker), "score", by="doc_id")
    assert scores[0] == scores[1] and all(0 <= score <= 1 for score in scores.values())


def test_all_documents_pass_without_valid_labels_for_both_classes(spark):
    docs_df = create_documents_df(
        spark, [generate_text(1, 50), generate_junk_text(1), generate_junk_text(2)]
    )
    labels = [(0, 1), (0, 1), (1, 0), (1, 1), (2, None), (None, 0), (9, 0)]
    untrained_ranker = fit_from_labels(
        docs_df, spark.createDataFrame(labels, "doc_id bigint, quality int")
    )
    assert (
        values(score_quality(docs_df, untrained_ranker), "score", "predicted")
        == [(0.5, 1)] * 3
    )
