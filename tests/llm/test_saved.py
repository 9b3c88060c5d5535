"""Test that models return the same results after save and load, even when fitted on empty data."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from epipanel.llm.class_model import ClassModel, score_texts, train_class_model
from epipanel.llm.neighbours import NeighbourIndex
from epipanel.llm.quality import Ranker
from tests.llm.corpora import create_documents_df, generate_text
from tests.support import assert_same_rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def test_saved_ranker_round_trips_and_cannot_be_overwritten(spark, tmp_path):
    Ranker(np.array([0.1, -2.0]), 0.3).save(spark, str(tmp_path))
    with pytest.raises(AnalysisException):
        Ranker(np.zeros(2)).save(spark, str(tmp_path))
    loaded = Ranker.load(spark, str(tmp_path))
    assert (loaded.weights.tolist(), loaded.offset) == ([0.1, -2.0], 0.3)


@pytest.mark.parametrize("size", [8, 0])
def test_loaded_class_model_returns_same_scores(spark, tmp_path, size):
    training_df = create_documents_df(
        spark, [generate_text(seed, 80) for seed in range(size)]
    )
    fitted = train_class_model(training_df, classes=5, sweeps=1)
    fitted.save(str(tmp_path))
    loaded = ClassModel.load(spark, str(tmp_path))
    docs_df = create_documents_df(spark, [generate_text(1, 99), None])
    assert_same_rows(
        score_texts(docs_df, loaded).collect(), score_texts(docs_df, fitted).collect()
    )


@pytest.mark.parametrize("size", [200, 0])
def test_loaded_index_returns_same_neighbours(spark, tmp_path, size):
    rows = list(enumerate(np.random.default_rng(0).normal(size=(200, 20)).tolist()))
    original = NeighbourIndex.build(spark.createDataFrame(rows[:size], VECTOR_SCHEMA))
    original.save(str(tmp_path))
    loaded = NeighbourIndex.load(spark, str(tmp_path))
    queries_df = spark.createDataFrame(rows[:5], VECTOR_SCHEMA)
    assert_same_rows(
        loaded.search(queries_df, 3).collect(), original.search(queries_df, 3).collect()
    )
