from __future__ import annotations

import pytest
from pyspark.errors import SparkRuntimeException

from corpus_pipeline import STAGES, main, run
from epipanel.llm.piece_scan import load_default_model
from epipanel.llm.tables import read_table
from epipanel.scratch import materialize
from tests.llm.corpora import generate_text
from tests.support import values

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string"


def write_corpus(spark, corpus_dir, docs, labels):
    spark.createDataFrame(docs, DOCUMENT_SCHEMA).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    labels = spark.createDataFrame(labels, "doc_id bigint, quality int")
    labels.write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    # Synthetic documents: clean text, two sharing a passage, edge cases, duplicates, and junk.
    passage = generate_text(99, 60)
    clean = {doc_id: generate_text(doc_id, 150) for doc_id in range(20)}
    clean |= {20: generate_text(20, 9000), 21: None, 22: "", None: "x"}
    overlapping = {
        23: f"{generate_text(23, 90)}<{passage}>",
        24: f"{generate_text(24, 90)}[{passage}]",
    }
    duplicates = {25: clean[1], 26: clean[2] + " more"}
    junk = {
        doc_id: generate_text(doc_id, 90).upper().replace(" ", "!! ")
        for doc_id in range(30, 40)
    }
    texts = clean | overlapping | duplicates | junk
    rows = [(doc_id, text, None, None, None, "own") for doc_id, text in texts.items()]
    corpus_dir = write_corpus(
        spark, tmp_path, rows, [(doc_id, int(doc_id not in junk)) for doc_id in texts]
    )

    stage_dfs = [read_table(spark, corpus_dir, "documents")]
    for name, stage in STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], corpus_dir), name))
    _, filtered_df, deduplicated_df, trimmed_df, mixed_df, encoded_df = stage_dfs
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    assert values(filtered_df, "text", by="doc_id") == clean | overlapping | duplicates
    assert values(deduplicated_df, "text", by="doc_id") == clean | overlapping
    expected_texts = clean | {
        doc_id: text.replace(passage, "") for doc_id, text in overlapping.items()
    }
    assert values(trimmed_df, "text", by="doc_id") == expected_texts
    assert values(trimmed_df, "n_chars", by="doc_id")[23] == len(expected_texts[23])
    assert (
        mixed_df.count() == encoded_df.count()
        and mixed_df.count() > mixed_df.distinct().count()
    )
    processor = load_default_model().processor()
    assert all(
        row.token_ids == processor.encode(expected_texts[row.doc_id])
        for row in encoded_df.collect()
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert run(spark, write_corpus(spark, tmp_path, [], [])).collect() == []


def test_rerun_resumes_from_failed_stage(spark, tmp_path, monkeypatch, capsys):
    started_stages = []
    conditions = {"first": "doc_id > 0", "second": "isnull(assert_true(doc_id < 3))"}

    def make_stage(name):
        def filter_docs(spark, docs_df, source_dir):
            started_stages.append(name)
            return docs_df.filter(conditions[name])

        return name, filter_docs

    monkeypatch.setattr("corpus_pipeline.STAGES", list(map(make_stage, conditions)))
    corpus_dir = write_corpus(
        spark, tmp_path, [(doc_id, "x", None, None, 1, None) for doc_id in range(4)], []
    )
    argv = ["--sources", corpus_dir, "--output", str(tmp_path / "out")]
    with pytest.raises(SparkRuntimeException):
        main(argv)
    conditions["second"] = "doc_id < 3"
    capsys.readouterr()
    main(argv)
    assert started_stages == ["first", "second", "second"]
    report = [line.split("\t")[:2] for line in capsys.readouterr().out.splitlines()]
    assert report == [["first", "3"], ["second", "2"]]
