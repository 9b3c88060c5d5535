"""Preprocess raw documents into a mixed, tokenized corpus for language model training.

Each stage consumes the full output of the previous one. Stage outputs are written to shared
cluster storage and read back, so losing an executor recomputes at most part of one stage.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from epipanel.llm.jaccard import drop_near_duplicates
from epipanel.llm.mixing import mix_sources
from epipanel.llm.piece_scan import load_default_model, tokenize
from epipanel.llm.quality import drop_low_quality, fit_from_labels, training_labels
from epipanel.llm.repeats import remove_repeats
from epipanel.llm.tables import read_table
from epipanel.llm.workspace import Workspace, write_table
from epipanel.session import create_session
from epipanel.sources.versioned import VersionLog


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return drop_low_quality(
        docs, fit_from_labels(docs, training_labels(spark, source_dir))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, source_dir: str
) -> DataFrame:
    """Remove exact and near-duplicate documents, keeping the lowest id in each cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, source_dir: str
) -> DataFrame:
    """Remove duplicated 200-byte substrings and recompute ``n_chars``."""
    return remove_repeats(docs).withColumn("n_chars", length("text").cast("bigint"))


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target, preserving document ids."""
    return mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace each document's text with its SentencePiece token ids."""
    return tokenize(docs, load_default_model())


STAGES = [
    ("quality_classifier", keep_good),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``source_dir``."""
    workspace = Workspace(spark)
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = workspace.finish(stage(spark, docs, source_dir), name)
    return docs


def resume(spark: SparkSession, source_dir: str, output_dir: str) -> dict[str, str]:
    """Like :func:`run`, but checkpoint to ``output_dir`` and return each stage's output path.

    Skips completed stages and reruns everything from the first incomplete one, so an interrupted
    run loses at most one stage. Each corpus therefore needs its own ``output_dir``.
    """
    docs = read_table(spark, source_dir, "documents")
    stage_paths = {}
    needs_run = False
    for name, stage in STAGES:
        version_log = VersionLog(spark, f"{output_dir}/{name}")
        needs_run = needs_run or version_log.newest() is None
        if needs_run:
            version_log.commit(partial(write_table, stage(spark, docs, source_dir)))
        stage_paths[name] = version_log.latest()
        docs = spark.read.parquet(stage_paths[name])
    return stage_paths


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and print how many rows each stage kept and where."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--sources", required=True, help="folder of documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the results of the stages"
    )
    args = parser.parse_args(argv)
    spark = create_session()
    for name, path in resume(spark, args.sources, args.output).items():
        print(name, spark.read.parquet(path).count(), path, sep="\t")


if __name__ == "__main__":
    main()
