"""Read corpus tables, stored under one directory as ``<name>.parquet`` files or directories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, struct

from epipanel.operators.sizing import repartition_for_parsing


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a corpus table with all of its columns."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def repartition_small_input(docs: DataFrame) -> DataFrame:
    """Repartition documents across all cores if there are fewer input files than cores."""
    num_cores = docs.sparkSession.sparkContext.defaultParallelism
    return (
        repartition_for_parsing(docs, "text")
        if len(docs.inputFiles()) < num_cores
        else docs
    )


def rename_by_position(docs: DataFrame) -> DataFrame:
    """Rename all columns except ``text`` by position to avoid collisions with temporary columns."""
    return docs.toDF(
        *(name if name == "text" else f"_{i}" for i, name in enumerate(docs.columns))
    )


def pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Keep ``doc_id`` and ``text``; nest the rest in a struct so operators don't overwrite them."""
    return docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )


def unpack_extra_columns(packed_docs: DataFrame) -> DataFrame:
    """Restore the columns packed by :func:`pack_extra_columns`, keeping the current ``text``."""
    return packed_docs.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def in_fold(num_folds: int, fold: int) -> Column:
    """Check if the ``doc_id`` string's CRC-32 modulo ``num_folds`` is ``fold``; false for null."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
