"""Shared utilities for embedding similarity search."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, forall, isnotnull, row_number, size

from epipanel.llm.arrays import concat_ranges, mark_run_starts

MATCH_SCHEMA = "query_id bigint, vec_id bigint"


def get_valid_vectors(df: DataFrame) -> DataFrame:
    """Return one valid ``embedding`` per ``vec_id``, cast to an array of doubles.

    Rows are dropped if the id is null, or the vector is null, empty or has a null or non-finite
    component. The rest are deduplicated by id, keeping the lexicographically smallest vector.
    """
    vectors = df.selectExpr("bigint(vec_id)", "CAST(embedding AS array<double>)")
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    valid_df = vectors.filter(isnotnull("vec_id") & (size("embedding") > 0) & is_finite)
    return valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def count_and_width(vectors: DataFrame) -> tuple[int, int]:
    """Return the vector count and the maximum vector length (at least 1)."""
    count, width = vectors.agg(F.count("*"), F.max(size("embedding"))).first()
    return count, width or 1


def as_matrix(embeddings: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to a matrix with one row per vector, zero-padded to ``width``."""
    embeddings = (
        embeddings.combine_chunks()
        if isinstance(embeddings, pa.ChunkedArray)
        else embeddings
    )
    matrix = np.zeros((len(embeddings), width))
    matrix[np.arange(width) < embeddings.value_lengths().to_numpy()[:, None]] = (
        embeddings.flatten()
    )
    return matrix


def top_k_indices_per_query(
    queries: np.ndarray, costs: np.ndarray, ids: np.ndarray, k: int
) -> np.ndarray:
    """Return indices of the ``k`` lowest-cost matches per query, sorted by query, cost and id."""
    order = np.lexsort((ids, costs, queries))
    group_sizes = np.diff(
        np.flatnonzero(mark_run_starts(queries[order])), append=len(order)
    )
    return order[concat_ranges(0, group_sizes) < k]


def top_k_matches(matches: DataFrame, sort_order: Column, k: int) -> DataFrame:
    """Return the top ``k`` matches per query, breaking ties by the smaller id.

    Upstream tasks prune their own matches before this global ranking.
    """
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(sort_order, "vec_id")
    )
    top_k = matches.withColumn("rank", rank).filter(col("rank") <= k)
    return top_k.select("query_id", "rank", *matches.columns[1:])
