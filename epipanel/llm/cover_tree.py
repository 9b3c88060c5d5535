"""Exact top-k inner product search using cover trees on both the queries and the data.

Both sides are partitioned into blocks of bounded size, and each block's tree is built once. A task
runs a dual-tree traversal of one query tree against several data trees in turn (Curtin and Ram,
2014). A node pair is pruned when its score upper bound, derived from the centres and radii, is
below the lowest k-th best score among the query node's points.
"""

from __future__ import annotations

import io
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit, pmod, xxhash64

from epipanel.llm.arrays import concat_ranges
from epipanel.llm.tables import read_table
from epipanel.llm.vectors import (
    MATCH_SCHEMA,
    as_matrix,
    count_and_width,
    top_k_indices_per_query,
    top_k_matches,
    get_valid_vectors,
)
from epipanel.llm.workspace import Workspace

BLOCK_ROWS = 4096
SCALE = 256

_BASE = 1.3
_LEAF_POINTS = 32
_TREES_PER_TASK = 8
_ROUNDING = 1e-9
_NO_SCORE = -(2**63) + 1


@dataclass(frozen=True)
class CoverTree:
    """An array-backed cover tree. Each node is a range of points that starts with its centre.

    A node's children cover it with balls whose radius is the next lower power of ``_BASE`` and
    whose centres are more than that radius apart. The first child shares its parent's centre.
    Small nodes are not split.
    """

    ids: np.ndarray
    points: np.ndarray
    start: np.ndarray
    size: np.ndarray
    first_child: np.ndarray
    children: np.ndarray
    radius: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray) -> CoverTree:
        """Build a tree from one or more points."""
        order = np.arange(len(ids))
        spans = [(0, len(ids))]
        child_ranges = []
        radii = []

        def distances_to_centre(indices: np.ndarray) -> np.ndarray:
            offsets = points[indices] - points[indices[0]]
            return np.sqrt(np.einsum("ij,ij->i", offsets, offsets))

        for start, size in spans:
            uncovered = order[start : start + size].copy()
            first_child = len(spans)
            radii.append(distances_to_centre(uncovered).max())
            if size > _LEAF_POINTS and radii[-1] > 0:
                cover_radius = _BASE ** math.ceil(
                    math.log(radii[-1], _BASE) - 1 - _ROUNDING
                )
                while len(uncovered):
                    is_covered = distances_to_centre(uncovered) <= cover_radius
                    child = uncovered[is_covered]
                    uncovered = uncovered[~is_covered]
                    order[start : start + len(child)] = child
                    spans.append((start, len(child)))
                    start += len(child)
            child_ranges.append((first_child, len(spans) - first_child))
        node_arrays = *np.array(spans).T, *np.array(child_ranges).T, np.array(radii)
        return cls(ids[order], points[order], *node_arrays)

    def to_bytes(self) -> bytes:
        """Serialize the tree to bytes."""
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> CoverTree:
        """Deserialize a tree written by :meth:`to_bytes`."""
        return cls(**np.load(io.BytesIO(data)))


class DualTreeSearch:
    """Tracks the running top ``k`` matches for each point in a query tree."""

    def __init__(self, queries: CoverTree, k: int):
        self._queries, self._k = queries, k
        self._norms = np.linalg.norm(queries.points, axis=1)
        self._scores = np.full((len(queries.ids), k), _NO_SCORE)
        self._ids = np.zeros_like(self._scores)
        self.pairs_scored = 0

    def visit(self, data: CoverTree) -> None:
        """Search a data tree and update the top-k matches."""
        queries = self._queries
        norms = np.linalg.norm(data.points, axis=1)
        score_bound = norms.max() * self._norms.max()
        if score_bound >= 2**63:
            raise OverflowError(
                "The inner products may not fit a bigint. Choose a smaller scale."
            )
        exact_dtype = np.float64 if score_bound < 2**52 else np.int64
        stack = [(0, np.array([0]))]
        while stack:
            node, candidates = stack.pop()
            candidates = self._descend(node, data, norms, candidates)
            first_child, num_children = (
                queries.first_child[node],
                queries.children[node],
            )
            if num_children and len(candidates):
                stack += [
                    (child, candidates)
                    for child in range(first_child, first_child + num_children)
                ]
            elif len(candidates):
                indices = concat_ranges(data.start[candidates], data.size[candidates])
                points = data.points[indices]
                end = queries.start[node] + queries.size[node]
                for start in range(queries.start[node], end, _LEAF_POINTS):
                    query_slice = slice(start, min(start + _LEAF_POINTS, end))
                    self._score(
                        query_slice,
                        data.ids[indices],
                        points.astype(exact_dtype, copy=False),
                    )

    def _descend(
        self, node: int, data: CoverTree, norms: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Prune data nodes and expand the rest to leaves or nodes smaller than the query node."""
        queries, frontier = self._queries, []
        centre = queries.start[node]
        radius = queries.radius[node]
        threshold = self._scores[centre : centre + queries.size[node], -1].min()
        query_norm_bound = self._norms[centre] + radius
        while len(candidates):
            centres = data.start[candidates]
            radii = data.radius[candidates]
            scores = data.points[centres] @ queries.points[centre]
            slack = radius * norms[centres] + _ROUNDING * query_norm_bound * (
                norms[centres] + radii
            )
            if len(candidates) > self._k:
                # Use the lower bound met by k + 1 centres, since one may be a query's self-match.
                threshold = max(
                    threshold, np.partition(scores - slack, -self._k - 1)[-self._k - 1]
                )
            candidates = candidates[
                scores + slack + radii * query_norm_bound >= threshold
            ]
            is_larger = (data.radius[candidates] >= radius) | (
                queries.children[node] == 0
            )
            should_expand = is_larger & (data.children[candidates] > 0)
            frontier.append(candidates[~should_expand])
            candidates = candidates[should_expand]
            candidates = concat_ranges(
                data.first_child[candidates], data.children[candidates]
            )
        return np.concatenate(frontier)

    def _score(self, query_slice: slice, ids: np.ndarray, points: np.ndarray) -> None:
        scores = (
            self._queries.points[query_slice].astype(points.dtype) @ points.T
        ).astype(np.int64)
        self.pairs_scored += scores.size
        scores[self._queries.ids[query_slice, None] == ids] = _NO_SCORE
        scores = np.hstack([self._scores[query_slice], scores])
        k = self._k
        query_idx, match_idx = np.nonzero(
            scores >= np.partition(scores, -k)[:, -k, None]
        )
        previous_ids = self._ids[query_slice][query_idx, np.minimum(match_idx, k - 1)]
        candidate_ids = np.where(
            match_idx < k, previous_ids, ids[np.maximum(match_idx - k, 0)]
        )
        scores = scores[query_idx, match_idx]
        top_k = top_k_indices_per_query(query_idx, -scores, candidate_ids, k).reshape(
            -1, k
        )
        self._scores[query_slice], self._ids[query_slice] = (
            scores[top_k],
            candidate_ids[top_k],
        )

    def matches(self) -> pa.Table:
        """Return the ``query_id``, ``vec_id`` and ``score`` of all matches."""
        query_idx, match_idx = np.nonzero(self._scores > _NO_SCORE)
        columns = (
            self._queries.ids[query_idx],
            self._ids[query_idx, match_idx],
            self._scores[query_idx, match_idx],
        )
        return pa.table(list(columns), ["query_id", "vec_id", "score"])


def _build_trees(
    vectors: DataFrame, num_blocks: int, dim: int, scale: int
) -> DataFrame:
    def build_tree(rows: pa.Table) -> pa.Table:
        points = np.floor(scale * as_matrix(rows["embedding"], dim))
        tree = CoverTree.build(rows["vec_id"].to_numpy(), points)
        return pa.table({"block": rows["block"][:1], "tree": [tree.to_bytes()]})

    bucketed = vectors.withColumn("block", pmod(xxhash64("vec_id"), lit(num_blocks)))
    return bucketed.groupBy("block").applyInArrow(
        build_tree, "block bigint, tree binary"
    )


def find_top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    scale: int = SCALE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Components are
    quantized to ``floor(scale * x)`` so that inner products are exact integers. Ties go to the
    smaller ID, and a query never matches its own ID. See :func:`get_valid_vectors` for how invalid
    and duplicate rows are handled; shorter vectors are zero-padded. Results do not depend on
    ``block_rows``.
    """
    workspace = Workspace(data.sparkSession)
    vector_dfs = [
        workspace.store(get_valid_vectors(df), "vectors") for df in (queries, data)
    ]
    counts, dims = zip(*map(count_and_width, vector_dfs))
    num_query_blocks, num_data_blocks = block_counts = [
        count // block_rows + 1 for count in counts
    ]
    query_trees, data_trees = (
        workspace.store(_build_trees(df, num_blocks, max(dims), scale), "trees")
        for df, num_blocks in zip(vector_dfs, block_counts)
    )
    workspace.release(*vector_dfs)

    def search_trees(query_rows: pa.Table, data_rows: pa.Table) -> pa.Table:
        if not query_rows.num_rows:
            return pa.table(
                dict.fromkeys(["query_id", "vec_id", "score"], np.empty(0, np.int64))
            )
        search = DualTreeSearch(CoverTree.from_bytes(query_rows["tree"][0].as_py()), k)
        for tree in data_rows["tree"]:
            search.visit(CoverTree.from_bytes(tree.as_py()))
        return search.matches()

    parallelism = data.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        -(-num_data_blocks // _TREES_PER_TASK),
        min(num_data_blocks, parallelism // num_query_blocks),
    )
    left = query_trees.selectExpr(
        "block", f"explode(sequence(0L, {num_shards - 1})) AS lane", "tree"
    )
    right = data_trees.selectExpr(f"block % {num_shards} AS lane", "tree").selectExpr(
        f"explode(sequence(0L, {num_query_blocks - 1})) AS block", "*"
    )
    cogrouped = left.groupBy("block", "lane").cogroup(right.groupBy("block", "lane"))
    return top_k_matches(
        cogrouped.applyInArrow(search_trees, f"{MATCH_SCHEMA}, score bigint"),
        desc("score"),
        k,
    )


def exact_top_k(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the top five inner product matches for every 50th embedding, excluding self-matches."""
    data = read_table(spark, source_dir, "embeddings")
    return find_top_inner_products(data.filter("vec_id % 50 = 0"), data, 5)
