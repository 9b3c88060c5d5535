from __future__ import annotations

import numpy as np
import pytest

from epipanel.llm.cover_tree import (
    CoverTree,
    DualTreeSearch,
    exact_top_k,
    find_top_inner_products,
)
from epipanel.llm.neighbours import NeighbourIndex, adaptive_scan, nearest_neighbours
from epipanel.llm.tables import read_table
from tests.support import values

SCHEMA = "vec_id bigint, embedding array<double>, score string"
EDGE_CASE_VECTORS = {
    0: [1.0, 0.0],
    1: [0.5, 0.0],
    2: [0.5],
    3: [0.0, 0.0],
    4: None,
    5: [],
    6: [1.0, None],
    7: [float("nan"), 1.0],
    8: [float("-inf"), 1.0],
    None: [1.0, 0.0],
}


def table(spark, vectors):
    return spark.createDataFrame(
        [(vec_id, vector, "own") for vec_id, vector in vectors], SCHEMA
    )


def generate_clustered_points(n_points, n_dims):
    """Generate points in 20 clusters, with a third of the points identical."""
    rng = np.random.default_rng(0)
    points = rng.normal(size=(20, n_dims))[np.arange(n_points) % 20]
    points += 0.2 * rng.normal(size=points.shape)
    points[::3] = points[0]
    return points


def sample_points(spark, source_dir):
    rows = sorted(read_table(spark, source_dir, "embeddings").collect())
    return np.array([row.embedding for row in rows])


def brute_force(points, query_step, k, score_fn, sort_sign):
    matches = []
    for query_id in range(0, len(points), query_step):
        scores = score_fn(points, points[query_id])
        top_ids = [
            vec_id
            for vec_id in np.argsort(sort_sign * scores, kind="stable")
            if vec_id != query_id
        ][:k]
        matches += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return matches


def top_k_by_inner_product(points, query_step, k):
    return brute_force(
        np.floor(256 * points).astype(np.int64), query_step, k, np.matmul, -1
    )


def assert_recall(result_df, points, query_step):
    ground_truth = brute_force(
        points,
        query_step,
        10,
        lambda vectors, query: np.linalg.norm(vectors - query, axis=1),
        1,
    )
    rows = sorted(result_df.collect())
    assert [row[:2] for row in rows] == [match[:2] for match in ground_truth]
    assert rows == sorted(rows, key=lambda row: (row.query_id, row.score, row.vec_id))
    exact_distances = [
        np.linalg.norm(points[row.query_id] - points[row.vec_id]) for row in rows
    ]
    assert [row.score for row in rows] == pytest.approx(exact_distances, rel=1e-12)
    assert len(
        {row[::2] for row in rows} & {match[::2] for match in ground_truth}
    ) >= 0.9 * len(ground_truth)


@pytest.mark.parametrize("width, size", [(3, 1), (40, 1e6)])
def test_top_inner_products_are_exact_across_multiple_trees(spark, width, size):
    points = size * generate_clustered_points(1500, width)
    vectors_df = table(spark, enumerate(points.tolist()))
    result_df = find_top_inner_products(
        vectors_df.filter("vec_id % 2 = 0"), vectors_df, 4, block_rows=300
    )
    assert sorted(map(tuple, result_df.collect())) == top_k_by_inner_product(
        points, 2, 4
    )


def test_dual_tree_search_prunes_most_pairs_of_clustered_points():
    points = np.floor(256 * generate_clustered_points(3000, 8))
    tree = CoverTree.build(np.arange(3000), points)
    for start, size, radius in zip(tree.start, tree.size, tree.radius):
        distances = np.linalg.norm(
            tree.points[start : start + size] - tree.points[start], axis=1
        )
        assert distances.max() == pytest.approx(radius)
    search = DualTreeSearch(tree, 5)
    search.visit(tree)
    assert search.pairs_scored < 0.4 * 3000**2


def test_exact_top_k_matches_brute_force_on_sample_data(spark, large_sample_dir):
    expected = top_k_by_inner_product(sample_points(spark, large_sample_dir), 50, 5)
    assert (
        sorted(map(tuple, exact_top_k(spark, large_sample_dir).collect())) == expected
    )


def test_adaptive_scan_prunes_distant_vectors_and_keeps_neighbours():
    points = np.random.default_rng(0).normal(size=(500, 64))
    sq_distances = ((points[:20, None] - points) ** 2).sum(axis=2)
    thresholds = np.sort(sq_distances)[:, 10]
    query_idx, row_idx = adaptive_scan(
        np.hsplit(points[:20], 4), np.hsplit(points, 4), thresholds, 10
    )
    assert (sq_distances[query_idx, row_idx] <= thresholds[query_idx]).all() and len(
        query_idx
    ) >= 0.98 * 20 * 11


def test_index_splits_skewed_inverted_list_and_maintains_recall(spark):
    points = generate_clustered_points(1500, 40)
    vectors_df = table(spark, enumerate(points.tolist()))
    index = NeighbourIndex.build(vectors_df, sample_rows=400, part_rows=50)
    sizes = values(index.parts.selectExpr("size(ids) AS size"), "size")
    assert sum(sizes) == 1500 and max(sizes) < 100
    assert_recall(index.search(vectors_df.filter("vec_id % 7 = 0"), 10), points, 7)


def test_nearest_neighbours_recall_on_sample_data(spark, large_sample_dir):
    points = sample_points(spark, large_sample_dir)
    assert_recall(nearest_neighbours(spark, large_sample_dir), points, 100)


def test_search_handles_invalid_and_duplicate_vectors(spark):
    vectors_df = table(spark, [*EDGE_CASE_VECTORS.items()] * 2)
    queries_df = vectors_df.filter("vec_id NOT IN (1, 2, 3)")
    top_products = sorted(
        map(tuple, find_top_inner_products(queries_df, vectors_df, 5).collect())
    )
    assert top_products == [(0, 1, 1, 32768), (0, 2, 2, 32768), (0, 3, 3, 0)]
    neighbours = sorted(
        map(tuple, NeighbourIndex.build(vectors_df).search(queries_df, 5).collect())
    )
    assert neighbours == [(0, 1, 1, 0.5), (0, 2, 2, 0.5)]


def test_empty_input_returns_no_rows(spark):
    empty_df = table(spark, [])
    assert find_top_inner_products(empty_df, empty_df, 5).collect() == []
    assert NeighbourIndex.build(empty_df).search(empty_df, 5).collect() == []


def test_query_can_have_more_dimensions_than_indexed_vectors(spark):
    schema = "vec_id bigint, embedding array<double>"
    vectors_df = spark.createDataFrame(
        [(1, [1.0]), (2, [1.0, 3.0]), (3, [9.0, 9.0])], schema
    )
    queries_df = spark.createDataFrame([(0, [1.0, 0.0, 4.0])], schema)
    result_df = NeighbourIndex.build(vectors_df).search(queries_df, 2)
    assert sorted(result_df.collect()) == [(0, 1, 1, 4.0), (0, 2, 2, 5.0)]
