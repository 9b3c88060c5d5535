"""Approximate nearest neighbour search with adaptive dimension sampling (Gao and Long, 2023).

Vectors are assigned to inverted lists by nearest centroid, randomly rotated and stored in column
blocks. After a random rotation, the distance over the first few dimensions estimates the full
distance. After each block, a hypothesis test therefore prunes candidates that almost certainly
exceed the query's current k-th distance. Exact distances are computed for the remaining candidates.

Each query first scans its nearest list to get a distance threshold, then scans the other lists it
probes. The number of probes is calibrated against a brute-force search of the indexed data.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc,
    broadcast,
    ceil,
    col,
    exists,
    explode,
    expr,
    lit,
    pmod,
    xxhash64,
)

from epipanel.llm.arrays import list_array
from epipanel.llm.saved import load_arrays, save_arrays
from epipanel.llm.tables import read_table
from epipanel.llm.vectors import (
    MATCH_SCHEMA,
    as_matrix,
    count_and_width,
    top_k_indices_per_query,
    top_k_matches,
    get_valid_vectors,
)
from epipanel.llm.workspace import Workspace, write_table
from epipanel.operators.frames import local_frame

SAMPLE_ROWS = 32_768
CALIBRATION_ROWS = 256
PART_ROWS = 4096
TARGET_RECALL = 0.98

# The probability of pruning a true neighbour in one test decays like exp(-_CONFIDENCE ** 2).
_CONFIDENCE = 2.1
_BLOCK_COLUMNS = 16
_SAMPLED_PER_LIST = 16
_LLOYD_STEPS = 10
_PAIR_BATCH_SIZE = 2**16
_ROUNDING = 1e-12
_SCORED_MATCHES_SCHEMA = f"{MATCH_SCHEMA}, score double"
_PARTS_SCHEMA = "list int, part int, ids array<bigint>, vectors array<double>, blocks array<array<double>>"


def _squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", rows, rows)


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return _squared_norms(left)[:, None] + _squared_norms(right) - 2 * left @ right.T


def _batch_slices(rows: int, pairs_per_row: int) -> Iterator[slice]:
    batch_size = max(_PAIR_BATCH_SIZE // pairs_per_row, 1)
    return (
        slice(start, start + batch_size) for start in range(0, max(rows, 1), batch_size)
    )


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    slices = _batch_slices(len(vectors), len(centroids))
    return np.concatenate(
        [_squared_distances(vectors[s], centroids).argmin(axis=1) for s in slices]
    )


def _fit_k_means(sample: np.ndarray, num_lists: int) -> np.ndarray:
    centroids = np.resize(sample, (num_lists, sample.shape[1]))
    for _ in range(_LLOYD_STEPS):
        labels = _find_nearest_centroids(sample, centroids)
        sizes = np.bincount(labels, None, num_lists)[:, None]
        sums = np.column_stack(
            [np.bincount(labels, column, num_lists) for column in sample.T]
        )
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
    return centroids


def _column_blocks(vectors: np.ndarray, rotation: np.ndarray) -> list[np.ndarray]:
    starts = range(0, len(rotation), _BLOCK_COLUMNS)
    return [vectors @ rotation[:, start : start + _BLOCK_COLUMNS] for start in starts]


def _filter_nonzero_vectors(rows: DataFrame) -> DataFrame:
    return get_valid_vectors(rows.filter(exists("embedding", lambda x: x != 0)))


def _align_to_index_width(
    queries: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the queries padded or truncated to ``width``, and the squared norms of the excess."""
    padded = as_matrix(
        queries, max(width, pc.max(pc.list_value_length(queries)).as_py() or 0)
    )
    return padded[:, :width], _squared_norms(padded[:, width:])


def _read_part(
    parts: pa.Table | pa.RecordBatch, row: int
) -> tuple[np.ndarray, np.ndarray]:
    ids = parts["ids"][row].values.to_numpy()
    return ids, parts["vectors"][row].values.to_numpy().reshape(len(ids), -1)


def adaptive_scan(
    query_blocks: list[np.ndarray],
    blocks: list[np.ndarray],
    sq_radii: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and vector indices of the candidate pairs that remain after pruning.

    Both inputs are rotated column blocks. Exact distances are computed first for the candidates
    closest after one block, since they may tighten the squared distance bounds ``sq_radii``.
    """
    partial_dists = _squared_distances(query_blocks[0], blocks[0])
    width = sum(b.shape[1] for b in blocks)
    if partial_dists.shape[1] > k:
        top_idx = np.argpartition(partial_dists, k, axis=1)[:, : k + 1]
        exact_dists = sum(
            ((b[top_idx] - q[:, None]) ** 2).sum(axis=2)
            for q, b in zip(query_blocks, blocks)
        )
        sq_radii = np.minimum(sq_radii, exact_dists.max(axis=1))
    sq_radii = sq_radii + _ROUNDING * (
        sq_radii + sum(map(_squared_norms, query_blocks))
    )

    def get_thresholds(num_dims: int) -> np.ndarray:
        return sq_radii * (
            num_dims / width * (1 + _CONFIDENCE / math.sqrt(num_dims)) ** 2
        )

    num_dims = blocks[0].shape[1]
    query_idx, vec_idx = np.nonzero(
        partial_dists <= np.minimum(get_thresholds(num_dims), sq_radii)[:, None]
    )
    partial_dists = partial_dists[query_idx, vec_idx]
    for query_block, block in zip(query_blocks[1:], blocks[1:]):
        partial_dists, num_dims = (
            partial_dists + _squared_norms(query_block[query_idx] - block[vec_idx]),
            num_dims + block.shape[1],
        )
        unpruned = np.flatnonzero(
            partial_dists <= np.minimum(get_thresholds(num_dims), sq_radii)[query_idx]
        )
        query_idx = query_idx[unpruned]
        vec_idx = vec_idx[unpruned]
        partial_dists = partial_dists[unpruned]
    return query_idx, vec_idx


def _scan_part(
    rotation: np.ndarray, k: int, part: pa.Table, probes: pa.Table
) -> pa.Table:
    matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if part.num_rows:
        ids, vectors = _read_part(part, 0)
        blocks = [
            block.values.to_numpy().reshape(len(ids), -1) for block in part["blocks"][0]
        ]
        for batch in (probes[s] for s in _batch_slices(len(probes), len(ids))):
            queries, excess_sq_norms = _align_to_index_width(
                batch["embedding"], len(rotation)
            )
            sq_radii = batch["radius"].to_numpy() ** 2
            query_idx, vec_idx = adaptive_scan(
                _column_blocks(queries, rotation), blocks, sq_radii, k
            )
            query_ids = batch["query_id"].to_numpy()[query_idx]
            sq_dists = np.cumsum((queries[query_idx] - vectors[vec_idx]) ** 2, axis=1)[
                :, -1
            ]
            scores = np.sqrt(sq_dists + excess_sq_norms[query_idx])
            non_self = np.flatnonzero(query_ids != ids[vec_idx])
            top_k = non_self[
                top_k_indices_per_query(
                    query_idx[non_self], scores[non_self], ids[vec_idx[non_self]], k
                )
            ]
            matches.append((query_ids[top_k], ids[vec_idx[top_k]], scores[top_k]))
    return pa.table(
        list(map(np.concatenate, zip(*matches))), ["query_id", "vec_id", "score"]
    )


@dataclass(frozen=True)
class NeighbourIndex:
    """An inverted file (IVF) index whose lists are split into ``parts`` of bounded size."""

    parts: DataFrame
    centroids: np.ndarray
    sizes: np.ndarray
    part_counts: np.ndarray
    rotation: np.ndarray
    calibration: pa.Table

    @classmethod
    def build(
        cls, df: DataFrame, sample_rows: int = SAMPLE_ROWS, part_rows: int = PART_ROWS
    ) -> NeighbourIndex:
        """Index ``vec_id`` and ``embedding``, fitting centroids on up to ``sample_rows`` rows.

        Zero vectors are excluded and shorter vectors are zero-padded. See :func:`get_valid_vectors`
        for how other invalid rows and duplicates are handled. Other columns are ignored.
        """
        workspace = Workspace(df.sparkSession)
        vectors_df = workspace.store(_filter_nonzero_vectors(df), "vectors")
        count, width = count_and_width(vectors_df)
        sample_key = pmod(xxhash64("vec_id"), lit(max(count, 1)))
        sample = (
            vectors_df.filter(sample_key < sample_rows)
            .orderBy(sample_key, "vec_id")
            .limit(sample_rows)
        )
        sample = workspace.fetch(sample)
        num_lists = max(min(math.isqrt(count), len(sample) // _SAMPLED_PER_LIST), 1)
        centroids = _fit_k_means(as_matrix(sample["embedding"], width), num_lists)
        rotation = np.linalg.qr(np.random.default_rng(0).normal(size=(width, width)))[0]

        def assign_lists(embeddings: pa.Array) -> pa.Array:
            return pa.array(
                _find_nearest_centroids(as_matrix(embeddings, width), centroids),
                pa.int32(),
            )

        def pack_part(rows: pa.Table) -> pa.Table:
            vectors = as_matrix(rows["embedding"], width)
            blocks = [block.ravel() for block in _column_blocks(vectors, rotation)]
            ids = rows["vec_id"].to_numpy()
            arrays = {"ids": [ids], "vectors": [vectors.ravel()], "blocks": [blocks]}
            return pa.table(
                {"list": rows["list"][:1], "part": rows["part"][:1], **arrays}
            )

        assigned_df = vectors_df.withColumn(
            "list", arrow_udf(assign_lists, "int")("embedding")
        )
        assigned_df = workspace.store(assigned_df, "lists")
        counts_by_list = dict(assigned_df.groupBy("list").count().collect())
        sizes = np.array(
            [counts_by_list.get(list_id, 0) for list_id in range(num_lists)]
        )
        part_counts = sizes // part_rows + 1
        parts_df = assigned_df.join(
            _broadcast_list_values(df.sparkSession, part_counts, "parts"), "list"
        )
        parts_df = parts_df.withColumn("part", pmod(F.hash("vec_id"), col("parts")))
        parts_df = workspace.finish(
            parts_df.groupBy("list", "part").applyInArrow(pack_part, _PARTS_SCHEMA),
            "index",
        )
        return cls(
            parts_df, centroids, sizes, part_counts, rotation, sample[:CALIBRATION_ROWS]
        )

    def save(self, path: str) -> None:
        """Write the index, including its vectors, to a new directory."""
        write_table(self.parts, f"{path}/parts")
        save_arrays(
            self.parts.sparkSession,
            path,
            centroids=self.centroids,
            sizes=self.sizes,
            part_counts=self.part_counts,
            rotation=self.rotation,
            calibration_ids=self.calibration["vec_id"].to_numpy(),
            calibration=as_matrix(self.calibration["embedding"], len(self.rotation)),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NeighbourIndex:
        """Load an index written by :meth:`save`. Vectors are read from ``path`` at search time."""
        arrays = load_arrays(spark, path)
        ids = arrays.pop("calibration_ids")
        vectors = arrays.pop("calibration")
        embeddings = list_array(vectors.ravel(), np.full(len(ids), vectors.shape[1]))
        calibration = pa.table({"vec_id": ids, "embedding": embeddings})
        return cls(
            spark.read.parquet(f"{path}/parts"), calibration=calibration, **arrays
        )

    def brute_force(self, queries: pa.Table, k: int) -> DataFrame:
        """Return the exact ``k`` nearest neighbours of a small query set, with their ``list``."""
        query_ids = queries["vec_id"].to_numpy()
        query_vectors = as_matrix(queries["embedding"], len(self.rotation))

        def scan_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best_sq_dists = np.full((len(query_vectors), k), np.finfo(float).max)
            for batch, row in (
                (batch, row) for batch in batches for row in range(len(batch))
            ):
                ids, vectors = _read_part(batch, row)
                sq_dists = np.maximum(_squared_distances(query_vectors, vectors), 0)
                sq_dists[query_ids[:, None] == ids] = np.inf
                best_sq_dists = np.partition(
                    np.hstack([best_sq_dists, sq_dists]), k - 1
                )[:, :k]
                query_idx, vec_idx = np.nonzero(sq_dists <= best_sq_dists[:, -1:])
                top_k = top_k_indices_per_query(
                    query_idx, sq_dists[query_idx, vec_idx], ids[vec_idx], k
                )
                query_idx = query_idx[top_k]
                vec_idx = vec_idx[top_k]
                match_columns = [
                    query_ids[query_idx],
                    ids[vec_idx],
                    np.sqrt(sq_dists[query_idx, vec_idx]),
                ]
                list_ids = pa.repeat(batch["list"][row], len(top_k))
                yield pa.record_batch(
                    [*match_columns, list_ids], ["query_id", "vec_id", "score", "list"]
                )

        matches_df = self.parts.drop("blocks").mapInArrow(
            scan_parts, f"{_SCORED_MATCHES_SCHEMA}, list int"
        )
        return top_k_matches(matches_df, asc("score"), k)

    def probes_for(self, recall: float, k: int) -> int:
        """Return the number of lists to probe to reach ``recall`` on the calibration sample."""
        ground_truth = (
            self.brute_force(self.calibration, k).select("query_id", "list").collect()
        )
        query_vectors = as_matrix(self.calibration["embedding"], len(self.rotation))
        list_ranks = (
            _squared_distances(query_vectors, self.centroids)
            .argsort(axis=1)
            .argsort(axis=1)
        )
        list_ranks = dict(zip(self.calibration["vec_id"].to_pylist(), list_ranks))
        required_probes = [
            list_ranks[query_id][list_id] + 1 for query_id, list_id in ground_truth
        ]
        return int(
            np.quantile(required_probes or [len(self.sizes)], recall, method="higher")
        )

    def search(
        self, queries_df: DataFrame, k: int, probes: int | None = None
    ) -> DataFrame:
        """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id``, ``score``.

        The score is the Euclidean distance between the original vectors. Ties go to the smaller id,
        and a query never matches its own id. Queries are cleaned like the indexed data and may have
        more dimensions. Each query scans ``probes`` lists (by default, enough for ``TARGET_RECALL``),
        or more if needed to get ``k`` rows. An empty index returns no rows.
        """
        probes = probes or self.probes_for(TARGET_RECALL, k)
        workspace = Workspace(queries_df.sparkSession)
        centroids = self.centroids
        sizes = self.sizes

        def select_probe_lists(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in (
                b[s] for b in batches for s in _batch_slices(len(b), len(sizes))
            ):
                query_vectors, _ = _align_to_index_width(batch, centroids.shape[1])
                list_order = (
                    _squared_distances(query_vectors, centroids)
                    .argsort(axis=1)
                    .astype(np.int32)
                )
                rows_before = np.cumsum(sizes[list_order], axis=1) - sizes[list_order]
                is_probed = (np.arange(len(sizes)) < probes) | (rows_before <= k)
                yield list_array(list_order[is_probed], is_probed.sum(axis=1))

        probe_lists = arrow_udf(select_probe_lists, "array<int>")("embedding").alias(
            "lists"
        )
        valid_queries_df = _filter_nonzero_vectors(queries_df).select(
            col("vec_id").alias("query_id"), "embedding", probe_lists
        )
        valid_queries_df = workspace.store(valid_queries_df, "queries")
        first_probes_df = valid_queries_df.withColumns(
            {"list": col("lists")[0], "radius": lit(math.inf)}
        )
        first_matches_df = workspace.store(
            top_k_matches(self._scan(first_probes_df, k), asc("score"), k), "nearest"
        )
        radii_df = first_matches_df.filter(col("rank") == k).selectExpr(
            "query_id", "score AS radius"
        )
        with_radius_df = workspace.store(
            valid_queries_df.join(radii_df, "query_id", "left"), "radii"
        )
        remaining_lists = explode(F.slice("lists", 2, len(sizes)))
        remaining_probes_df = with_radius_df.fillna({"radius": math.inf}).withColumn(
            "list", remaining_lists
        )
        return top_k_matches(
            first_matches_df.drop("rank").union(self._scan(remaining_probes_df, k)),
            asc("score"),
            k,
        )

    def _scan(self, probes: DataFrame, k: int) -> DataFrame:
        """Scan each probed list, salting heavily probed lists to spread them across tasks."""
        num_salts = ceil(F.count("*") / PART_ROWS).cast("int").alias("lanes")
        salt_counts_df = broadcast(probes.groupBy("list").agg(num_salts))
        salted_probes_df = probes.join(salt_counts_df, "list").join(
            _broadcast_list_values(probes.sparkSession, self.part_counts, "parts"),
            "list",
        )
        salted_probes_df = salted_probes_df.selectExpr(
            *("list", "query_id", "embedding", "radius"),
            "explode(sequence(0, parts - 1)) AS part",
            "pmod(hash(query_id), lanes) AS lane",
        )
        all_salts = expr("explode(sequence(0, lanes - 1))")
        salted_parts_df = self.parts.join(salt_counts_df, "list").withColumn(
            "lane", all_salts
        )
        scan = partial(_scan_part, self.rotation, k)
        group_keys = ("list", "part", "lane")
        cogrouped = salted_parts_df.groupBy(*group_keys).cogroup(
            salted_probes_df.groupBy(*group_keys)
        )
        return cogrouped.applyInArrow(
            lambda part, part_probes: scan(part, part_probes), _SCORED_MATCHES_SCHEMA
        )


def _broadcast_list_values(
    spark: SparkSession, values: np.ndarray, column_name: str
) -> DataFrame:
    return broadcast(
        local_frame(spark, enumerate(values.tolist()), f"list int, {column_name} int")
    )


def nearest_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find ten approximate nearest neighbours for each embedding whose id is a multiple of 100."""
    embeddings_df = read_table(spark, source_dir, "embeddings")
    return NeighbourIndex.build(embeddings_df).search(
        embeddings_df.filter("vec_id % 100 = 0"), 10
    )
