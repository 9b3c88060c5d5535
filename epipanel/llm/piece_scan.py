"""Encode and decode with a SentencePiece model, distributing large documents across the cluster.

An encoding is a best path through a lattice (:mod:`epipanel.llm.piece_model`). Documents longer
than one chunk are split at fixed offsets, regardless of content. The state at a chunk boundary is
the piece that ends at or spans it.

1. Compute each chunk's transfer matrix: the best weight from each entry state to each exit state.
2. Combine each document's matrices with a tree reduction, since max-plus products are associative.
   A top-down pass over the tree then resolves the state at every boundary.
3. Find each chunk's best path independently, given its entry and exit states.

A single-chunk document has only one state at each end, so it needs only the last step.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import partial, reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    lit,
    md5,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    substr,
)

from epipanel.llm.arrays import (
    binary_array,
    bounded_slices,
    list_array,
    sizes_to_offsets,
)
from epipanel.llm.piece_model import NO_PIECE, PieceModel, to_code_points
from epipanel.llm.tables import rename_by_position, read_table, repartition_small_input
from epipanel.llm.texts import text_slices
from epipanel.llm.workspace import Workspace

DEFAULT_MODEL = "piece_bpe_32k.model"
CHUNK_CHARS = 2**15
FAN_IN = 64

# A state is (piece + 1) * _OVERHANG_RADIX + the number of its characters past the chunk boundary.
_OVERHANG_RADIX = 1024
_FORCED_BOUNDARY = 0
_MATRIX_SCHEMA = "array<struct<entry: bigint, exit: bigint, weight: double>>"
_CELL_TYPE = pa.struct(
    {"entry": pa.int64(), "exit": pa.int64(), "weight": pa.float64()}
)
_SLICE_BYTES = 2**20
_LATTICE_CHARS = 2**18
_SEGMENT_CACHE_SIZE = 2**18
_SENTINEL_CHAR = "\U0010ffff"

Matrix = dict[tuple[int, int], float]


def load_default_model() -> PieceModel:
    """Load ``DEFAULT_MODEL`` from the directory in the ``TOKENIZER_DIR`` environment variable."""
    return PieceModel(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))


class _ViterbiDecoder:
    """Finds best paths within a task, caching results for segments between forced boundaries."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._numbers: dict[bytes, int] = {}
        self._paths = pa.array([], pa.list_(pa.int32()))

    def trace(self, texts: list[str]) -> pa.ListArray:
        """Return the token ids of already normalised texts."""
        code_points = to_code_points(texts)
        offsets = sizes_to_offsets(list(map(len, texts)))
        is_boundary = np.append(self._model.sure_borders(code_points), True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = binary_array(
            code_points, code_points.itemsize * np.diff(boundaries)
        ).dictionary_encode()
        paths = self._solve(segments.dictionary.to_pylist()).take(segments.indices)
        token_offsets = paths.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
        return list_array(paths.values, np.diff(token_offsets))

    def _solve(self, segments: list[bytes]) -> pa.ListArray:
        if len(self._numbers) > _SEGMENT_CACHE_SIZE:
            self._numbers, self._paths = {}, self._paths[:0]
        uncached = [segment for segment in segments if segment not in self._numbers]
        sizes = np.array([len(segment) // 4 for segment in uncached], np.int64)
        new_paths = [
            self._model.best_paths(
                np.frombuffer(b"".join(uncached[s]), "<u4"), sizes[s]
            )
            for s in bounded_slices(sizes, _LATTICE_CHARS)
        ]
        self._numbers.update(
            zip(uncached, range(len(self._paths), len(self._paths) + len(uncached)))
        )
        self._paths = pa.concat_arrays([self._paths, *new_paths])
        return self._paths.take(np.fromiter(map(self._numbers.get, segments), np.int64))


def _decode_best_path(model: PieceModel, text: Column, normalise: bool) -> Column:
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _ViterbiDecoder(model)
        preprocess = model.processor().normalize if normalise else str
        for batch in batches:
            for texts in (batch[s] for s in text_slices(batch, _SLICE_BYTES)):
                ids = decoder.trace(
                    [preprocess(text or "") for text in texts.to_pylist()]
                )
                yield pa.ListArray.from_arrays(
                    ids.offsets, ids.values, mask=texts.is_null()
                )

    return arrow_udf(encode, "array<int>")(text)


def _split_into_chunks(
    model: PieceModel, chunk_chars: int, texts: pa.Array
) -> pa.Array:
    """Normalise and chunk texts, adding a margin of the maximum piece length on each side."""
    normalize = model.processor().normalize
    padding = _SENTINEL_CHAR * model.longest

    def split_text(text: str) -> list[str]:
        padded = padding + text + padding
        width = chunk_chars + 2 * len(padding)
        return [
            padded[start : start + width]
            for start in range(0, max(len(text), 1), chunk_chars)
        ]

    return pa.array(
        (split_text(normalize(text.as_py())) for text in texts), pa.list_(pa.string())
    )


def _get_boundary_states(
    model: PieceModel, text: str, boundary: int
) -> list[tuple[int, int]]:
    """Return the pieces that can cover the character before ``boundary``, with their overhangs."""
    if model.sure_borders(to_code_points(text[boundary - 1 : boundary + 1]))[1]:
        return [(NO_PIECE, 0)]
    return [
        (model.ids[text[start:end]], end - boundary)
        for start in range(boundary - model.longest, boundary)
        for end in range(boundary, start + model.longest + 1)
        if text[start:end] in model.ids
    ]


def _compute_transfer_matrices(model: PieceModel, chunks: pa.Array) -> pa.Array:
    """Compute each chunk's transfer matrix, up to an additive constant.

    Text between forced boundaries is skipped because it adds the same weight to every cell.
    """
    margin, runs = model.longest, []
    for chunk_idx, chunk in enumerate(map(pa.StringScalar.as_py, chunks)):
        body, exits = chunk[margin:-margin], _get_boundary_states(
            model, chunk, len(chunk) - margin
        )
        boundaries = np.flatnonzero(
            model.sure_borders(to_code_points(chunk))[margin:-margin]
        )
        if len(boundaries) > 1:
            body = body[: boundaries[0]] + _SENTINEL_CHAR + body[boundaries[-1] :]
        runs += [
            (chunk_idx, body, *entry, exits)
            for entry in _get_boundary_states(model, chunk, margin)
        ]

    matrices = [[] for _ in chunks]
    sizes = np.array(
        [len(body) - overhang for _, body, _, overhang, _ in runs], np.int64
    )
    for batch_slice in bounded_slices(sizes, _LATTICE_CHARS):
        code_points = to_code_points(
            [body[overhang:] for _, body, _, overhang, _ in runs[batch_slice]]
        )
        best_weights, last_pieces = model.forward(
            code_points,
            sizes[batch_slice],
            np.array([run[2] for run in runs[batch_slice]]),
        )
        offsets = sizes_to_offsets(sizes[batch_slice] + 1)
        cells = [
            (
                chunk_idx,
                _encode_state(*entry),
                _encode_state(piece, overhang),
                piece,
                run_start,
                end - 1 + overhang,
            )
            for (chunk_idx, _, *entry, exits), run_start, end in zip(
                runs[batch_slice], offsets, offsets[1:]
            )
            for piece, overhang in exits
        ]
        *_, pieces, run_starts, ends = np.array(cells).T
        is_piece = pieces != NO_PIECE
        starts = ends - is_piece * model.lengths[pieces]
        clipped_starts = np.maximum(starts, run_starts)
        weights = np.where(starts < run_starts, -np.inf, best_weights[clipped_starts])
        weights[is_piece] += model.weights(
            last_pieces[clipped_starts[is_piece]], pieces[is_piece]
        )
        for (chunk_idx, *states, _, _, _), weight in zip(cells, weights):
            if weight > -np.inf:
                matrices[chunk_idx].append((*states, weight))
    return pa.array(matrices, pa.list_(_CELL_TYPE))


def _encode_state(piece: int, overhang: int) -> int:
    return (piece + 1) * _OVERHANG_RADIX + overhang


def max_plus(left: Matrix, right: Matrix) -> Matrix:
    """Multiply two sparse matrices over the max-plus semiring."""
    product: Matrix = {}
    for (entry, middle), left_weight in left.items():
        for (start, end), right_weight in right.items():
            if start == middle:
                product[entry, end] = max(
                    left_weight + right_weight, product.get((entry, end), -np.inf)
                )
    return product


def _as_matrices(cell_lists: list[list[dict]]) -> list[Matrix]:
    return [
        {(c["entry"], c["exit"]): c["weight"] for c in cells} for cells in cell_lists
    ]


def _multiply_group_matrices(groups: pa.Array) -> pa.Array:
    products = (reduce(max_plus, _as_matrices(group.as_py())) for group in groups)
    cells = [
        [(*states, weight) for states, weight in product.items()]
        for product in products
    ]
    return pa.array(cells, pa.list_(_CELL_TYPE))


def _best_path_states(groups: pa.Array, entries: pa.Array, exits: pa.Array) -> pa.Array:
    """Return the states on the best path through each group's matrices, including both ends."""
    best_paths = []
    for group, entry_state, exit_state in zip(
        groups, entries.to_pylist(), exits.to_pylist()
    ):
        paths = {entry_state: (0.0, [entry_state])}
        for matrix in _as_matrices(group.as_py()):
            extended_paths = [
                (paths[start][0] + weight, [*paths[start][1], end])
                for (start, end), weight in matrix.items()
                if start in paths
            ]
            paths = {
                path[-1]: (weight, path) for weight, path in sorted(extended_paths)
            }
        best_paths.append(paths[exit_state][1])
    return pa.array(best_paths, pa.list_(pa.int64()))


def _scan(
    workspace: Workspace, nodes_df: DataFrame, max_nodes: int, fan_in: int
) -> DataFrame:
    """Resolve the ``entry`` and ``exit`` states for each ``doc`` and ``place``.

    ``max_nodes`` is an upper bound on the number of nodes per ``doc``.
    """
    if max_nodes <= 1:
        boundary = lit(_FORCED_BOUNDARY).cast("bigint")
        return nodes_df.select(
            "doc", "place", boundary.alias("entry"), boundary.alias("exit")
        )
    ordered_matrices = sort_array(collect_list(struct("place", "matrix")))["matrix"]
    groups = nodes_df.groupBy("doc", expr(f"place div {fan_in} AS parent"))
    groups = workspace.store(
        groups.agg(ordered_matrices).toDF("doc", "place", "matrices"), "matrices"
    )
    parents_df = groups.withColumn(
        "matrix", arrow_udf(_multiply_group_matrices, _MATRIX_SCHEMA)("matrices")
    )
    parent_states_df = _scan(workspace, parents_df, -(-max_nodes // fan_in), fan_in)
    states = arrow_udf(_best_path_states, "array<bigint>")("matrices", "entry", "exit")
    return (
        groups.join(parent_states_df, ["doc", "place"])
        .select("doc", "place", states.alias("states"))
        .selectExpr("*", "explode(sequence(0, size(states) - 2)) AS child")
        .selectExpr(
            "doc", f"place * {fan_in} + child", "states[child]", "states[child + 1]"
        )
        .toDF("doc", "place", "entry", "exit")
    )


def _make_model_udf(
    func: Callable, return_type: str, *bound_args
) -> Callable[[str], Column]:
    bound_func = partial(func, *bound_args)
    return arrow_udf(lambda values: bound_func(values), return_type)


def _encode_large_docs(
    workspace: Workspace,
    large_docs_df: DataFrame,
    model: PieceModel,
    chunk_chars: int,
    fan_in: int,
) -> DataFrame:
    """Encode large documents in parallel chunks and return ``token_ids`` for each ``doc``."""
    split_udf = _make_model_udf(_split_into_chunks, "array<string>", model, chunk_chars)
    chunks_df = large_docs_df.select(
        "doc", posexplode(split_udf("text")).alias("place", "chunk")
    )
    matrix = _make_model_udf(_compute_transfer_matrices, _MATRIX_SCHEMA, model)("chunk")
    chunks_df = workspace.store(
        chunks_df.repartition("doc", "place").withColumn("matrix", matrix), "chunks"
    )
    max_chunks = (chunks_df.agg(F.max("place")).first()[0] or 0) + 1
    states_df = workspace.store(
        _scan(workspace, chunks_df, max_chunks, fan_in), "states"
    )

    entry_overhang = col("entry") % _OVERHANG_RADIX
    exit_overhang = col("exit") % _OVERHANG_RADIX
    length = F.length("chunk") - 2 * model.longest - entry_overhang + exit_overhang
    aligned_text = substr("chunk", model.longest + entry_overhang + 1, length)
    encoded_df = chunks_df.join(states_df, ["doc", "place"]).withColumn(
        "ids", _decode_best_path(model, aligned_text, False)
    )
    ordered_ids = sort_array(collect_list(struct("place", "ids")))["ids"]
    return encoded_df.groupBy("doc").agg(flatten(ordered_ids).alias("token_ids"))


def encode_pieces(
    docs_df: DataFrame,
    model: PieceModel,
    chunk_chars: int = CHUNK_CHARS,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Encode ``text`` into a ``token_ids`` column, without BOS or EOS tokens.

    Null text yields null and empty text yields an empty array. Rows are encoded independently,
    regardless of id, and any existing ``token_ids`` column is replaced. ``chunk_chars`` and
    ``fan_in`` do not affect results, except in how a unigram model breaks ties between paths.
    """
    if chunk_chars < model.longest or fan_in < 2:
        raise ValueError(
            "A chunk must hold the longest piece, and a product needs two factors."
        )
    workspace = Workspace(docs_df.sparkSession)
    docs_df = repartition_small_input(docs_df).drop("token_ids")
    renamed_df = rename_by_position(docs_df)
    is_large = (F.length("text") > chunk_chars).eqNullSafe(True)
    encoded_small_df = renamed_df.filter(~is_large).withColumn(
        "token_ids", _decode_best_path(model, col("text"), True)
    )
    large_docs_df = renamed_df.filter(is_large).withColumn(
        "doc", monotonically_increasing_id()
    )
    large_docs_df = workspace.store(large_docs_df, "giants")
    encoded_large_df = large_docs_df.join(
        _encode_large_docs(workspace, large_docs_df, model, chunk_chars, fan_in), "doc"
    )
    return encoded_small_df.unionByName(encoded_large_df.drop("doc")).toDF(
        *docs_df.columns, "token_ids"
    )


def decode_pieces(token_ids: Column | str, model: PieceModel) -> Column:
    """Decode a column of token ids to text, preserving nulls.

    The result is the normalised text, with any literal ``▁`` replaced by a space.
    """

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy()
            for batch_slice in bounded_slices(sizes, _SLICE_BYTES // 4):
                yield pa.array(model.decode(id_lists[batch_slice]), pa.string())

    return arrow_udf(decode, "string")(token_ids)


def tokenize(docs_df: DataFrame, model: PieceModel) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and the token count ``n_tokens``."""
    encoded_df = encode_pieces(docs_df, model).drop("text")
    return encoded_df.withColumn("n_tokens", coalesce(array_size("token_ids"), lit(0)))


def sentencepiece_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode each document and check whether decoding its ids reproduces the original text."""
    docs_df = read_table(spark, source_dir, "documents")
    model = load_default_model()
    encoded_df = tokenize(
        docs_df.select("doc_id", "text", md5("text").alias("checksum")), model
    )
    checksum_matches = md5(decode_pieces("token_ids", model)).eqNullSafe(
        col("checksum")
    )
    return encoded_df.select(
        "doc_id", "n_tokens", "token_ids", checksum_matches.alias("round_trip")
    )
