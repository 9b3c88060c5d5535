"""Compressed block storage for operators that make multiple passes over the documents.

Rows are identified by block ID and position, so null or duplicate IDs and texts are safe.
Intermediate results are grouped by block, which has a bounded size and is never a hot key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from epipanel.llm.arrays import look_up
from epipanel.llm.packing import (
    PACKETS_SCHEMA,
    build_packet_batch,
    get_row_counts,
    unpack,
)
from epipanel.llm.tables import rename_by_position, repartition_small_input
from epipanel.llm.texts import text_slices
from epipanel.llm.workspace import Workspace

BLOCK_BYTES = 2**21
BLOCK_ROWS = 2**15
NUMBERS_PER_TASK = 2**20

_KEYS_PER_OWNER = 2**20
_DROPPED_KEY_BITS = np.uint64(16)


def generate_block_ids() -> Iterator[int]:
    """Return an iterator of block IDs unique to the current task's partition."""
    first_id = TaskContext.get().partitionId() * NUMBERS_PER_TASK
    return iter(range(first_id, first_id + NUMBERS_PER_TASK))


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts, converting one at a time because each row is large."""
    for batch in batches:
        for index in range(batch.num_rows):
            yield batch.slice(index, 1).to_pylist()[0]


def _serialize(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize(data: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(data).read_next_batch()


def _truncate_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> _DROPPED_KEY_BITS).view(np.int64)


def _aggregate_hash_counts(asked: pa.Table) -> pa.Table:
    """Sum the counts in one hash range and return the totals of each block's duplicate keys."""
    packets = asked["packet"].to_pylist()
    keys, counts = unpack(*packets)
    key_indices = np.unique(keys, return_inverse=True)[1]
    totals = np.bincount(key_indices, counts).astype(np.int64)[key_indices]
    block_ids = np.repeat(asked["block"].to_numpy(), get_row_counts(packets))
    is_duplicate = totals > 1
    return pa.table(
        build_packet_batch(
            [keys[is_duplicate], totals[is_duplicate]],
            block_ids[is_duplicate],
            asked["owner"][0].as_py(),
        )
    )


def get_corpus_counts(hashes: np.ndarray, hash_counts: pa.Table) -> np.ndarray:
    """Look up corpus counts of ``hashes`` in a block's rows of :meth:`TextBlocks.count_hashes`."""
    if not hash_counts.num_rows:
        return np.ones(len(hashes), np.int64)
    keys, totals = unpack(*hash_counts.sort_by("owner")["packet"].to_pylist())
    return look_up(keys, totals, _truncate_hashes(hashes), 1)


class TextBlocks:
    """Rows stored in blocks of up to ``block_bytes`` of ``text``, or of a single longer text."""

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES):
        self._names = docs.columns
        max_bytes = min(block_bytes, BLOCK_BYTES)

        def split_into_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            block_ids = generate_block_ids()
            for batch in batches:
                for rows in (
                    batch[row_slice]
                    for row_slice in text_slices(batch["text"], max_bytes)
                ):
                    block_id = next(block_ids)
                    size = rows["text"].nbytes
                    data = _serialize(rows)
                    yield pa.record_batch(
                        {"block": [block_id], "size": [size], "rows": [data]}
                    )

        renamed = rename_by_position(repartition_small_input(docs))
        self._by_place = renamed.schema
        blocks = renamed.mapInArrow(
            split_into_blocks, "block bigint, size bigint, rows binary"
        )
        self._blocks = Workspace(docs.sparkSession).store(blocks, "text-blocks")
        self.size = self._blocks.agg(F.sum("size")).first()[0] or 0

    def count_hashes(
        self, hash_fn: Callable[[pa.Array], np.ndarray], bytes_per_hash: float
    ) -> DataFrame:
        """Count hashes across all texts, for per-block lookup with :func:`get_corpus_counts`.

        Counts are pre-aggregated per block, then shuffled by hash range (``owner``). Only 48 bits
        are compared, so a rare collision can overcount a hash, but never undercount it.
        """
        num_ranges = int(self.size / bytes_per_hash / _KEYS_PER_OWNER) + 1
        range_width = 2 ** (64 - int(_DROPPED_KEY_BITS)) // num_ranges + 1

        def count_block_hashes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in iter_rows(batches):
                hashes = hash_fn(_deserialize(block["rows"])["text"])
                keys, counts = np.unique(_truncate_hashes(hashes), return_counts=True)
                yield build_packet_batch(
                    [keys, counts], block["block"], keys // range_width
                )

        partial_counts = self._blocks.mapInArrow(count_block_hashes, PACKETS_SCHEMA)
        return partial_counts.groupBy("owner").applyInArrow(
            _aggregate_hash_counts, PACKETS_SCHEMA
        )

    def visit(
        self,
        annotations_df: DataFrame,
        block_fn: Callable[[int, pa.RecordBatch, pa.Table], list],
        schema: str,
    ) -> DataFrame:
        """Return the columns ``block_fn`` computes from each block's ID, rows and annotations."""
        column_names = self._names
        return self._cogroup(
            annotations_df,
            lambda block_id, rows, block_annotations: block_fn(
                block_id, rows.rename_columns(column_names), block_annotations
            ),
            StructType.fromDDL(schema),
        )

    def extend(
        self,
        annotations_df: DataFrame,
        derive_fn: Callable[[pa.Array, pa.Table], list],
        schema: str,
    ) -> DataFrame:
        """Append the columns ``derive_fn`` computes from each block's texts and annotations.

        Derived columns replace existing columns of the same name.
        """
        column_names = self._names
        derived_schema = StructType.fromDDL(schema)
        retained_indices = [
            index
            for index, name in enumerate(column_names)
            if name.lower() not in derived_schema.names
        ]
        extended = self._cogroup(
            annotations_df,
            lambda _, rows, block_annotations: [
                *rows.select(retained_indices).columns,
                *derive_fn(rows["text"], block_annotations),
            ],
            StructType(
                [
                    *(self._by_place[index] for index in retained_indices),
                    *derived_schema,
                ]
            ).toNullable(),
        )
        return extended.toDF(
            *(column_names[index] for index in retained_indices), *derived_schema.names
        )

    def _cogroup(
        self, annotations_df: DataFrame, block_fn: Callable, schema: StructType
    ) -> DataFrame:
        arrow_schema = to_arrow_schema(schema)

        def process_block(block: pa.Table, block_annotations: pa.Table) -> pa.Table:
            block_id = block["block"][0].as_py()
            rows = _deserialize(block["rows"][0].as_buffer())
            return pa.table(
                block_fn(block_id, rows, block_annotations), arrow_schema.names
            ).cast(arrow_schema)

        blocks = self._blocks.groupBy("block")
        return blocks.cogroup(annotations_df.groupBy("block")).applyInArrow(
            process_block, schema
        )
