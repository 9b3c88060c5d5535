"""Remove exact duplicate substrings from a corpus using a suffix array.

Suffix sorting shuffles dozens of bytes per byte of text, so a lossless prefilter runs first. Each
window has an anchor, a content-defined substring two thirds of its length. A window with a unique
anchor cannot be a duplicate and is skipped. The remaining windows form candidate segments.
Identical segments are known duplicates and enter the sort once, or not at all if no other text
shares one of their anchors. :mod:`epipanel.llm.difference_cover` sorts the segments' suffixes and
finds the windows that actually repeat.

Identical windows have identical anchors, so a very large corpus is partitioned by anchor into
several sort passes. These run sequentially, each on the whole cluster, which bounds the number of
ranges and the disk usage per pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, octet_length, sha2, unhex

from epipanel.llm.arrays import (
    binary_array,
    list_array,
    sizes_to_offsets,
    concat_ranges,
    mark_run_starts,
    find_true_runs,
)
from epipanel.llm.blocks import (
    TextBlocks,
    generate_block_ids,
    get_corpus_counts,
    iter_rows,
)
from epipanel.llm.difference_cover import SuffixSorter
from epipanel.llm.packing import pack, unpack
from epipanel.llm.tables import read_table, pack_extra_columns, unpack_extra_columns
from epipanel.llm.texts import (
    LOW_BYTE_MASKS,
    sliding_uint64,
    hash_spans,
    text_bytes,
    text_slices,
)
from epipanel.llm.workspace import Workspace
from epipanel.operators.frames import union_all
from epipanel.operators.skew import salted_join

REPEAT_BYTES = 200
TASK_SUFFIXES = 2**19
SORT_BYTES = 2**35

_WINDOW_BATCH_SIZE = 2**15
_POSITION_MASK = np.uint64(2**32 - 1)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_BLOCKS_PER_TASK = 8
_MAX_CONTINUATION_BYTES = 3


def _anchor_size(length: int) -> int:
    return length - length // 3


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _anchor_runs(
    texts: pa.Array, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, end and anchor hash of each run of windows that share an anchor."""
    data, offsets = text_bytes(texts)
    anchor_size = _anchor_size(length)
    num_windows = max(len(data) - length + 1, 0)
    uint64_view = sliding_uint64(data)
    run_batches = [np.empty((2, 0), np.int64)]
    for start in range(0, num_windows, _WINDOW_BATCH_SIZE):
        end = min(start + _WINDOW_BATCH_SIZE, num_windows) + length - anchor_size
        keys = (
            uint64_view[start:end] & LOW_BYTE_MASKS[min(anchor_size, 8)]
        ) * _GOLDEN_RATIO & ~_POSITION_MASK
        keys |= np.arange(start, end, dtype=np.uint64)
        min_keys = _sliding_min(keys, length - anchor_size + 1)
        run_starts = np.flatnonzero(mark_run_starts(min_keys))
        run_batches.append(
            np.stack(
                [
                    start + run_starts,
                    (min_keys[run_starts] & _POSITION_MASK).view(np.int64),
                ]
            )
        )
    runs = np.concatenate(run_batches, axis=1)
    starts, anchor_offsets = runs[:, mark_run_starts(runs[1])]
    text_idx = np.searchsorted(offsets, anchor_offsets, "right") - 1
    ends = np.minimum(
        np.append(starts, num_windows)[1:], offsets[text_idx + 1] - length + 1
    )
    starts = np.maximum(starts, offsets[text_idx])
    in_bounds = starts < ends
    hashes = hash_spans(
        data, anchor_offsets[in_bounds], np.full(in_bounds.sum(), anchor_size)
    )
    return starts[in_bounds], ends[in_bounds], hashes


def _extract_candidate_segments(
    length: int,
    most: int,
    sorts: int,
    block: int,
    docs: pa.RecordBatch,
    answers: pa.Table,
) -> list:
    """Extract segments of up to ``most`` windows whose anchors repeat and share a sort pass.

    Each segment includes its minimum anchor hash (``anchor``) and maximum anchor count (``seen``).
    """
    starts, ends, hashes = _anchor_runs(docs["text"], length)
    counts = get_corpus_counts(hashes, answers)
    starts, ends, hashes, counts = np.stack(
        [starts, ends, hashes.view(np.int64), counts]
    ).compress(counts > 1, axis=1)
    group_starts = np.flatnonzero(
        (starts != np.append(-1, ends)[:-1]) | mark_run_starts(hashes % sorts)
    )
    window_counts = np.add.reduceat(ends - starts, group_starts)
    segment_counts = -(-window_counts // most)
    relative_offsets = most * concat_ranges(0, segment_counts)
    segment_starts = np.repeat(starts[group_starts], segment_counts) + relative_offsets
    sizes = (
        np.minimum(np.repeat(window_counts, segment_counts) - relative_offsets, most)
        + length
        - 1
    )
    min_hashes = np.repeat(np.minimum.reduceat(hashes, group_starts), segment_counts)
    max_counts = np.repeat(np.maximum.reduceat(counts, group_starts), segment_counts)
    data, _ = text_bytes(docs["text"])
    segments = pa.array(
        [
            data[start : start + size].tobytes()
            for start, size in zip(segment_starts, sizes)
        ],
        pa.binary(),
    )
    return [
        np.full(len(segments), block),
        segment_starts,
        min_hashes,
        max_counts,
        segments,
        min_hashes % sorts,
    ]


def _concat_segments(
    distinct_segments: DataFrame, total_bytes: int, length: int, block_bytes: int
) -> DataFrame:
    """Concatenate segments into blocks, colocating similar ones to reduce the keys per block."""

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_ids = generate_block_ids()
        for batch in batches:
            for segments in (
                batch[chunk] for chunk in text_slices(batch["piece"], block_bytes)
            ):
                data, offsets = text_bytes(segments["piece"])
                remaining_bytes = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
                    len(data)
                )
                yield pa.record_batch(
                    {
                        "block": [next(block_ids)],
                        "string": [pack(data, remaining_bytes >= length)],
                        "layout": [
                            pack(np.diff(offsets), segments["copies"].to_numpy())
                        ],
                        "digests": list_array(segments["digest"], [len(segments)]),
                    }
                )

    num_cores = distinct_segments.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        total_bytes // block_bytes // _BLOCKS_PER_TASK,
        min(total_bytes // block_bytes + 1, num_cores),
    )
    sorted_segments = distinct_segments.repartitionByRange(
        num_partitions, "anchor", "digest"
    ).sortWithinPartitions("anchor")
    return sorted_segments.mapInArrow(
        build_blocks,
        "block bigint, string binary, layout binary, digests array<binary>",
    )


def _find_covered_spans(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the spans covered by repeated windows in segments that have no exact duplicate."""
    for block in iter_rows(batches):
        sizes, copy_counts = unpack(block["layout"])
        is_repeated = (unpack(block["repeated"])[0] > 0) & np.repeat(
            copy_counts == 1, sizes
        )
        segment_idx, starts, ends = _runs_by_text(is_repeated, sizes_to_offsets(sizes))
        digests = pa.array(block["digests"], pa.binary()).take(segment_idx)
        yield pa.record_batch(
            {"digest": digests, "start": starts, "end": ends + length - 1}
        )


def _runs_by_text(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the text index, start and end of each maximal run of true values within a text."""
    starts, ends = find_true_runs(np.insert(mask, offsets[1:], False))
    padded_offsets = offsets + np.arange(len(offsets))
    text_idx = np.searchsorted(padded_offsets, starts, "right") - 1
    return text_idx, starts - padded_offsets[text_idx], ends - padded_offsets[text_idx]


def _find_repeats_in_segments(
    segments: DataFrame, length: int, task_suffixes: int
) -> DataFrame:
    """Return the byte spans covered by repeated windows in each block. Spans may overlap."""
    workspace = Workspace(segments.sparkSession)
    distinct_segments = segments.groupBy("digest", "piece").agg(
        F.min("anchor").alias("anchor"),
        count("*").alias("copies"),
        (F.min("seen") > count("*")).alias("has_kin"),
    )
    distinct_segments = workspace.store(
        distinct_segments.withColumn("size", F.length("piece")), "distinct-pieces"
    )
    shared_anchor_segments = distinct_segments.filter("has_kin")
    total_bytes = shared_anchor_segments.agg(F.sum("size")).first()[0] or 0
    segment_blocks = workspace.store(
        _concat_segments(shared_anchor_segments, total_bytes, length, task_suffixes),
        "strings",
    )
    duplicate_spans = distinct_segments.filter("copies > 1").selectExpr(
        "digest", "0L AS start", "size AS end"
    )
    duplicate_spans = workspace.store(duplicate_spans, "copied-pieces")
    workspace.release(distinct_segments)

    repeat_masks = SuffixSorter(workspace, task_suffixes).repeated_prefixes(
        segment_blocks, total_bytes, length
    )
    blocks_with_masks = segment_blocks.drop("string").join(
        repeat_masks.hint("merge"), "block"
    )
    segment_spans = duplicate_spans.union(
        blocks_with_masks.mapInArrow(
            partial(_find_covered_spans, length),
            "digest binary, start bigint, end bigint",
        )
    )
    spans_with_offsets = salted_join(
        segments.select("digest", "block", "first"), segment_spans, "digest"
    )
    block_spans = spans_with_offsets.selectExpr(
        "block", "first + start AS start", "first + end AS end"
    )
    return workspace.finish(block_spans, "repeats")


def _locate_repeats(
    blocks: TextBlocks, length: int, task_suffixes: int, sort_bytes: int
) -> DataFrame:
    if not 1 <= length <= task_suffixes:
        raise ValueError("The length must lie between 1 and task_suffixes.")
    num_sorts = blocks.size // sort_bytes + 1
    segments = blocks.visit(
        blocks.count_hashes(
            lambda texts: _anchor_runs(texts, length)[2], length / 6 + 1
        ),
        partial(
            _extract_candidate_segments,
            length,
            max(task_suffixes // 16, length),
            num_sorts,
        ),
        "block bigint, first bigint, anchor bigint, seen bigint, piece binary, sort bigint",
    )
    workspace = Workspace(segments.sparkSession)
    digest = unhex(sha2("piece", 256))
    segments = workspace.store(
        segments.withColumn("digest", digest), "pieces", partition="sort"
    )
    partitions = (
        segments.filter(col("sort") == sort_id) for sort_id in range(num_sorts)
    )
    repeats = union_all(
        _find_repeats_in_segments(partition, length, task_suffixes)
        for partition in partitions
    )
    workspace.release(segments)
    return repeats


def _spans_to_mask(covered: pa.Table, size: int) -> np.ndarray:
    mask = np.zeros(size, bool)
    for start, end in zip(covered["start"].to_pylist(), covered["end"].to_pylist()):
        mask[start:end] = True
    return mask


def _removed_spans_and_kept_bytes(
    data: np.ndarray, offsets: np.ndarray, is_removed: np.ndarray
) -> list:
    sizes = np.diff(offsets)
    text_idx, starts, ends = _runs_by_text(is_removed, offsets)
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    removed_sizes = np.bincount(text_idx, ends - starts, len(sizes)).astype(np.int64)
    span_counts = np.bincount(text_idx, minlength=len(sizes))
    return [
        list_array(spans, span_counts),
        binary_array(data[~is_removed], sizes - removed_sizes),
    ]


def _remove_covered_bytes(texts: pa.Array, covered: pa.Table) -> list:
    data, offsets = text_bytes(texts)
    return _removed_spans_and_kept_bytes(
        data, offsets, _spans_to_mask(covered, len(data))
    )


def _remove_covered_characters(texts: pa.Array, covered: pa.Table) -> list:
    data, offsets = text_bytes(texts)
    is_removed = _spans_to_mask(covered, len(data))
    continuation_idx = np.flatnonzero(data >> 6 == 2)
    for _ in range(_MAX_CONTINUATION_BYTES):
        affected_idx = continuation_idx[
            is_removed[continuation_idx] | is_removed[continuation_idx - 1]
        ]
        is_removed[affected_idx] = is_removed[affected_idx - 1] = True
    _, kept_bytes = _removed_spans_and_kept_bytes(data, offsets, is_removed)
    is_fully_removed = (pc.binary_length(kept_bytes).to_numpy() == 0) & (
        np.diff(offsets) > 0
    )
    return [
        pc.if_else(texts.is_valid(), kept_bytes.view(pa.string()), None),
        is_fully_removed,
    ]


def find_repeats(
    docs: DataFrame,
    length: int = REPEAT_BYTES,
    task_suffixes: int = TASK_SUFFIXES,
    sort_bytes: int = SORT_BYTES,
) -> DataFrame:
    """Find every byte of ``text`` that belongs to a duplicated substring of ``length`` bytes.

    Texts are read as UTF-8. Duplicates may occur in any document and may overlap, but never cross
    document boundaries. All occurrences are marked, including the first.

    Returns every row with ``removed_spans``, the maximal runs of such bytes with an exclusive
    ``end``, and ``kept``, the remaining bytes. Both overwrite existing columns of the same name.
    Null texts are treated as empty, duplicate rows count as duplicate text, and other columns are
    ignored. Each task sorts ``task_suffixes`` suffixes at a time, and one sort pass runs per
    ``sort_bytes`` of text. Neither setting affects the result.
    """
    blocks = TextBlocks(docs, 4 * task_suffixes)
    return blocks.extend(
        _locate_repeats(blocks, length, task_suffixes, sort_bytes),
        _remove_covered_bytes,
        "removed_spans array<struct<start: bigint, end: bigint>>, kept binary",
    )


def remove_repeats(docs: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """Remove the bytes identified by :func:`find_repeats` from ``text``.

    A character is removed entirely if any of its bytes is. Documents that become empty are dropped;
    those that were already null or empty are kept. All other columns are unchanged.
    """
    blocks = TextBlocks(pack_extra_columns(docs))
    repeats = _locate_repeats(blocks, length, TASK_SUFFIXES, SORT_BYTES)
    deduplicated_docs = blocks.extend(
        repeats, _remove_covered_characters, "text string, emptied boolean"
    )
    return unpack_extra_columns(deduplicated_docs.filter("NOT emptied"))


def suffix_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report per-document results of removing all duplicated 200-byte substrings."""
    docs_with_spans = find_repeats(
        read_table(spark, source_dir, "documents").select("doc_id", "text")
    )
    num_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint")
    return docs_with_spans.select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        "removed_spans",
    )
