"""Distributed suffix sorting of many strings using the difference cover modulo 3.

This is the DC3 algorithm of Kärkkäinen, Sanders and Burkhardt, limited to a given depth:

1. Sort the triples at positions 1 and 2 modulo 3, and use their ranks as lexicographic names.
2. Recurse on the string of names, to a third of the depth, to rank the sampled suffixes.
3. Merge in the remaining suffixes. Any two suffixes reach sampled positions after the same shift
   of at most two, so they can be compared by a few symbols and one rank.
4. Compare adjacent suffixes in sorted order. Those equal to the full depth are duplicates.

The strings are stored as rows of bounded size, called blocks, and each sort is a sample sort over
all blocks. Keys are deduplicated per block before the shuffle, so frequent keys do not skew a
range partition. No hashing is used: equal ranks imply equal symbols.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epipanel.llm.arrays import sizes_to_offsets, mark_run_starts
from epipanel.llm.blocks import iter_rows
from epipanel.llm.packing import (
    PACKETS_SCHEMA,
    build_packet_batch,
    pack,
    get_row_counts,
    unpack,
)
from epipanel.llm.workspace import Workspace

# Each string is a packet of two columns: its symbols and a mask selecting the suffixes to sort.
_STRINGS_SCHEMA = "block bigint, string binary"
_DIRECT_DEPTH = 6
_SAMPLES_PER_RANGE = 32

Columns = Sequence[np.ndarray]


def _to_radix_digits(columns: Columns, bits: int) -> list[np.ndarray]:
    """Encode each row as base ``2**bits`` digits, least significant first."""
    digits = [np.zeros(len(columns[0]), np.int64)]
    free_bits = bits
    for column in reversed(columns):
        width = int(column.max(initial=0)).bit_length()
        while width > free_bits:
            digits[-1] |= (column & ((1 << free_bits) - 1)) << (bits - free_bits)
            digits.append(np.zeros(len(column), np.int64))
            column = column >> free_bits
            width = width - free_bits
            free_bits = bits
        digits[-1] |= column << (bits - free_bits)
        free_bits -= width
    return digits


def _sort_rows(columns: Columns) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order and a mask of the sorted rows that differ from their predecessor.

    A radix sort that appends each row's index to its digit is several times as fast as lexsort.
    """
    indices = np.arange(len(columns[0]))
    index_bits = len(indices).bit_length()
    digits, order = _to_radix_digits(columns, 63 - index_bits), None
    for digit in digits:
        keys = (digit if order is None else digit.take(order)) << index_bits
        keys |= indices
        keys.sort()
        keys &= (1 << index_bits) - 1
        order = keys if order is None else order.take(keys)
    return order, mark_run_starts(*(digit.take(order) for digit in digits))


def _rank_tuples(keys: Columns) -> np.ndarray:
    """Return the dense ranks of multi-column keys in lexicographic order."""
    order, is_run_start = _sort_rows(keys)
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(is_run_start) - 1
    return ranks


def _rank_merged(keys: Columns) -> np.ndarray:
    """Return dense ranks of :func:`_merge_keys` by merging the three residue classes pairwise."""
    unsampled_shift, first, second, near_rank, far_rank, *tail = keys
    unsampled_shift = unsampled_shift.astype(np.int8)
    doubled_ranks = np.zeros(len(first), np.int32)
    for shift, rank in enumerate(
        (near_rank, np.where(unsampled_shift, far_rank, near_rank), far_rank)
    ):
        indices = np.flatnonzero(unsampled_shift != shift)
        key = [*(first, second)[:shift], rank, *tail[shift:]]
        order, is_run_start = _sort_rows([column.take(indices) for column in key])
        indices = indices.take(order)
        num_smaller = np.maximum.accumulate(
            np.arange(len(indices), dtype=np.int32) * is_run_start
        )
        is_left = unsampled_shift.take(indices) == (shift + 1) % 3
        num_smaller_left = (np.cumsum(is_left, dtype=np.int32) - is_left).take(
            num_smaller
        )
        # Smaller suffixes in the same residue class appear in both of a suffix's merges.
        doubled_ranks[indices] += (
            num_smaller
            + num_smaller_left
            + is_left * (num_smaller - 2 * num_smaller_left)
        )
    num_smaller = doubled_ranks >> 1
    is_rank_used = np.zeros(len(first), bool)
    is_rank_used[num_smaller] = True
    return sizes_to_offsets(is_rank_used)[num_smaller]


def _sample_positions(size: int) -> np.ndarray:
    return np.concatenate([np.arange(1, size, 3), np.arange(2, size, 3)])


def _triple_keys(block: dict) -> Columns:
    symbols, _ = unpack(block["string"])
    padded = np.append(symbols, [0, 0])
    positions = _sample_positions(len(symbols))
    return [padded[shift:][positions] for shift in range(3)]


def _prefix_keys(depth: int, block: dict) -> Columns:
    symbols, is_selected = unpack(block["string"])
    positions = np.flatnonzero(is_selected)
    return [symbols[shift:][positions] for shift in range(depth)]


def _sample_depth(depth: int) -> int:
    """Return the number of whole triples that fit into ``depth`` symbols after any shift."""
    return (depth - 2) // 3


def _merge_keys(depth: int, block: dict) -> Columns:
    """Return each suffix's unsampled shift, first symbols, sampled-shift ranks and last symbols."""
    symbols, is_selected = unpack(block["string"])
    ranks = np.zeros(len(symbols), np.int64)
    positions = np.flatnonzero(is_selected)
    ranks[_sample_positions(len(symbols))] = unpack(block["ranks"])[0]
    unsampled_shift = -positions % 3
    near_rank = ranks[positions + (unsampled_shift == 0)]
    far_rank = ranks[positions + 2 - (unsampled_shift == 2)]
    tail = [
        symbols[shift:][positions] for shift in range(3 * _sample_depth(depth), depth)
    ]
    return [
        unsampled_shift,
        symbols[positions],
        symbols[1:][positions],
        near_rank,
        far_rank,
        *tail,
    ]


def _build_reduced_string(block: dict, names: np.ndarray) -> bytes:
    """Build the next level's string, selecting samples up to two shifts after a selected suffix."""
    is_selected = np.append([0, 0], unpack(block["string"])[1])
    is_reachable = is_selected[2:] | is_selected[1:-1] | is_selected[:-2]
    return pack(names, is_reachable[_sample_positions(len(is_reachable))])


def _pack_ranks(block: dict, ranks: np.ndarray) -> bytes:
    is_selected = unpack(block["string"])[1] > 0
    ranks_by_position = np.zeros(len(is_selected), np.int64)
    ranks_by_position[is_selected] = ranks
    return pack(ranks_by_position, is_selected)


@dataclass(frozen=True)
class _SortSpec:
    """Describes a sort of about ``count`` keys, which ``keys_of`` extracts from ``blocks``.

    ``rank`` assigns ranks to keys, and ``as_string`` packs a block's ranks into a string.
    """

    blocks: DataFrame
    count: int
    keys_of: Callable[[dict], Columns]
    rank: Callable[[Columns], np.ndarray] = _rank_tuples
    as_string: Callable[[dict, np.ndarray], bytes] = _pack_ranks


class SuffixSorter:
    """Runs DC3 in ranges of about ``keys_per_range`` keys, storing each stage in ``workspace``."""

    def __init__(self, workspace: Workspace, keys_per_range: int):
        self._work = workspace
        self._range_keys = keys_per_range

    def repeated_prefixes(self, strings: DataFrame, size: int, depth: int) -> DataFrame:
        """Flag selected suffixes whose first ``depth`` bytes match those of another selected one.

        ``size`` is the total number of bytes in ``strings``. Every selected suffix must be at least
        ``depth`` bytes long. Returns one row per ``block`` with a ``repeated`` packet that holds a
        flag for each position.
        """
        spec = self._suffix_sort(
            strings.select("block", "string"), size, depth, of_bytes=True
        )
        duplicate_flags = self._run(spec, "repeated", ties=True)
        if depth > _DIRECT_DEPTH:
            self._work.release(spec.blocks)
        return duplicate_flags

    def _suffix_sort(
        self, strings: DataFrame, size: int, depth: int, of_bytes: bool
    ) -> _SortSpec:
        """Recurse and return the spec for the final sort of the selected suffixes to ``depth``."""
        if depth <= _DIRECT_DEPTH:
            return _SortSpec(strings, size, partial(_prefix_keys, depth))
        sample_size = 2 * size // 3
        if of_bytes:
            names = self._name_byte_triples(strings)
        else:
            triple_spec = _SortSpec(
                strings, sample_size, _triple_keys, as_string=_build_reduced_string
            )
            names = self._run(triple_spec, "string")
        sample_spec = self._suffix_sort(
            names, sample_size, _sample_depth(depth), of_bytes=False
        )
        if sample_spec.blocks is not names:
            self._work.release(names)
        ranks = self._run(sample_spec, "ranks")
        self._work.release(sample_spec.blocks)
        ranked = self._work.store(
            strings.join(ranks.hint("merge"), "block"), "sample-ranks"
        )
        self._work.release(ranks)
        return _SortSpec(ranked, size, partial(_merge_keys, depth), _rank_merged)

    def _name_byte_triples(self, strings: DataFrame) -> DataFrame:
        """Name each byte triple by its 24-bit value, which preserves order without a sort."""

        def encode_triples(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in iter_rows(batches):
                first, second, third = _triple_keys(block)
                string = _build_reduced_string(block, first << 16 | second << 8 | third)
                yield pa.record_batch({"block": [block["block"]], "string": [string]})

        return self._work.store(
            strings.mapInArrow(encode_triples, _STRINGS_SCHEMA), "names"
        )

    def _splitters(self, spec: _SortSpec) -> np.ndarray | None:
        """Sample boundary keys for balanced ranges, or return ``None`` to use a single range."""
        num_ranges = spec.count // self._range_keys + 1
        if num_ranges == 1:
            return None
        sample_fraction = min(_SAMPLES_PER_RANGE * num_ranges / spec.count, 1)
        key_fn = spec.keys_of

        def sample_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in iter_rows(batches):
                keys, rng = key_fn(block), np.random.default_rng(block["block"])
                indices = rng.choice(
                    len(keys[0]), rng.binomial(len(keys[0]), sample_fraction)
                )
                if len(indices):
                    yield pa.record_batch(
                        {"keys": [pack(*(column[indices] for column in keys))]}
                    )

        packets = [
            bytes(keys)
            for (keys,) in spec.blocks.mapInArrow(sample_keys, "keys binary").collect()
        ]
        if not packets:
            return None
        sample = unpack(*packets)
        return sample[
            :, np.argsort(spec.rank(sample))[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]
        ]

    def _sort_ranges(self, spec: _SortSpec, ties: bool) -> DataFrame:
        """Rank each block's distinct keys within their range, or flag duplicates if ``ties``.

        Each block also emits the string of its local ranks, passed through under a negative owner.
        """
        splitters = self._work.spark.sparkContext.broadcast(self._splitters(spec))
        key_fn = spec.keys_of
        rank_fn = spec.rank
        pack_fn = spec.as_string

        def partition_keys(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in iter_rows(batches):
                block_id, keys = block["block"], key_fn(block)
                num_keys = len(keys[0])
                if splitters.value is not None:
                    keys = [np.concatenate(pair) for pair in zip(keys, splitters.value)]
                ranks = rank_fn(keys)
                row_by_rank = np.full(ranks.max(initial=0) + 1, -1)
                row_by_rank[ranks[:num_keys]] = np.arange(num_keys)
                distinct_ranks = np.flatnonzero(row_by_rank >= 0)
                range_ids, row_indices = (
                    np.searchsorted(ranks[num_keys:], distinct_ranks),
                    row_by_rank[distinct_ranks],
                )
                yield build_packet_batch(
                    [column.take(row_indices) for column in keys], block_id, range_ids
                )
                string = pack_fn(
                    block, sizes_to_offsets(row_by_rank >= 0).take(ranks[:num_keys])
                )
                yield pa.record_batch(
                    {"block": [block_id], "owner": [~block_id], "packet": [string]}
                )

        def rank_range(range_rows: pa.Table) -> pa.Table:
            range_id = range_rows["owner"][0].as_py()
            packets = range_rows["packet"].to_pylist()
            if range_id < 0:
                return range_rows.append_column("names", [[0]])
            ranks = rank_fn(unpack(*packets))
            values = np.bincount(ranks)[ranks] > 1 if ties else ranks
            block_ids = np.repeat(
                range_rows["block"].to_numpy(), get_row_counts(packets)
            )
            results = pa.table(build_packet_batch([values], block_ids, range_id))
            return results.append_column(
                "names", [np.full(len(results), ranks.max() + 1)]
            )

        keys_by_range = spec.blocks.mapInArrow(partition_keys, PACKETS_SCHEMA).groupBy(
            "owner"
        )
        range_results = keys_by_range.applyInArrow(
            rank_range, f"{PACKETS_SCHEMA}, names bigint"
        )
        return self._work.store(range_results, "ranges")

    def _run(self, spec: _SortSpec, name: str, ties: bool = False) -> DataFrame:
        """Sort and store each block's global ranks, or duplicate flags if ``ties``, as ``name``."""
        range_results = self._sort_ranges(spec, ties)
        range_sizes = dict(
            range_results.filter("owner >= 0")
            .groupBy("owner")
            .agg(F.max("names"))
            .collect()
        )
        range_offsets = sizes_to_offsets(
            [
                range_sizes.get(range_id, 0)
                for range_id in range(max(range_sizes, default=0) + 1)
            ]
        )

        def merge_block_results(block_results: pa.Table) -> pa.Table:
            block_results = block_results.sort_by("owner")
            string, *packets = block_results["packet"].to_pylist()
            local_ranks, is_selected = unpack(string)
            if packets and ties:
                is_duplicate = unpack(*packets)[0] | (
                    np.bincount(local_ranks, is_selected) > 1
                )
                string = pack(is_duplicate[local_ranks] & is_selected)
            elif packets:
                rank_offsets = np.repeat(
                    range_offsets[block_results["owner"][1:].to_numpy()],
                    get_row_counts(packets),
                )
                string = pack(
                    (unpack(*packets)[0] + rank_offsets)[local_ranks], is_selected
                )
            return pa.table({"block": block_results["block"][:1], name: [string]})

        merged = range_results.groupBy("block").applyInArrow(
            merge_block_results, f"block bigint, {name} binary"
        )
        stored = self._work.store(merged, name)
        self._work.release(range_results)
        return stored
