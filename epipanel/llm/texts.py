"""Byte access, tokenisation and hashing for batches of texts. Null texts are treated as empty.

A word is a maximal run of bytes other than ASCII whitespace (space and control codes 9 to 13).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from epipanel.llm.arrays import (
    bounded_slices,
    hash_integers,
    sizes_to_offsets,
    concat_ranges,
    find_true_runs,
)

LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)

_ROW_OVERHEAD = 64
_HASH_BATCH_BYTES = 2**17


def text_slices(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Split a batch into slices of about ``target_bytes`` bytes to bound memory usage."""
    return bounded_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD, target_bytes
    )


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets of their boundaries."""
    binary_texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary_texts.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(binary_texts) + 1, 8 * binary_texts.offset
    )
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each given span of ``data``. Spans must be non-empty."""
    uint64_view = sliding_uint64(data)
    hashes = np.empty(len(starts), np.uint64)
    for chunk in bounded_slices(sizes, _HASH_BATCH_BYTES):
        uint64_counts = (sizes[chunk] + 7) >> 3
        relative_offsets = 8 * concat_ranges(0, uint64_counts)
        remaining_bytes = np.repeat(sizes[chunk], uint64_counts) - relative_offsets
        values = (
            uint64_view[np.repeat(starts[chunk], uint64_counts) + relative_offsets]
            & LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[chunk] = np.add.reduceat(
            hash_integers(values + hash_integers(remaining_bytes)),
            sizes_to_offsets(uint64_counts)[:-1],
        )
    return hashes


@dataclass(frozen=True)
class Words:
    """Words in a batch of texts, stored as spans of ``data`` with ASCII letters lowercased."""

    data: np.ndarray
    in_word: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Tokenise a batch of texts on whitespace."""
        data, offsets = text_bytes(
            pc.binary_replace_slice(pc.ascii_lower(texts), 0, 0, " ")
        )
        in_word = (data != 32) & ((data < 9) | (data > 13))
        starts, ends = find_true_runs(in_word)
        return cls(
            data,
            in_word,
            starts,
            ends - starts,
            np.diff(np.searchsorted(starts, offsets)),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.sizes)
