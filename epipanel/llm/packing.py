"""Pack columns of non-negative integers into binary values.

A shuffle costs far more per row than per byte, so operators that shuffle an integer for every byte
or word of a corpus batch them into packets. A packet stores values as byte planes, least
significant first, and omits high-order planes that are all zero, so sorted columns compress well.
"""

from __future__ import annotations

import struct
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from epipanel.llm.arrays import sizes_to_offsets, mark_run_starts

PACKETS_SCHEMA = "block bigint, owner bigint, packet binary"

_CODEC, _COMPRESSED_FROM_BYTES = "zstd", 4096
# Row count and column count. The header is followed by each column's width in bytes.
_HEADER_FORMAT = "<IB"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)


def _split_byte_planes(columns: Sequence[np.ndarray]) -> tuple[bytes, np.ndarray]:
    widths = [
        max((int(column.max(initial=0)).bit_length() + 7) // 8, 1) for column in columns
    ]
    planes = np.empty((sum(widths), len(columns[0])), np.uint8)
    for column, width, plane_offset in zip(columns, widths, sizes_to_offsets(widths)):
        column_bytes = np.ascontiguousarray(column, "<i8").view(np.uint8)
        for byte_idx in range(width):
            planes[plane_offset + byte_idx] = column_bytes[byte_idx::8]
    return bytes(widths), planes


def _encode_packet(widths: bytes, planes: np.ndarray, codec: pa.Codec) -> bytes:
    payload = planes.tobytes()
    if len(payload) >= _COMPRESSED_FROM_BYTES:
        payload = codec.compress(payload, asbytes=True)
    return struct.pack(_HEADER_FORMAT, planes.shape[1], len(widths)) + widths + payload


def pack(*columns: np.ndarray) -> bytes:
    """Encode equal-length columns as a single packet."""
    return _encode_packet(*_split_byte_planes(columns), pa.Codec(_CODEC))


def build_packet_batch(columns: Sequence[np.ndarray], block, owner) -> pa.RecordBatch:
    """Build one ``PACKETS_SCHEMA`` row per run of rows with the same ``block`` and ``owner``."""
    (widths, planes), codec = _split_byte_planes(columns), pa.Codec(_CODEC)
    block, owner = (
        np.broadcast_to(np.int64(key), planes.shape[1]) for key in (block, owner)
    )
    starts = np.flatnonzero(mark_run_starts(block, owner))
    runs = pairwise([*starts.tolist(), planes.shape[1]])
    packets = [
        _encode_packet(widths, planes[:, start:end], codec) for start, end in runs
    ]
    return pa.record_batch(
        {
            "block": block[starts],
            "owner": owner[starts],
            "packet": pa.array(packets, pa.binary()),
        }
    )


def get_row_counts(packets: Sequence[bytes]) -> list[int]:
    """Return the row count from each packet's header."""
    return [struct.unpack_from(_HEADER_FORMAT, packet)[0] for packet in packets]


def unpack(*packets: bytes) -> np.ndarray:
    """Decode and concatenate one or more packets into an array of shape (columns, rows)."""
    _, num_columns = struct.unpack_from(_HEADER_FORMAT, packets[0])
    offsets = sizes_to_offsets(get_row_counts(packets)).tolist()
    widths_slice = slice(_HEADER_BYTES, _HEADER_BYTES + num_columns)
    codec = pa.Codec(_CODEC)
    byte_positions = {
        widths: [
            8 * col_idx + byte_idx
            for col_idx, width in enumerate(widths)
            for byte_idx in range(width)
        ]
        for widths in {packet[widths_slice] for packet in packets}
    }
    used_positions = sorted(set().union(*byte_positions.values()))
    plane_indices = {
        widths: np.searchsorted(used_positions, positions)
        for widths, positions in byte_positions.items()
    }
    planes = np.zeros((len(used_positions), offsets[-1]), np.uint8)
    for packet, (start, end) in zip(packets, pairwise(offsets)):
        indices = plane_indices[packet[widths_slice]]
        payload = packet[widths_slice.stop :]
        if (raw_size := len(indices) * (end - start)) >= _COMPRESSED_FROM_BYTES:
            payload = codec.decompress(payload, raw_size, asbytes=True)
        planes[indices, start:end] = np.frombuffer(payload, np.uint8).reshape(
            len(indices), end - start
        )
    columns = np.zeros((num_columns, 8 * offsets[-1]), np.uint8)
    for position, plane in zip(used_positions, planes):
        columns[position // 8, position % 8 :: 8] = plane
    return columns.view("<i8")
