"""Read and write web archives (WARC, ISO 28500)."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterator, Mapping
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    octet_length,
    regexp_replace,
    replace,
    substr,
    translate,
    try_to_timestamp,
    url_decode,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Maps output columns to the WARC header fields they are read from.
_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "profile": "warc-profile",
    "truncated": "warc-truncated",
}
_RECORD_SCHEMA = (
    f"path string, offset bigint, {', '.join(f'{name} string' for name in _FIELDS)}, status int, "
    "headers array<struct<name: string, value: string>>, payload binary, error string"
)
_RECORD_DELIMITER = b"WARC/1."
_VERSION_LINE = re.compile(rb"WARC/\d+\.\d+\r?\n")
_STATUS_LINE = re.compile(rb"HTTP/[\d.]+ +(\d{3})[^\r\n]*")
_EMPTY_LINE = re.compile(rb"\r?\n\r?\n|\Z")
_HEADER_FOLD = re.compile(r"\r?\n[ \t]+")
_LENGTH = re.compile(r"[0-9]{1,10}")
_BATCH_BYTES = 2**22
_RECORD_OVERHEAD = 1024


def _parse_headers(raw_headers: bytes) -> list[tuple[str, str]]:
    unfolded = _HEADER_FOLD.sub(" ", raw_headers.decode(errors="replace"))
    parts = (line.partition(":") for line in unfolded.split("\n"))
    return [(name.strip(), value.strip()) for name, colon, value in parts if colon]


def _read_record(stream: BinaryIO) -> dict:
    """Parse one record from a stream positioned just after its version line."""
    lines = []
    while (line := stream.readline()).strip():
        lines.append(line)
    fields = {name.lower(): value for name, value in _parse_headers(b"".join(lines))}
    record = {column: fields.get(name) for column, name in _FIELDS.items()}
    if not _LENGTH.fullmatch(length := fields.get("content-length", "")):
        return {**record, "error": "no valid length"}
    block = stream.read(int(length))
    if len(block) < int(length):
        record["error"] = "cut off"
    if not (status := _STATUS_LINE.match(block)):
        return {**record, "payload": block}
    separator = _EMPTY_LINE.search(block)
    headers = _parse_headers(block[status.end() : separator.start()])
    return {
        **record,
        "status": int(status[1]),
        "headers": headers,
        "payload": block[separator.end() :],
    }


def _read_archive(stream: BinaryIO) -> Iterator[dict]:
    offset, is_resyncing = 0, False
    try:
        while line := stream.readline():
            if _VERSION_LINE.fullmatch(line):
                record = _read_record(stream)
                is_resyncing = "error" in record
                yield {**record, "offset": offset}
            elif line.strip() and not is_resyncing:
                is_resyncing = True
                yield {"offset": offset, "error": "not a record"}
            offset = stream.tell()
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield {"offset": offset, "error": "broken compression"}


class _ChunkedStream(io.RawIOBase):
    """Stream over a file split on ``_RECORD_DELIMITER``, with one chunk in memory at a time."""

    def __init__(self, pieces: Iterator[bytes]):
        self._pieces = pieces
        self._piece = io.BytesIO(next(pieces))
        self._position = 0

    def readable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        bytes_read = self._piece.readinto(buffer)
        if not bytes_read and (piece := next(self._pieces, None)) is not None:
            self._piece = io.BytesIO(_RECORD_DELIMITER + piece)
            bytes_read = self._piece.readinto(buffer)
        self._position += bytes_read
        return bytes_read


def _open_whole_files(
    files: Iterator[tuple[str, bytes]],
) -> Iterator[tuple[str, BinaryIO]]:
    for path, content in files:
        stream = io.BytesIO(content)
        yield path, gzip.open(stream) if content[:2] == b"\x1f\x8b" else stream


def _open_chunked_files(
    pieces: Iterator[tuple[str, bytes]],
) -> Iterator[tuple[str, BinaryIO]]:
    for path, file_pieces in groupby(pieces, itemgetter(0)):
        yield path, io.BufferedReader(_ChunkedStream(map(itemgetter(1), file_pieces)))


def _parse(
    content_df: DataFrame, open_archives: Callable[[Iterator], Iterator]
) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row for b in batches for row in zip(b["path"].to_pylist(), b["content"])
        )
        records, buffered_bytes = [], 0
        for path, stream in open_archives(
            (name, data.as_py() or b"") for name, data in rows
        ):
            for record in _read_archive(stream):
                records.append({**record, "path": path})
                buffered_bytes += len(record.get("payload", b"")) + _RECORD_OVERHEAD
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, schema)
                    records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, schema)

    return (
        content_df.select("path", "content")
        .mapInArrow(parse_batches, _RECORD_SCHEMA)
        .withColumn("url", regexp_replace("url", r"^<(.*)>\z", "$1"))
        .withColumn("captured_at", try_to_timestamp("captured_at"))
    )


def parse_archives(files: DataFrame) -> DataFrame:
    """Parse WARC records from rows of ``path`` and optionally gzipped ``content``.

    HTTP messages are split into ``status``, ``headers`` and ``payload``; other blocks go entirely
    into ``payload``. ``offset`` is in uncompressed bytes. Corrupt input yields a row with ``error``
    set, and parsing resumes at the next record. Null or empty files yield no records, and
    unparseable dates become null.
    """
    return _parse(files, _open_whole_files)


def read_warc(spark: SparkSession, path: str, streamed: bool = False) -> DataFrame:
    """Read all WARC records under ``path``. Each task loads one file (up to 2 GB) at a time.

    If ``streamed`` is true, ``.gz`` files have no size limit, as each task buffers only one batch
    of records. The output is the same, except that decompression errors fail the job.
    """
    files = spark.read.format("binaryFile").load(path)
    if not streamed:
        return parse_archives(files)
    # Gzip is not splittable, so all chunks of a file reach the same task in order.
    is_gzipped = col("_metadata.file_name").endswith(".gz")
    file_path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    pieces = spark.read.text(path, lineSep=_RECORD_DELIMITER.decode()).where(is_gzipped)
    pieces = pieces.select(
        file_path.alias("path"), col("value").cast("binary").alias("content")
    )
    return _parse(pieces, _open_chunked_files).union(
        parse_archives(files.where(~is_gzipped))
    )


def build_message(
    start_line: Column, fields: Mapping[str, Column], body: Column
) -> Column:
    """Serialize a start line, the non-null header fields, a blank line and a body to bytes."""
    lines = [
        concat(lit(f"{name}: "), translate(value, "\r\n", "  "))
        for name, value in fields.items()
    ]
    header = concat_ws("\r\n", start_line, *lines, lit("\r\n"))
    return concat(header.cast("binary"), coalesce(body.cast("binary"), lit(b"")))


def warc_record(fields: Mapping[str, Column], block: Column) -> Column:
    """Serialize one WARC record to bytes. Concatenated records form an archive."""
    length = coalesce(octet_length(block), lit(0)).cast("string")
    record = build_message(lit("WARC/1.1"), {**fields, "Content-Length": length}, block)
    return concat(record, lit(b"\r\n\r\n"))


def write_warc(df: DataFrame, record: Column, path: str) -> None:
    """Write one :func:`warc_record` per row to gzipped archives in a new directory."""
    unterminated = substr(record, lit(1), F.length(record) - 2).cast("string")
    df.select(unterminated).write.text(path, compression="gzip", lineSep="\r\n")
