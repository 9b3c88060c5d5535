from __future__ import annotations

import gzip
import random
from datetime import datetime, timedelta

from pyspark.sql.functions import lit

from epipanel.llm.revisits import resolve_revisits
from epipanel.llm.warc import parse_archives, read_warc, warc_record, write_warc
from tests.support import values

# All test archives are synthetic, and some are deliberately corrupted.
URL = "http://a.example/x"


def make_warc_record(
    record_id, seconds, status, headers="", body=b"", url=URL, fields=""
):
    block = f"HTTP/1.1 {status} X\r\n{headers}\r\n".encode() + body
    date = (
        (datetime(2024, 1, 1) + timedelta(seconds=seconds)).isoformat()
        if seconds
        else "never"
    )
    record_type = "revisit" if status == 304 else "response"
    warc_header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: {record_id}\r\nWARC-Date: {date}Z\r\n"
    warc_header += (
        f"WARC-Target-URI: <{url}>\r\n{fields}Content-Length: {len(block)}\r\n\r\n"
    )
    return warc_header.encode() + block + b"\r\n\r\n"


def parse_archive_contents(spark, *contents):
    files = [(str(n), content, "own") for n, content in enumerate(contents)]
    return parse_archives(
        spark.createDataFrame(files, "path string, content binary, url string")
    )


def test_warc_write_read_round_trip(spark, tmp_path):
    blocks = {
        "a": b"\xff\x00\r\n\r\nWARC/1.1\r\n",
        "b": b"",
        "c": "é".encode() * 3_000_000,
    }
    df = spark.createDataFrame(list(blocks.items()), "name string, block binary")
    write_warc(
        df, warc_record({"WARC-Record-ID": df.name}, df.block), str(tmp_path / "out")
    )
    actual = values(
        read_warc(spark, str(tmp_path / "out")), "payload", "error", by="record_id"
    )
    assert actual == {record_id: (block, None) for record_id, block in blocks.items()}


def test_streamed_read_matches_whole_file_read(spark, tmp_path):
    rng = random.Random(0)
    nested_record = make_warc_record("nested", 1, 200)
    fragments = [b"WARC/1.", b"WARC/", b"W", b"\xff\x00", b"\r\n", nested_record]
    bodies = [
        b"".join(rng.choices(fragments, k=count)) for count in (0, 1, 9, 300, 40_000)
    ]
    records = [
        make_warc_record(f"r{n}", 1, 200, body=body) for n, body in enumerate(bodies)
    ]
    files = {
        "one member+each 100%.warc.gz": b"".join(map(gzip.compress, records)),
        "damaged.warc.gz": gzip.compress(
            b"junk\n" + b"".join(records[:2]) + nested_record[:-9]
        ),
        "empty.warc.gz": gzip.compress(b""),
        "plain.warc": b"".join(records[:3]),
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    whole_file_rows, streamed_rows = (
        read_warc(spark, str(tmp_path), streamed).orderBy("path", "offset").collect()
        for streamed in (False, True)
    )
    assert len(whole_file_rows) == 12 and streamed_rows == whole_file_rows


def test_parser_reports_corrupt_records_and_continues(spark):
    valid = make_warc_record("ok", 1, 200, "A: one\r\n two\r\n", b"body")
    negative_length = valid.replace(b"Content-Length: ", b"Content-Length: -")
    files = [
        b"junk\nmore\n" + valid,
        negative_length + valid,
        valid[:-6],
        gzip.compress(valid) * 2,
    ]
    rows = parse_archive_contents(
        spark, *files, gzip.compress(valid)[:40], b"", None
    ).collect()
    assert [(row.path, row.error) for row in rows] == [
        *(("0", "not a record"), ("0", None), ("1", "no valid length"), ("1", None)),
        *(("2", "cut off"), ("3", None), ("3", None), ("4", "broken compression")),
    ]
    assert (rows[1].offset, rows[1].url, rows[1].headers) == (
        10,
        URL,
        [("A", "one two")],
    )


def test_revisits_check_cache_validators_and_update_only_permitted_headers(spark):
    stored_headers = 'ETag: "1"\r\nLast-Modified: May\r\nContent-Length: 3\r\nAge: 1\r\nX-Hop: old\r\n'
    revisit_headers = 'etag: W/"1"\r\nContent-Length: 0\r\nAge: 2\r\nConnection: X-Hop\r\nX-Hop: new\r\n'
    archive = [
        make_warc_record("too early", 5, 304),
        make_warc_record("loses the tie", 5, 200, body=b"other"),
        make_warc_record(
            "original", 5, 200, stored_headers, b"old", "https://WWW.a.example/x#top"
        ),
        make_warc_record("failed", 6, 500),
        make_warc_record("partial", 6, 200, fields="WARC-Truncated: length\r\n"),
        make_warc_record("by tag", 7, 304, revisit_headers),
        make_warc_record("by date", 9000, 304, "Last-Modified: May\r\n"),
        make_warc_record("changed", 8, 304, 'ETag: "2"\r\nLast-Modified: May\r\n'),
        make_warc_record("bare", 8, 304),
        make_warc_record("undated", None, 304),
        make_warc_record("nowhere", 8, 304, url=""),
    ]
    records_df = parse_archive_contents(spark, b"".join(archive)).withColumn(
        "page", lit("own")
    )
    rows_by_id = {row.record_id: row for row in resolve_revisits(records_df).collect()}
    assert {
        record_id: (row.outcome, row.payload) for record_id, row in rows_by_id.items()
    } == {
        **dict.fromkeys(["too early", "undated", "nowhere"], ("no_original", None)),
        **dict.fromkeys(["by tag", "by date"], ("validated", b"old")),
        "changed": ("mismatch", None),
        "bare": ("unvalidated", b"old"),
    }
    unchanged_headers = [
        ("Last-Modified", "May"),
        ("Content-Length", "3"),
        ("X-Hop", "old"),
    ]
    assert rows_by_id["by tag"].headers == [
        *unchanged_headers,
        ("etag", 'W/"1"'),
        ("Age", "2"),
    ]


def test_asof_join_matches_brute_force_with_skewed_urls_and_duplicates(
    spark, tiny_tasks
):
    rng = random.Random(0)
    captures = [
        (
            f"r{n}",
            600 * rng.randint(1, 90),
            304 if n % 9 else 200,
            f"{URL}{rng.choice('aaabc')}",
        )
        for n in range(300)
    ] * 2

    def find_original_id(revisit_ts, url):
        responses = [
            (ts, record_id)
            for record_id, ts, status, capture_url in captures
            if (status, capture_url) == (200, url)
        ]
        return max(
            (pair for pair in responses if pair[0] < revisit_ts), default=(0, None)
        )[1]

    records_df = parse_archive_contents(
        spark, *(make_warc_record(*capture[:3], url=capture[3]) for capture in captures)
    )
    expected = [
        (record_id, find_original_id(ts, url))
        for record_id, ts, status, url in captures
        if status == 304
    ]
    assert values(resolve_revisits(records_df), "record_id", "original_id") == sorted(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert resolve_revisits(parse_archive_contents(spark)).collect() == []
