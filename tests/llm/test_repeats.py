from __future__ import annotations

import hashlib
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from epipanel.llm.packing import pack, unpack
from epipanel.llm.repeats import find_repeats, remove_repeats, suffix_dedup
from epipanel.llm.tables import read_table
from tests.llm.corpora import create_documents_df, generate_text


def brute_force(texts, min_length):
    """Yield the duplicate spans and the remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    windows = [
        [data[i : i + min_length] for i in range(len(data) - min_length + 1)]
        for data in encoded
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for data, doc_windows in zip(encoded, windows):
        duplicate_mask = [False] * len(data)
        for offset, window in enumerate(doc_windows):
            if counts[window] > 1:
                duplicate_mask[offset : offset + min_length] = [True] * min_length
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(data)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        yield [(run[0], run[-1] + 1) for run in runs], kept_bytes


def assert_matches_brute_force(spark, texts, min_length, **options):
    rows = find_repeats(
        create_documents_df(spark, texts), min_length, **options
    ).collect()
    actual = [
        (list(map(tuple, row.removed_spans)), bytes(row.kept)) for row in sorted(rows)
    ]
    assert actual == list(brute_force(texts, min_length))


@given(
    st.lists(
        st.lists(st.tuples(st.integers(0, 2**63 - 1), st.integers(0, 300))), min_size=1
    )
)
def test_unpack_concatenates_buffers_with_different_widths(tables):
    buffers = [pack(*np.array(rows, np.int64).reshape(-1, 2).T) for rows in tables]
    assert list(map(tuple, unpack(*buffers).T)) == [
        row for rows in tables for row in rows
    ]


def test_duplicate_spans_are_byte_exact_across_blocks_and_ranges(spark):
    passage = generate_text(1, 80)
    digits = "".join(random.Random(2).choices("0123456789", k=600))
    texts = [None, "", "short", "short", "a" * 200, "b" * 201, "xy" * 3000, "\0" * 450]
    texts += [
        f"{generate_text(seed, 30)} {passage[seed:]} {generate_text(-seed, 9)}"
        for seed in range(2, 40)
    ]
    texts += [
        f"<{digits[:199]}>",
        f"[{digits[:199]}]",
        f"<{digits[200:400]}>",
        digits[200:400],
    ]
    texts += [
        digits[400:500],
        digits[500:],
        digits[400:],
        generate_text(50, 4000),
        generate_text(50, 3000),
    ]
    texts += [
        *[generate_text(51, 100)] * 30,
        *[generate_text(52, 100)] * 2,
        generate_text(52, 100)[150:400],
    ]
    assert_matches_brute_force(spark, texts, 200, task_suffixes=4096)


@pytest.mark.parametrize("length, letters", [(1, 3000), (5, 6), (13, 2), (24, 2)])
def test_random_strings_match_brute_force_at_each_recursion_depth(
    spark, length, letters
):
    rng = random.Random(length)
    alphabet = [chr(97 + i) for i in range(letters)]
    weights = [4, *[1] * (letters - 1)]
    texts = [
        "".join(rng.choices(alphabet, weights, k=rng.randint(0, 150)))
        for _ in range(60)
    ]
    assert_matches_brute_force(spark, texts, length, task_suffixes=512)


def test_duplicate_heavy_corpus_matches_brute_force_across_multiple_sorts(
    spark, tiny_tasks
):
    texts = [*(generate_text(seed, 20) for seed in range(30)), *["the same"] * 100]
    assert_matches_brute_force(spark, texts, 12, sort_bytes=3000)


def test_empty_input_returns_no_rows(spark):
    assert find_repeats(create_documents_df(spark, []), 10).collect() == []


def test_remove_repeats_preserves_other_columns_and_utf8_boundaries(spark):
    rows = [
        (None, "one ä-same-ö", 1, "a"),
        (7, "two Ĥ-same-ü", 2, None),
        (7, None, 3, "c"),
        (8, "copied row", 4, "d"),
        (8, "copied row", 4, "d"),
        (9, "", 5, "e"),
    ]
    docs_df = spark.createDataFrame(
        rows, "doc_id bigint, text string, kept int, `row.x` string"
    )
    cleaned_df = remove_repeats(docs_df, 6)
    assert cleaned_df.dtypes == docs_df.dtypes
    assert sorted(map(tuple, cleaned_df.collect()), key=lambda row: row[2]) == [
        (None, "one ", 1, "a"),
        (7, "two ", 2, None),
        (7, None, 3, "c"),
        (9, "", 5, "e"),
    ]


def test_suffix_dedup_report_matches_brute_force_on_sample_data(spark, data_dir):
    source_dir = str(data_dir / "sf0.001")
    docs = sorted(read_table(spark, source_dir, "documents").collect())
    expected = [
        (
            doc.doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc, (spans, kept_bytes) in zip(
            docs, brute_force([doc.text for doc in docs], 200)
        )
        for n_bytes in [len(doc.text.encode())]
    ]
    assert (
        sorted(row[:5] for row in suffix_dedup(spark, source_dir).collect()) == expected
    )
