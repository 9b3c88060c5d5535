from __future__ import annotations

import random
from functools import cache

import pytest

from epipanel.llm.piece_model import PieceModel
from epipanel.llm.piece_scan import (
    decode_pieces,
    load_default_model,
    encode_pieces,
    max_plus,
    sentencepiece_round_trip,
)
from epipanel.llm.tables import read_table
from tests.llm.corpora import create_documents_df, generate_text
from tests.support import values

# Serialized trainer spec field. Appending it to a model file sets the model type to unigram.
UNIGRAM_MODEL_TYPE_BYTES = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def model():
    return load_default_model()


def generate_edge_case_texts(model):
    rng, pieces = random.Random(0), list(model.ids)
    texts = [
        "",
        " ",
        "a",
        " " * 333,
        "=" * 501,
        "ab" * 400,
        "\0\n\t\r",
        "𝔘🙂\U0010ffff" * 30,
        "a▁b",
    ]
    texts += ["".join(rng.choices(pieces, k=150)).replace("▁", " ") for _ in range(20)]
    texts += [
        "".join(rng.choices(alphabet, k=700))
        for alphabet in ("etaoin", "- =*", "中文的了", " a")
    ]
    return [*texts, generate_text(1, 3000)]


def test_max_plus_product_is_associative():
    rng = random.Random(0)
    cells = [(row, column) for row in range(4) for column in range(4)]
    a, b, c = (
        {cell: rng.randint(-9, 0) for cell in rng.sample(cells, 9)} for _ in range(3)
    )
    assert max_plus(max_plus(a, b), c) == max_plus(a, max_plus(b, c))


@pytest.mark.parametrize("chunk_chars", [17, 100_000])
def test_token_ids_match_sentencepiece_regardless_of_chunk_size(
    spark, model, chunk_chars
):
    texts = generate_edge_case_texts(model)
    encoded_df = encode_pieces(
        create_documents_df(spark, texts), model, chunk_chars, fan_in=12
    )
    expected = dict(enumerate(model.processor().encode(texts)))
    assert values(encoded_df, "token_ids", by="doc_id") == expected


def test_unigram_model_selects_highest_scoring_segmentation(spark, model, tmp_path):
    (tmp_path / "unigram.model").write_bytes(model.proto + UNIGRAM_MODEL_TYPE_BYTES)
    unigram = PieceModel(tmp_path / "unigram.model")
    processor = unigram.processor()
    texts = [f"the {generate_text(seed, 25)}" for seed in range(10)]

    @cache
    def best_score(text):
        prefixes = [
            piece for end in range(1, 17) if (piece := text[:end]) in unigram.ids
        ]
        scores = (
            processor.get_score(unigram.ids[p]) + best_score(text[len(p) :])
            for p in prefixes
        )
        return max(scores, default=0)

    ids_by_text = values(
        encode_pieces(create_documents_df(spark, texts), unigram, 16),
        "token_ids",
        by="text",
    )
    for text, ids in ids_by_text.items():
        assert processor.decode(ids) == text
        assert sum(map(processor.get_score, ids)) == best_score(
            processor.normalize(text)
        )
    assert any(
        ids != model.processor().encode(text) for text, ids in ids_by_text.items()
    )


def test_encoding_preserves_other_columns_with_nulls_and_duplicates(spark, model):
    rows = [(None, generate_text(1, 30), 1, 0)] * 2 + [(3, None, 2, 0), (3, "hi", 3, 0)]
    docs_df = spark.createDataFrame(
        rows, "doc_id bigint, text string, doc int, token_ids int"
    )
    actual = sorted(
        map(tuple, encode_pieces(docs_df, model, 50).collect()), key=lambda row: row[2]
    )
    assert actual == [
        (*row[:3], row[1] and model.processor().encode(row[1])) for row in rows
    ]


def test_decodes_regular_special_and_invalid_token_ids(spark, model):
    processor = model.processor()
    sequences = [
        *processor.encode(generate_edge_case_texts(model)),
        [1, *processor.encode("a b"), 2],
        [0],
        [200],
    ]
    ids_df = spark.createDataFrame(
        [(ids,) for ids in [*sequences, None, [None, -4]]], "ids array<int>"
    )
    actual = [text for (text,) in ids_df.select(decode_pieces("ids", model)).collect()]
    assert actual == [*map(processor.decode, sequences), None, processor.decode([0, 0])]


def test_sample_documents_round_trip(spark, model, sample_dir):
    texts = values(read_table(spark, sample_dir, "documents"), "text", by="doc_id")
    ids_by_doc = dict(zip(texts, model.processor().encode(list(texts.values()))))
    result_df = sentencepiece_round_trip(spark, sample_dir)
    actual = values(result_df, "n_tokens", "token_ids", "round_trip", by="doc_id")
    assert actual == {
        doc_id: (len(ids), ids, True) for doc_id, ids in ids_by_doc.items()
    }
