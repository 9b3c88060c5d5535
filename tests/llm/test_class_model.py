from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from epipanel.llm.class_model import class_model_scores, score_texts, train_class_model
from epipanel.llm.exchange import compute_class_gains
from epipanel.llm.tables import read_table
from tests.llm.corpora import create_documents_df, generate_text, split_words
from tests.support import values

# A synthetic language in which these word classes always appear in the same order.
WORD_CLASSES = [
    [f"{prefix}{n}" for n in range(size)]
    for prefix, size in (("the", 3), ("cat", 9), ("ran", 6))
]


def generate_sentences(seed, count):
    rng = random.Random(seed)
    return " ".join(rng.choice(word_class) for word_class in WORD_CLASSES * count)


def tokenize(text):
    return [*split_words(text), ""]


def compute_baseline_metrics(text, counts):
    """Return a text's token count, in-vocabulary count and smoothed unigram log-probability."""
    total = counts.total() + 0.1 * (len(counts) + 1)
    token_counts = [counts[t] for t in tokenize(text)]
    return (
        len(token_counts),
        sum(map(bool, token_counts)),
        sum(math.log10((c + 0.1) / total) for c in token_counts),
    )


def get_token_classes(model):
    """Map each token in the model's vocabulary to its class ID."""
    pairs = [*zip(model.frequent.to_pylist(), model.class_of)]
    pairs += model.rare.select("word", "class").collect()
    return {word.decode(): class_id for word, class_id in pairs}


def test_class_gains_match_log_likelihood_deltas():
    rng = np.random.default_rng(0)
    tokens = rng.integers(12, size=300)
    class_of = rng.integers(4, size=12)
    bigrams = np.zeros((12, 12))
    np.add.at(bigrams, (np.roll(tokens, 1), tokens), 1)

    def compute_log_likelihood(word, target):
        membership = np.eye(4)[np.where(np.arange(12) == word, target, class_of)]
        counts = membership.T @ bigrams @ membership
        bigram_term, unigram_term = (
            sum(n * math.log(n) for n in x.flat if n) for x in (counts, counts.sum(1))
        )
        return bigram_term - 2 * unigram_term

    membership = np.eye(4)[class_of]
    off_diagonal = bigrams - np.diag(bigrams.diagonal())
    neighbours = (
        off_diagonal.T @ membership,
        off_diagonal @ membership,
        bigrams.diagonal(),
    )
    gains = compute_class_gains(
        membership.T @ bigrams @ membership, class_of, *neighbours
    )
    expected = np.array(
        [
            [compute_log_likelihood(word, target) for target in range(4)]
            for word in range(12)
        ]
    )
    assert gains - gains[:, :1] == pytest.approx(expected - expected[:, :1])


def test_exchange_recovers_word_classes_and_scores_match_reference(spark):
    texts = [
        *(generate_sentences(seed, 20) for seed in range(40)),
        "once É " + "x" * 99,
        "x" * 99,
        None,
    ]
    model = train_class_model(create_documents_df(spark, texts), classes=5)
    class_of = get_token_classes(model)
    assert class_of["x" * 99] > 1 and class_of["once"] == class_of["É"] == 1
    assert sorted(
        sorted({class_of[word] for word in word_class}) for word_class in WORD_CLASSES
    ) == [[2], [3], [4]]

    tokens = [token for text in texts for token in tokenize(text)]
    counts = Counter(tokens)
    classes = [class_of.get(token, 1) for token in tokens]
    class_counts = Counter(classes)
    transition_counts = Counter(zip([0, *classes], classes))
    # Out-of-vocabulary words get a pseudo-count of 3: the two singleton words plus one.
    class_counts[1] += 3

    def compute_expected_score(text):
        class_ids = [0, *(class_of.get(token, 1) for token in tokenize(text))]
        transition_probs = [
            (transition_counts[a, b] + 0.1) / (classes.count(a) + 0.5)
            for a, b in zip(class_ids, class_ids[1:])
        ]
        emission_probs = [
            (counts[word] or 3) / class_counts[class_id]
            for word, class_id in zip(tokenize(text), class_ids[1:])
        ]
        return sum(map(math.log10, transition_probs + emission_probs))

    eval_texts = [
        None,
        "",
        "THE0 new once once é É " + "x" * 99,
        generate_sentences(99, 50),
        generate_sentences(99, 50),
    ]
    rows = [(None, text, n, "own") for n, text in enumerate(eval_texts)]
    docs = spark.createDataFrame(
        rows, "doc_id bigint, text string, row int, score string"
    )
    actual = values(
        score_texts(docs, model), "n_tokens", "n_known", "base_score", "score", by="row"
    )
    for n, text in enumerate(eval_texts):
        assert actual[n] == pytest.approx(
            (*compute_baseline_metrics(text, counts), compute_expected_score(text))
        )


def test_distributed_vocabulary_matches_in_memory_classes_and_scores(spark, tiny_tasks):
    texts = [
        f"{generate_sentences(seed, 20)} {generate_text(seed, 30)}"
        for seed in range(20)
    ]
    distributed_model, in_memory_model = (
        train_class_model(create_documents_df(spark, texts), 8, max_in_memory, 1)
        for max_in_memory in (4, 1000)
    )
    docs = create_documents_df(
        spark,
        [*texts[:2], None, "cat1", "new cat1 ran2 new new the0", generate_text(99, 80)],
    )
    actual, expected = (
        values(score_texts(docs, m), "score", by="doc_id")
        for m in (distributed_model, in_memory_model)
    )
    assert actual == pytest.approx(expected, rel=1e-12)
    assert score_texts(
        create_documents_df(spark, [None]), distributed_model
    ).first().score == pytest.approx(expected[2])

    class_of = get_token_classes(distributed_model)
    tokens = [token for text in texts for token in tokenize(text)]
    repeated_words = {
        word for word, count in Counter(tokens).items() if word and count > 1
    }
    assert {
        word for word, class_id in class_of.items() if class_id > 1
    } == repeated_words
    assert len(distributed_model.frequent) == 6 and class_of == get_token_classes(
        in_memory_model
    )

    class_ids = [class_of[token] for token in tokens]
    transition_counts = np.zeros((8, 8))
    np.add.at(transition_counts, (np.roll(class_ids, 1), class_ids), 1)
    assert distributed_model.transitions.tolist() == transition_counts.tolist()


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark):
    model = train_class_model(create_documents_df(spark, []), sweeps=1)
    (row,) = score_texts(create_documents_df(spark, ["a " * 200_000]), model).collect()
    assert (row.n_tokens, row.n_known) == (200_001, 0)
    assert row.base_score == pytest.approx(0, abs=1e-6) and -math.inf < row.score < 0
    assert score_texts(create_documents_df(spark, []), model).collect() == []


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    texts = values(read_table(spark, sample_dir, "documents"), "text", by="doc_id")
    train_ids = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10}
    counts = Counter(token for doc_id in train_ids for token in tokenize(texts[doc_id]))
    rows = class_model_scores(spark, sample_dir).collect()
    assert {row.doc_id for row in rows if not row.held_out} == train_ids and len(
        rows
    ) == len(texts)
    for row in rows:
        actual = row.n_tokens, row.n_known, row.base_score, row.train_tokens
        assert actual == pytest.approx(
            (*compute_baseline_metrics(texts[row.doc_id], counts), counts.total())
        )
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.9
