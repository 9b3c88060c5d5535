"""Score document quality with a Bradley-Terry model and filter at a score quantile.

A text's strength is a weighted sum of character, word and repetition features. The probability
that one text is preferred to another is the sigmoid of the difference in their strengths, so the
weights are fitted by logistic regression on feature differences. Only training uses a sample, of
bounded size. Features cover the full text, and the quantile is computed over all documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    exp,
    floor,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
)

from epipanel.llm.arrays import (
    list_array,
    hash_integers,
    sizes_to_offsets,
    mark_run_starts,
)
from epipanel.llm.saved import load_arrays, save_arrays
from epipanel.llm.tables import in_fold, read_table, repartition_small_input
from epipanel.llm.texts import Words, text_bytes, text_slices

MAX_EXAMPLES = 20_000

# Byte classes. All other bytes are treated as lowercase letters or parts of non-ASCII characters.
_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t",
    b"\n\r",
    b".,",
    b"!\"#$%&'()*+-/:;<=>?@[\\]^_`{|}~",
)
_NUM_FEATURES = 2 * (len(_BYTE_CLASSES) + 6) + 3
_SLICE_BYTES = 2**19
_TEXT_BITS = np.uint64(16)
_NUM_TRAINING_PAIRS = 50_000
_L2_PENALTY = 1e-4
_NEWTON_STEPS = 50
# Strengths are binned with this range and resolution, which bounds the histogram size.
_MAX_STRENGTH, _CELLS_PER_UNIT = 100, 500


def _count_repeated_keys(
    keys: np.ndarray, text_idx: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count duplicate keys per text, both in total and for the most frequent key."""
    sorted_keys = np.sort(
        text_idx.view(np.uint64) << (64 - _TEXT_BITS) | keys >> _TEXT_BITS
    )
    run_starts = np.flatnonzero(mark_run_starts(sorted_keys))
    repeats = np.diff(run_starts, append=len(keys)) - 1
    max_repeats = np.zeros(num_texts, np.int64)
    np.maximum.at(max_repeats, text_idx[run_starts], repeats)
    return np.bincount(text_idx[run_starts], repeats, num_texts), max_repeats


def _extract_slice_features(texts: pa.Array) -> np.ndarray:
    (data, offsets), words, num_texts = text_bytes(texts), Words.of(texts), len(texts)
    byte_to_class = np.zeros(256, np.uint8)
    num_classes = len(_BYTE_CLASSES) + 1
    sizes = np.diff(offsets)
    for class_id, class_bytes in enumerate(_BYTE_CLASSES, 1):
        byte_to_class[list(class_bytes)] = class_id
    bins = np.repeat(num_classes * np.arange(num_texts), sizes) + byte_to_class[data]
    class_counts = np.bincount(bins, None, num_classes * num_texts).reshape(
        num_texts, num_classes
    )

    hashes = words.hashes()
    text_idx = np.repeat(np.arange(num_texts), words.per_text)
    in_same_text = text_idx[2:] == text_idx[:-2]
    trigrams = hash_integers(hash_integers(hashes[:-2]) + hashes[1:-1]) + hashes[2:]
    is_adjacent_repeat = (hashes[1:] == hashes[:-1]) & (text_idx[1:] == text_idx[:-1])
    word_counts = [
        *_count_repeated_keys(hashes, text_idx, num_texts),
        _count_repeated_keys(
            trigrams[in_same_text], text_idx[2:][in_same_text], num_texts
        )[0],
        np.bincount(text_idx[1:], is_adjacent_repeat, num_texts),
        np.bincount(text_idx, words.sizes <= 3, num_texts),
    ]
    per_word = 1 / np.maximum(words.per_text, 1)
    per_byte = 1 / np.maximum(sizes, 1)
    ratios = np.vstack([class_counts.T * per_byte, np.array(word_counts) * per_word])
    mean_word_size = np.bincount(text_idx, words.sizes, num_texts) * per_word
    return np.vstack(
        [ratios, np.sqrt(ratios), np.log1p(mean_word_size), np.log1p(sizes), per_word]
    ).T


def extract_features(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text. Null texts are treated as empty."""
    slice_features = (
        _extract_slice_features(texts[chunk])
        for chunk in text_slices(texts, _SLICE_BYTES)
    )
    return np.vstack([np.empty((0, _NUM_FEATURES)), *slice_features])


def _features_column(text_col: str) -> Column:
    def featurize(texts: pa.Array) -> pa.Array:
        return list_array(
            extract_features(texts).ravel(), np.full(len(texts), _NUM_FEATURES)
        )

    return arrow_udf(featurize, "array<double>")(text_col)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _fit_logistic(features: np.ndarray) -> np.ndarray:
    """Minimise the L2-regularised mean logistic loss of ``features @ weights`` by Newton's method."""
    weights = np.zeros(features.shape[1])
    ridge = _L2_PENALTY * np.eye(features.shape[1])

    def loss(candidate: np.ndarray) -> float:
        return (
            np.logaddexp(0, -(features @ candidate)).mean()
            + _L2_PENALTY / 2 * candidate @ candidate
        )

    for _ in range(_NEWTON_STEPS):
        error_prob = _sigmoid(-(features @ weights))
        gradient = _L2_PENALTY * weights - error_prob @ features / len(features)
        step = np.linalg.solve(
            features.T * (error_prob * (1 - error_prob)) @ features / len(features)
            + ridge,
            gradient,
        )
        if gradient @ step < 1e-12:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return weights


@dataclass(frozen=True)
class Ranker:
    """Linear quality model. At strength 0, high and low quality are equally likely."""

    weights: np.ndarray
    offset: float = 0.0

    @classmethod
    def fit(
        cls, preferred: np.ndarray, rejected: np.ndarray, pairs: np.ndarray
    ) -> Ranker:
        """Fit on ``pairs``, whose two rows hold row indices into ``preferred`` and ``rejected``."""
        features = np.vstack([preferred, rejected])
        scale = features.std(axis=0) + 0.01
        weights = (
            _fit_logistic((preferred[pairs[0]] - rejected[pairs[1]]) / scale) / scale
        )
        # Preferences only determine strength differences, so calibrate the slope and intercept.
        strengths = features @ weights
        labels = np.repeat([1, -1], [len(preferred), len(rejected)])
        midpoint = (strengths[labels > 0].min() + strengths[labels < 0].max()) / 2
        slope, intercept = _fit_logistic(
            np.column_stack([labels * (strengths - midpoint), labels])
        )
        return cls(slope * weights, float(intercept - slope * midpoint))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory."""
        save_arrays(spark, path, weights=self.weights, offset=self.offset)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Ranker:
        """Load a model written by :meth:`save`."""
        arrays = load_arrays(spark, path)
        return cls(arrays["weights"], float(arrays["offset"]))

    def strength(self, text_col: str) -> Column:
        """Return the Bradley-Terry strength of each text in ``text_col``."""

        def predict_strength(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.round(extract_features(texts) @ self.weights + self.offset, 9)
            )

        return arrow_udf(predict_strength, "double")(text_col)


def _deterministic_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows by hash. Only about that many reach any single task."""
    row_hash = xxhash64(*df.columns)
    return (
        df.filter(pmod(row_hash, lit(max(df.count(), 1))) < max_rows)
        .orderBy(row_hash)
        .limit(max_rows)
    )


def fit_from_preferences(pairs: DataFrame, max_examples: int = MAX_EXAMPLES) -> Ranker:
    """Fit on at most ``max_examples`` rows, each with a ``better`` and a ``worse`` text.

    If the input is empty, the model assigns every text the same strength.
    """
    sampled_pairs = _deterministic_sample(pairs.select("better", "worse"), max_examples)
    features = np.array(
        sampled_pairs.select(
            _features_column("better"), _features_column("worse")
        ).collect()
    )
    if not len(features):
        return Ranker(np.zeros(_NUM_FEATURES))
    return Ranker.fit(
        features[:, 0], features[:, 1], np.tile(np.arange(len(features)), (2, 1))
    )


def fit_from_labels(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> Ranker:
    """Fit on at most ``max_examples`` documents, preferring ``quality`` 1 to 0 in random pairs.

    Null and conflicting labels are ignored. If a class is missing, all texts get the same strength.
    """
    consistent_labels = (
        labels.groupBy("doc_id")
        .agg(avg("quality").alias("good"))
        .filter("good IN (0, 1)")
    )
    sampled_labels = _deterministic_sample(
        consistent_labels.join(docs.select("doc_id").distinct(), "doc_id"), max_examples
    )
    examples = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    # Deduplicate to one training example per doc_id.
    doc_features = examples.groupBy("doc_id", "good").agg(
        F.min(_features_column("text"))
    )
    sample = sorted(doc_features.drop("doc_id").collect())
    preferred, rejected = (
        np.array([features for label, features in sample if label == target])
        for target in (1, 0)
    )
    if not len(preferred) or not len(rejected):
        return Ranker(np.zeros(_NUM_FEATURES))
    pairs = np.random.default_rng(0).integers(
        [[len(preferred)], [len(rejected)]], size=(2, _NUM_TRAINING_PAIRS)
    )
    return Ranker.fit(preferred, rejected, pairs)


def strength_quantile(
    docs: DataFrame, ranker: Ranker, fraction: float | None = None
) -> float:
    """Return the strength below which ``fraction`` of documents fall, or fewer in case of ties.

    ``fraction`` defaults to the model's expected fraction of low-quality documents in the corpus.
    """
    strength = least(ranker.strength("text"), lit(_MAX_STRENGTH))
    bin_col = floor(greatest(strength, lit(-_MAX_STRENGTH)) * _CELLS_PER_UNIT).alias(
        "cell"
    )
    histogram = sorted(
        repartition_small_input(docs).select(bin_col).groupBy("cell").count().collect()
    )
    bins, counts = np.array(histogram, np.int64).reshape(-1, 2).T
    lower_edges = np.append(bins / _CELLS_PER_UNIT, _MAX_STRENGTH + 1)
    target_count = (
        counts @ _sigmoid(-lower_edges[:-1])
        if fraction is None
        else fraction * counts.sum()
    )
    cutoff_idx = (
        np.searchsorted(sizes_to_offsets(counts), round(target_count), "right") - 1
    )
    # Any value between the two bins is a valid quantile; pick the one closest to 0 (even odds).
    gap_start = (
        lower_edges[cutoff_idx - 1] + 1 / _CELLS_PER_UNIT if cutoff_idx else -np.inf
    )
    return float(np.clip(0, gap_start, lower_edges[cutoff_idx]))


def _score(docs: DataFrame, ranker: Ranker, reject_share: float | None) -> Column:
    strength = greatest(ranker.strength("text"), lit(-_MAX_STRENGTH))
    return 1 / (1 + exp(strength_quantile(docs, ranker, reject_share) - strength))


def score_quality(
    docs: DataFrame, ranker: Ranker, reject_share: float | None = None
) -> DataFrame:
    """Add ``score``, the probability of being preferred to a text at the ``reject_share`` quantile.

    Also adds ``predicted``, which is 1 if ``score >= 0.5``, so ties at the quantile pass. Both
    overwrite existing columns of the same name. The score depends only on ``text``, with null
    treated as empty, so duplicate texts get the same score. See :func:`strength_quantile` for the
    default ``reject_share``.
    """
    scored_docs = repartition_small_input(docs).withColumn(
        "score", _score(docs, ranker, reject_share)
    )
    return scored_docs.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def drop_low_quality(
    docs: DataFrame, ranker: Ranker, reject_share: float | None = None
) -> DataFrame:
    """Return the rows that pass the :func:`score_quality` threshold, with columns unchanged."""
    return docs.filter(_score(docs, ranker, reject_share) >= 0.5)


def training_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the training labels, holding out one third for evaluation."""
    return read_table(spark, source_dir, "labels").filter(~in_fold(3, 1))


def quality_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train a quality model on two thirds of the labels and score every document."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    scored_docs = score_quality(
        docs, fit_from_labels(docs, training_labels(spark, source_dir))
    )
    return scored_docs.select(
        "doc_id", in_fold(3, 1).alias("held_out"), "score", "predicted"
    )
