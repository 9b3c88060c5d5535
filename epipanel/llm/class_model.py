"""Score texts with a class-based bigram model (Brown et al., 1992).

A token's probability is P(class | previous class) * P(token | class). Tokens are words, with
ASCII letters lowercased, plus one end-of-text token per text.

Every word in the corpus is counted and has its own probability. Words that occur more than once
are clustered (:mod:`epipanel.llm.exchange`). Singletons share one class, which also models
out-of-vocabulary words. A bounded number of frequent words are sent to every task; the remaining
(rare) words are looked up with a join. This split does not affect the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    desc,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    size,
    struct,
    when,
)

from epipanel.llm.arrays import binary_array, list_array, sizes_to_offsets
from epipanel.llm.exchange import BigramCounts
from epipanel.llm.packing import pack, unpack
from epipanel.llm.saved import load_arrays, save_arrays
from epipanel.llm.tables import (
    rename_by_position,
    in_fold,
    read_table,
    repartition_small_input,
)
from epipanel.llm.texts import Words, text_bytes, text_slices
from epipanel.llm.workspace import Workspace
from epipanel.operators.skew import salted_join

NUM_CLASSES = 64
MAX_FREQUENT_WORDS = 2**18
NUM_SWEEPS = 3
SMOOTHING = 0.1

# End-of-text token and rare-word placeholder. No word is empty or a space, so neither collides.
_SPECIAL_TOKENS = b"", b" "
_RARE_TOKEN_ID = _SPECIAL_TOKENS.index(b" ")
_MAX_FREQUENT_WORD_LENGTH = 64
_SLICE_BYTES = 2**22
# Sentinel class for a rare word that has not been looked up yet.
_PENDING = -1
# monotonically_increasing_id() stores the row number within a partition in its low bits.
_ROW_BITS = 33
_PARTIAL_SCORES_SCHEMA = (
    "struct<tokens: bigint, known: bigint, base: double, model: double,"
    " rare: array<binary>, before: array<int>, after: array<int>>"
)


def _iter_token_slices(texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield the tokens and per-text token counts for each slice of a batch."""
    for words in (
        Words.of(texts[row_slice]) for row_slice in text_slices(texts, _SLICE_BYTES)
    ):
        sizes = np.insert(words.sizes, sizes_to_offsets(words.per_text)[1:], 0)
        yield binary_array(words.data[words.in_word], sizes), words.per_text + 1


def _numbers(tokens: pa.Array, frequent: pa.Array) -> np.ndarray:
    return pc.index_in(tokens, frequent).fill_null(_RARE_TOKEN_ID).to_numpy()


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tokens, _ in _iter_token_slices(batch["text"]):
            yield pa.record_batch(tokens.value_counts().flatten(), ["word", "count"])


@dataclass(frozen=True)
class ClassModel:
    """A trained class-based bigram model.

    ``frequent`` lists the two special tokens followed by the frequent words. ``rare`` holds the
    ``word``, ``count`` and ``class`` of all other words, and ``rare_words`` is its row count.
    """

    frequent: pa.Array
    counts: np.ndarray
    class_of: np.ndarray
    transitions: np.ndarray
    rare: DataFrame
    rare_words: int

    @property
    def tokens(self) -> int:
        """The number of tokens in the training texts."""
        return int(self.counts.sum())

    @property
    def vocabulary(self) -> int:
        """The number of distinct tokens in the training texts."""
        return (
            int(np.count_nonzero(np.delete(self.counts, _RARE_TOKEN_ID)))
            + self.rare_words
        )

    @property
    def seen_once(self) -> int:
        """The number of words that occur exactly once in the training texts."""
        return int(self.transitions[_RARE_TOKEN_ID].sum())

    def save(self, path: str) -> None:
        """Save the model, including its rare-word table, to a new directory."""
        self.rare.write.parquet(f"{path}/rare")
        word_bytes, offsets = text_bytes(self.frequent)
        save_arrays(
            self.rare.sparkSession,
            path,
            letters=word_bytes,
            word_sizes=np.diff(offsets),
            counts=self.counts,
            class_of=self.class_of,
            transitions=self.transitions,
            rare_words=self.rare_words,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ClassModel:
        """Load a model written by :meth:`save`. Rare words are read lazily from ``path``."""
        arrays = load_arrays(spark, path)
        frequent = binary_array(arrays.pop("letters"), arrays.pop("word_sizes"))
        rare_df = spark.read.parquet(f"{path}/rare")
        num_rare_words = int(arrays.pop("rare_words"))
        return cls(frequent, rare=rare_df, rare_words=num_rare_words, **arrays)


def _assign_word_ids(workspace: Workspace, word_counts: DataFrame) -> DataFrame:
    """Assign sequential IDs (``number``) by descending count, starting after the special tokens.

    Words that exceed the length limit come last.
    """
    ordered = word_counts.orderBy(
        length("word") > _MAX_FREQUENT_WORD_LENGTH, desc("count"), "word"
    )
    ordered = workspace.store(
        ordered.withColumn("id", monotonically_increasing_id()), "ordered"
    )
    ordered = ordered.withColumn("part", shiftright("id", _ROW_BITS))
    first_id = (
        F.sum("count").over(Window.orderBy("part"))
        - col("count")
        + len(_SPECIAL_TOKENS)
    )
    partition_offsets = (
        ordered.groupBy("part").count().select("part", first_id.alias("first"))
    )
    word_id = (col("first") + col("id") % 2**_ROW_BITS).alias("number")
    indexed_words = ordered.join(broadcast(partition_offsets), "part").select(
        "word", "count", word_id
    )
    return workspace.store(indexed_words, "numbered")


def _count_bigrams(
    workspace: Workspace,
    texts: DataFrame,
    frequent: pa.Array,
    rare_df: DataFrame,
    num_tokens: int,
) -> BigramCounts:
    """Count bigrams by word ID: the index in ``frequent``, or the ``number`` in ``rare_df``.

    Words found in neither map to the rare-word placeholder.
    """
    first_rare_id = len(frequent)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, _ in (
            token_slice
            for batch in batches
            for token_slice in _iter_token_slices(batch["text"])
        ):
            codes = _numbers(words, frequent).copy()
            is_rare = codes == _RARE_TOKEN_ID
            encoded_rare = words.filter(is_rare).dictionary_encode()
            codes[is_rare] = first_rare_id + encoded_rare.indices.to_numpy()
            rare_dictionary = list_array(
                encoded_rare.dictionary, [len(encoded_rare.dictionary)]
            )
            yield pa.record_batch({"codes": [pack(codes)], "rare": rare_dictionary})

    def iter_bigrams(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for packet, num_rare, matches in zip(
            batch["codes"], batch["n_rare"], batch["found"]
        ):
            code_to_id = np.append(
                np.arange(first_rare_id), np.full(num_rare.as_py(), _RARE_TOKEN_ID)
            )
            if matches.is_valid:
                positions, word_ids = (
                    field.to_numpy() for field in matches.values.flatten()
                )
                code_to_id[first_rare_id + positions] = word_ids
            token_ids = code_to_id[unpack(packet.as_py())[0]]
            yield np.roll(token_ids, 1), token_ids

    slices = texts.mapInArrow(encode, "codes binary, rare array<binary>")
    slices = workspace.store(
        slices.withColumn("slice", monotonically_increasing_id()), "slices"
    )
    lookup_keys = slices.select("slice", posexplode("rare").alias("place", "word"))
    rare_ids = salted_join(
        lookup_keys, rare_df.select("word", "number"), "word"
    ).groupBy("slice")
    rare_ids = rare_ids.agg(collect_list(struct("place", "number")).alias("found"))
    encoded_df = slices.select("slice", "codes", size("rare").alias("n_rare"))
    encoded_df = encoded_df.join(rare_ids, "slice", "left")
    bigrams = BigramCounts(
        workspace, encoded_df, iter_bigrams, first_rare_id + rare_df.count(), num_tokens
    )
    workspace.release(slices)
    return bigrams


def train_class_model(
    docs: DataFrame,
    classes: int = NUM_CLASSES,
    max_frequent_words: int = MAX_FREQUENT_WORDS,
    sweeps: int = NUM_SWEEPS,
) -> ClassModel:
    """Train on the ``text`` column. Nulls are treated as empty, and rows are not deduplicated.

    Every word that occurs at least twice is clustered. Up to ``max_frequent_words`` words of at
    most 64 bytes are held in memory, an optimization that does not affect scores. Empty input
    produces an empty vocabulary.
    """
    if classes <= len(_SPECIAL_TOKENS):
        raise ValueError(
            "The end and the rare words have a class each, and the others need one."
        )
    workspace = Workspace(docs.sparkSession)
    texts = repartition_small_input(docs).select("text")
    grouped_counts = texts.mapInArrow(
        _count_tokens, "word binary, count bigint"
    ).groupBy("word")
    word_counts = workspace.store(
        grouped_counts.agg(F.sum("count").alias("count")), "words"
    )
    is_end = length("word") == 0
    word_id = col("number")
    repeated_words = _assign_word_ids(
        workspace, word_counts.filter(~is_end & (col("count") > 1))
    )

    within_length_limit = length("word") <= _MAX_FREQUENT_WORD_LENGTH
    is_frequent = within_length_limit & (
        word_id < len(_SPECIAL_TOKENS) + max_frequent_words
    )
    top_words = workspace.fetch(repeated_words.filter(is_frequent))
    repeated_rare = repeated_words.filter(~is_frequent)
    top_words = top_words.sort_by("number")
    num_end_tokens, num_tokens, num_distinct_words = (
        word_counts.agg(
            F.sum(when(is_end, col("count"))), F.sum("count"), count_if(~is_end)
        )
        .fillna(0)
        .first()
    )
    frequent = pa.concat_arrays([pa.array(_SPECIAL_TOKENS), *top_words["word"].chunks])
    counts = top_words["count"].to_numpy()
    counts = np.append(
        [num_end_tokens, num_tokens - num_end_tokens - counts.sum()], counts
    )

    bigrams = _count_bigrams(workspace, texts, frequent, repeated_rare, num_tokens)
    word_classes, transitions = bigrams.cluster(classes, len(_SPECIAL_TOKENS), sweeps)
    frequent_classes = workspace.fetch(
        word_classes.filter(word_id.between(len(_SPECIAL_TOKENS), len(frequent) - 1))
    )
    class_by_id = np.append(
        np.arange(len(_SPECIAL_TOKENS)),
        frequent_classes.sort_by("number")["class"].to_numpy(),
    )
    singletons = word_counts.filter(~is_end & (col("count") == 1)).withColumn(
        "class", lit(_RARE_TOKEN_ID)
    )
    rare_df = (
        repeated_rare.join(word_classes, "number")
        .drop("number")
        .unionByName(singletons)
    )
    rare_df = workspace.finish(rare_df, "rare-words")
    return ClassModel(
        frequent,
        counts,
        class_by_id,
        transitions,
        rare_df,
        num_distinct_words - len(top_words),
    )


def _compute_transition_log_probs(model: ClassModel) -> np.ndarray:
    """Return, per class pair (i, j), the log10 probability of a count-1 word in j following i."""
    smoothed = model.transitions + SMOOTHING
    class_totals = np.maximum(model.transitions.sum(axis=1), 1)
    class_totals[_RARE_TOKEN_ID] = 2 * model.seen_once + 1
    return np.log10(smoothed / smoothed.sum(axis=1, keepdims=True) / class_totals)


def _make_partial_scorer(model: ClassModel):
    """Build a UDF that scores each text, excluding the terms that depend on rare words.

    The UDF also returns the rare words, with the classes ``before`` and ``after`` each one.
    """
    frequent, class_by_id, is_resolved = (
        model.frequent,
        model.class_of,
        np.ones(len(model.counts), bool),
    )
    is_resolved[_RARE_TOKEN_ID] = False
    class_by_id = np.where(is_resolved, class_by_id, _PENDING).astype(np.int32)
    log_transitions = _compute_transition_log_probs(model)
    log_weight = is_resolved * np.log10(np.maximum(model.counts, 1))
    is_known = is_resolved & (model.counts > 0)
    log_count = is_resolved * np.log10(model.counts + SMOOTHING)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for tokens, token_counts in (
            token_slice
            for texts in batches
            for token_slice in _iter_token_slices(texts)
        ):
            token_ids, text_offsets = (
                _numbers(tokens, frequent),
                sizes_to_offsets(token_counts)[:-1],
            )
            classes = class_by_id[token_ids]
            is_rare = token_ids == _RARE_TOKEN_ID
            prev_classes = np.roll(classes, 1)
            next_classes = np.roll(classes, -1)
            transition_scores = np.where(
                is_rare | (prev_classes == _PENDING),
                0,
                log_transitions[prev_classes, classes],
            )
            terms = (
                is_known[token_ids],
                log_count[token_ids],
                transition_scores + log_weight[token_ids],
                is_rare,
            )
            *sums, rare_counts = (np.add.reduceat(term, text_offsets) for term in terms)
            rare_contexts = (
                tokens.filter(is_rare),
                prev_classes[is_rare],
                next_classes[is_rare],
            )
            yield pa.StructArray.from_arrays(
                [
                    token_counts,
                    *sums,
                    *(list_array(values, rare_counts) for values in rare_contexts),
                ],
                ["tokens", "known", "base", "model", "rare", "before", "after"],
            )

    return arrow_udf(score, _PARTIAL_SCORES_SCHEMA)


def _make_rare_word_scorer(model: ClassModel):
    """Build a UDF that sums each text's log10 transition probabilities to and from rare words."""
    log_transitions = _compute_transition_log_probs(model)

    def score(
        prev_classes: pa.Array, next_classes: pa.Array, matches: pa.Array
    ) -> pa.Array:
        rare_counts, match_counts = (
            lists.value_lengths().fill_null(0).to_numpy()
            for lists in (prev_classes, matches)
        )
        prev_classes, next_classes = (
            prev_classes.flatten().to_numpy(),
            next_classes.flatten().to_numpy(),
        )
        positions, matched_classes = (
            field.to_numpy() for field in matches.flatten().flatten()
        )
        classes = np.full(len(prev_classes), _RARE_TOKEN_ID)
        classes[
            np.repeat(sizes_to_offsets(rare_counts)[:-1], match_counts) + positions
        ] = matched_classes
        transition_scores = log_transitions[
            np.where(prev_classes == _PENDING, np.roll(classes, 1), prev_classes),
            classes,
        ]
        # Count a transition between two rare words only once, with the second word.
        transition_scores += np.where(
            next_classes == _PENDING, 0, log_transitions[classes, next_classes]
        )
        text_indices = np.repeat(np.arange(len(rare_counts)), rare_counts)
        return pa.array(
            np.bincount(text_indices, transition_scores, len(rare_counts)), pa.float64()
        )

    return arrow_udf(score, "double")


def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Replace ``text`` with score columns, overwriting existing columns of the same name.

    ``score`` is the log10 probability under the model, and ``perplexity`` is derived from it. Class
    transitions are smoothed by ``SMOOTHING``. Out-of-vocabulary words are treated as one extra
    member of the singleton class, with the Witten-Bell probability of a new word in that class.
    ``base_score`` is the log10 probability under a smoothed unigram baseline. ``n_known`` counts
    how many of the ``n_tokens`` occurred in training. Rows are scored independently; a null text
    has only the end-of-text token.
    """
    renamed = rename_by_position(repartition_small_input(docs))
    other_columns = renamed.drop("text").columns
    partial_scores = renamed.withColumn(
        "scores", _make_partial_scorer(model)("text")
    ).selectExpr(
        *other_columns,
        "scores.*",
        "size(scores.rare) AS n_rare",
        "monotonically_increasing_id() AS row",
    )
    partial_scores = Workspace(docs.sparkSession).store(partial_scores, "scores")
    lookup_keys = partial_scores.select(
        "row", posexplode("rare").alias("place", "word")
    )
    matches = salted_join(lookup_keys, model.rare, "word")
    rare_totals = matches.groupBy("row").agg(
        collect_list(struct("place", "class")).alias("found"),
        count("*").alias("rare_known"),
        F.sum(log10(col("count") + SMOOTHING)).alias("rare_base"),
        F.sum(log10("count")).alias("rare_model"),
    )
    joined = partial_scores.join(rare_totals, "row", "left").fillna(
        0, rare_totals.columns[2:]
    )

    num_tokens = col("tokens")
    num_unknown = col("n_rare") - col("rare_known")
    baseline = col("base") + col("rare_base") + num_unknown * math.log10(SMOOTHING)
    score = (
        col("model") + col("rare_model") + num_unknown * math.log10(model.seen_once + 1)
    )
    score += _make_rare_word_scorer(model)("before", "after", "found")
    score_columns = {
        "n_tokens": num_tokens,
        "n_known": col("known") + col("rare_known"),
        "base_score": baseline
        - num_tokens * math.log10(model.tokens + SMOOTHING * (model.vocabulary + 1)),
        "score": score,
        "perplexity": F.pow(10.0, -score / num_tokens),
    }
    name_pairs = zip(other_columns, (name for name in docs.columns if name != "text"))
    retained_columns = [
        col(positional_name).alias(name)
        for positional_name, name in name_pairs
        if name.lower() not in score_columns
    ]
    return joined.select(
        *retained_columns,
        *(column.alias(name) for name, column in score_columns.items()),
    )


def class_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train a model with one of ten folds held out, then score every document."""
    docs = read_table(spark, source_dir, "documents")
    docs = docs.select("doc_id", in_fold(10, 0).alias("held_out"), "text")
    model = train_class_model(docs.filter("NOT held_out"))
    train_tokens = lit(model.tokens).cast("bigint").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )
