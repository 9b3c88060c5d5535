"""Cluster words into classes with the exchange algorithm, using corpus-wide bigram counts.

Each word is reassigned to the class that maximises the likelihood of a class bigram model (Kneser
and Ney, 1993). As in the distributed variant of Uszkoreit and Brants (2008), each step reassigns a
subset of the words in parallel, using the class counts from the previous step.

The bigram count matrix is partitioned into square tiles by the two word IDs modulo the number of
bands, which spreads a frequent word's contexts over many tiles. Band i consists of the tiles in row
i and column i. A word's local index within its band is ``word_id // num_bands``. Class assignments
are stored with one row per band, so no machine has to hold them for the whole vocabulary.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_distinct, col, explode

from epipanel.llm.arrays import bounded_slices, mark_run_starts
from epipanel.llm.packing import PACKETS_SCHEMA, build_packet_batch, pack, unpack
from epipanel.llm.texts import text_slices
from epipanel.llm.workspace import Workspace
from epipanel.operators.sizing import broadcast_if_small

_PARTS = 3
_MIN_BANDS = 12
_BIGRAMS_PER_TILE = 2**18
_WORDS_PER_BAND = 2**16
_MAX_BATCH_PACKET_BYTES = 2**21
_CONTEXT_BATCH_SIZE = 2**10
_BAND_CLASSES_SCHEMA = "band bigint, classes binary"


def _iter_bigram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield the left words, right words and counts from a task's packets in bounded chunks."""
    for batch in batches:
        for chunk in text_slices(batch["packet"], _MAX_BATCH_PACKET_BYTES):
            yield unpack(*batch["packet"][chunk].to_pylist())


def _iter_row_values(
    batches: Iterator[pa.RecordBatch], *columns: str
) -> Iterator[list]:
    """Yield the values of ``columns``, copying one row at a time out of the Arrow batches."""
    for batch in batches:
        for row in zip(*(batch[name] for name in columns)):
            yield [value.as_py() for value in row]


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each tile's row, column and entries, plus the class assignments of both bands."""
    for row, column, packet, *packed_classes in _iter_row_values(
        batches, "row", "column", "packet", "left", "right"
    ):
        yield row, column, unpack(packet), *(
            unpack(packed)[0] for packed in packed_classes
        )


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _x_log_x_delta(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
    return _x_log_x(counts + increments) - _x_log_x(counts)


def _off_diagonal_gains(
    transitions: np.ndarray,
    current_classes: np.ndarray,
    outgoing: np.ndarray,
    incoming: np.ndarray,
) -> np.ndarray:
    """Compute each class row's gain from a word's ``outgoing`` counts, after removing the word."""
    word_idx, context_class = np.nonzero(outgoing)
    counts = outgoing[word_idx, context_class]
    entry_idx = np.arange(len(word_idx))
    base_counts = transitions.T[context_class]
    base_counts[entry_idx, current_classes[word_idx]] -= counts
    same_class_idx = np.flatnonzero(context_class == current_classes[word_idx])
    base_counts[same_class_idx] -= incoming[word_idx[same_class_idx]]
    deltas = _x_log_x_delta(base_counts, counts[:, None])
    deltas[entry_idx, context_class] = 0
    gains = np.zeros(outgoing.shape)
    run_starts = np.flatnonzero(mark_run_starts(word_idx))
    gains[word_idx[run_starts]] = np.add.reduceat(deltas, run_starts)
    return gains


def compute_class_gains(
    transitions: np.ndarray,
    current_classes: np.ndarray,
    incoming: np.ndarray,
    outgoing: np.ndarray,
    self_loops: np.ndarray,
) -> np.ndarray:
    """Compute the log-likelihood of moving each word to each class, up to a per-word constant.

    ``incoming`` and ``outgoing`` count a word's predecessors and successors by class, and
    ``self_loops`` counts how often it follows itself. ``current_classes`` holds each word's class
    in ``transitions``.
    """
    word_idx = np.arange(len(current_classes))
    word_counts = outgoing.sum(axis=1) + self_loops
    intra_class_counts = incoming + outgoing + self_loops[:, None]
    diagonal = np.tile(transitions.diagonal(), (len(current_classes), 1))
    class_counts = np.tile(transitions.sum(axis=1), (len(current_classes), 1))
    diagonal[word_idx, current_classes] -= intra_class_counts[word_idx, current_classes]
    class_counts[word_idx, current_classes] -= word_counts
    return (
        _off_diagonal_gains(transitions, current_classes, outgoing, incoming)
        + _off_diagonal_gains(transitions.T, current_classes, incoming, outgoing)
        + _x_log_x_delta(diagonal, intra_class_counts)
        - 2 * _x_log_x_delta(class_counts, word_counts[:, None])
    )


class BigramCounts:
    """Bigram counts for a corpus of ``num_tokens`` tokens over ``vocab_size`` word IDs.

    ``extract_bigrams`` turns a batch of texts into bounded-size arrays of left and right word IDs.
    """

    def __init__(
        self,
        workspace: Workspace,
        texts: DataFrame,
        extract_bigrams: Callable[
            [pa.RecordBatch], Iterator[tuple[np.ndarray, np.ndarray]]
        ],
        vocab_size: int,
        num_tokens: int,
    ):
        self._work, self._words = workspace, vocab_size
        min_bands = max(
            math.sqrt(num_tokens / _BIGRAMS_PER_TILE),
            vocab_size / _WORDS_PER_BAND,
            _MIN_BANDS,
        )
        num_bands = _PARTS * math.ceil(min_bands / _PARTS)
        self._bands = num_bands
        tile_size = vocab_size // num_bands + 1

        def count_bigrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            shape = num_bands, num_bands, tile_size, tile_size
            for pairs in (
                pairs for batch in batches for pairs in extract_bigrams(batch)
            ):
                (left, row), (right, column) = (
                    np.divmod(word_ids, num_bands) for word_ids in pairs
                )
                keys = np.ravel_multi_index((row, column, left, right), shape)
                keys, counts = np.unique(keys, return_counts=True)
                row, column, left, right = np.unravel_index(keys, shape)
                yield build_packet_batch([left, right, counts], row, column)

        def merge_counts(
            tile_key: tuple, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            keys = totals = np.empty(0, np.int64)
            for left, right, counts in _iter_bigram_counts(batches):
                keys, inverse = np.unique(
                    np.append(keys, left * tile_size + right), return_inverse=True
                )
                totals = np.bincount(inverse, np.append(totals, counts)).astype(
                    np.int64
                )
            yield build_packet_batch(
                [*np.divmod(keys, tile_size), totals],
                *(coord.as_py() for coord in tile_key),
            )

        partial_counts = texts.mapInArrow(count_bigrams, PACKETS_SCHEMA).groupBy(
            "block", "owner"
        )
        tiles = partial_counts.applyInArrow(merge_counts, PACKETS_SCHEMA).toDF(
            "row", "column", "packet"
        )
        self._tiles = workspace.store(tiles, "bigrams")

    def cluster(
        self, num_classes: int, num_fixed: int, num_sweeps: int
    ) -> tuple[DataFrame, np.ndarray]:
        """Cluster the words and return each word ``number``'s ``class`` and the class bigram counts.

        Classes are initialised round-robin, so word IDs should be in descending frequency order,
        after the first ``num_fixed`` words, which stay in singleton classes. A step whose combined
        moves lower the likelihood is rolled back. A word that never occurs may have no row.
        """
        workspace = self._work
        vocab_size = self._words
        num_bands = self._bands

        def log_likelihood(counts: np.ndarray) -> float:
            return _x_log_x(counts).sum() - 2 * _x_log_x(counts.sum(axis=1)).sum()

        def init_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for (band,) in _iter_row_values(batches, "id"):
                word_ids = np.arange(band, vocab_size, num_bands)
                classes = np.where(
                    word_ids < num_fixed,
                    word_ids,
                    num_fixed + (word_ids - num_fixed) % (num_classes - num_fixed),
                )
                yield pa.record_batch({"band": [band], "classes": [pack(classes)]})

        def unpack_assignments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for band, packet in _iter_row_values(batches, "band", "classes"):
                word_ids = np.arange(band, vocab_size, num_bands)
                yield pa.record_batch({"number": word_ids, "class": unpack(packet)[0]})

        assignments = workspace.store(
            workspace.spark.range(num_bands).mapInArrow(
                init_classes, _BAND_CLASSES_SCHEMA
            ),
            "classes",
        )
        transitions = self._transitions(assignments, num_classes)
        for step in range(num_sweeps * _PARTS):
            new_assignments = self._exchange(
                assignments, transitions, num_fixed, step % _PARTS
            )
            new_transitions = self._transitions(new_assignments, num_classes)
            if log_likelihood(new_transitions) > log_likelihood(transitions):
                workspace.release(assignments)
                assignments = new_assignments
                transitions = new_transitions
            else:
                workspace.release(new_assignments)
        return (
            assignments.mapInArrow(unpack_assignments, "number bigint, class bigint"),
            transitions,
        )

    def _with_classes(self, assignments: DataFrame) -> DataFrame:
        """Join each tile to the class assignments of its ``left`` and ``right`` words' bands."""
        left = broadcast_if_small(assignments.toDF("row", "left"))
        right = broadcast_if_small(assignments.toDF("column", "right"))
        return self._tiles.join(left, "row").join(right, "column")

    def _transitions(self, assignments: DataFrame, num_classes: int) -> np.ndarray:
        """Compute the matrix of class-to-class transition counts."""

        def count_transitions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(num_classes**2)
            for _, _, (left, right, counts), left_classes, right_classes in _tiles(
                batches
            ):
                totals += np.bincount(
                    left_classes[left] * num_classes + right_classes[right],
                    counts,
                    num_classes**2,
                )
            yield pa.record_batch(
                {"cell": np.flatnonzero(totals), "count": totals[totals > 0]}
            )

        partial_counts = self._with_classes(assignments).mapInArrow(
            count_transitions, "cell bigint, count double"
        )
        cell_counts = self._work.fetch(partial_counts.groupBy("cell").sum("count"))
        totals = np.zeros(num_classes**2)
        totals[cell_counts[0].to_numpy()] = cell_counts[1].to_numpy()
        return totals.reshape(num_classes, num_classes)

    def _exchange(
        self,
        assignments: DataFrame,
        transitions: np.ndarray,
        num_fixed: int,
        subset: int,
    ) -> DataFrame:
        """Move each word in ``subset`` to its best class, then store and return all assignments."""
        vocab_size = self._words
        num_bands = self._bands
        num_classes = len(transitions)

        def reassign_words(
            key: tuple, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            band = key[0].as_py()
            word_ids = np.arange(band, vocab_size, num_bands)
            # The extra column counts self-loops, where a word follows itself.
            incoming, outgoing = np.zeros((2, len(word_ids), num_classes + 1), np.int64)
            for (
                row,
                column,
                (left, right, counts),
                left_classes,
                right_classes,
            ) in _tiles(batches):
                current_classes = left_classes if row == band else right_classes
                is_self_loop = (left == right) & (row == column)
                directions = (column, incoming, right, left_classes[left]), (
                    row,
                    outgoing,
                    left,
                    right_classes[right],
                )
                for word_band, context_counts, word_idx, context_class in directions:
                    if word_band == band:
                        flat_idx = word_idx * (num_classes + 1) + np.where(
                            is_self_loop, num_classes, context_class
                        )
                        np.add.at(context_counts.reshape(-1), flat_idx, counts)
            best_classes = np.empty_like(word_ids)
            for chunk in bounded_slices(
                np.count_nonzero(outgoing, axis=1) + 1, _CONTEXT_BATCH_SIZE
            ):
                neighbour_counts = (
                    incoming[chunk, :-1],
                    outgoing[chunk, :-1],
                    outgoing[chunk, -1],
                )
                gains = compute_class_gains(
                    transitions, current_classes[chunk], *neighbour_counts
                )
                best_classes[chunk] = num_fixed + gains[:, num_fixed:].argmax(axis=1)
            best_classes = np.where(word_ids < num_fixed, word_ids, best_classes)
            yield pa.record_batch({"band": [band], "classes": [pack(best_classes)]})

        band = explode(array_distinct(array("row", "column")))
        in_subset = col("band") % _PARTS == subset
        tiles = (
            self._with_classes(assignments).withColumn("band", band).filter(in_subset)
        )
        reassigned = tiles.groupBy("band").applyInArrow(
            reassign_words, _BAND_CLASSES_SCHEMA
        )
        return self._work.store(
            reassigned.union(assignments.filter(~in_subset)), "classes"
        )
