"""Represent a SentencePiece vocabulary as a weighted lattice whose best path is the encoding.

In a unigram model, a piece's weight is its score. A BPE model has no such weights, but a sequence
of pieces is the BPE encoding of its text if and only if no merge would cross the boundary between
adjacent pieces. A BPE piece therefore has weight minus infinity if a merge would cross its boundary
with the previous piece, and 0 otherwise. A single Viterbi (max-plus) search then reproduces the ids
of the ``sentencepiece`` package for both model types.
"""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from epipanel.llm.arrays import list_array, look_up, sizes_to_offsets, concat_ranges
from epipanel.llm.texts import text_bytes

NO_PIECE = -1

_SPACE_MARK = "▁"


def to_code_points(texts: Sequence[str]) -> np.ndarray:
    """Concatenate the texts into a single array of Unicode code points."""
    return np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")


def _is_unigram(processor: SentencePieceProcessor) -> bool:
    """Detect a unigram model by trying n-best encoding, which only unigram models support."""
    try:
        return bool(processor.nbest_encode_as_ids("a", 2))
    except RuntimeError:
        return False


class PieceModel:
    """A SentencePiece model with byte fallback and no user-defined symbols, read on the driver."""

    def __init__(self, path: str | Path):
        self.proto = Path(path).read_bytes()
        processor = self.processor()
        self.size = processor.vocab_size()
        self._unknown = processor.unk_id()
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{n:02X}>") for n in range(256)]
        )
        if not processor.is_byte(int(self._byte_ids[0])):
            raise ValueError(
                f"{path} has no byte fallback, so it cannot encode every text."
            )
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        normal_ids = [
            n for n in range(self.size) if not any(check(n) for check in special_checks)
        ]
        self.ids = {processor.id_to_piece(n): n for n in normal_ids}
        self.lengths, self._scores = np.ones(self.size, np.int64), np.zeros(self.size)
        self.lengths[normal_ids] = list(map(len, self.ids))
        self._scores[normal_ids] = list(map(processor.get_score, normal_ids))
        self.longest = int(self.lengths.max())
        self._index_pieces()
        self._list_surfaces(processor)
        self._is_bpe = not _is_unigram(processor)
        if self._is_bpe:
            self._record_merges()

    def processor(self) -> SentencePieceProcessor:
        """Create a ``SentencePieceProcessor`` for this model, used for text normalisation."""
        return SentencePieceProcessor(model_proto=self.proto)

    def _pair_table(self, pairs: dict) -> tuple[np.ndarray, np.ndarray]:
        sorted_pairs = sorted(pairs)
        return self._pair_keys(*np.array(sorted_pairs).T), np.array(
            [pairs[pair] for pair in sorted_pairs]
        )

    def _pair_keys(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * (self.size + 1) + right

    def _index_pieces(self) -> None:
        """Build a trie of the pieces and a lookup table of the character bigrams they contain."""
        nodes, transitions = dict(self.ids), {}
        for piece in self.ids:
            for end in range(2, len(piece) + 1):
                node = nodes.setdefault(piece[:end], self.size + len(nodes))
                transitions[nodes[piece[: end - 1]], nodes[piece[end - 1]]] = node
        self._trie = self._pair_table(transitions)
        characters = [piece for piece in self.ids if len(piece) == 1]
        self._id_of_code = np.full(ord(max(characters)) + 2, self._unknown, np.int32)
        self._id_of_code[to_code_points(characters)] = [
            self.ids[char] for char in characters
        ]
        bigrams = {
            piece[pos : pos + 2] for piece in self.ids for pos in range(len(piece) - 1)
        }
        alphabet, char_idx = np.unique(
            to_code_points(sorted(bigrams)), return_inverse=True
        )
        self._letter_of_code = np.zeros_like(self._id_of_code)
        self._letter_of_code[alphabet] = np.arange(len(alphabet)) + 1
        self._never_joined = np.ones((len(alphabet) + 1,) * 2, bool)
        self._never_joined[char_idx[::2] + 1, char_idx[1::2] + 1] = False

    def _list_surfaces(self, processor: SentencePieceProcessor) -> None:
        surfaces = {
            n: piece.replace(_SPACE_MARK, " ").encode() for piece, n in self.ids.items()
        }
        self._has_added_space = np.zeros(self.size, bool)
        if processor.normalize("a").startswith(_SPACE_MARK):
            self._has_added_space[list(surfaces)] = [
                text[0] == 32 for text in surfaces.values()
            ]
        surfaces |= {int(n): bytes([byte]) for byte, n in enumerate(self._byte_ids)}
        surfaces[self._unknown] = processor.decode([self._unknown]).encode()
        self._surfaces = pa.array([surfaces.get(n, b"") for n in range(self.size)])

    def _record_merges(self) -> None:
        """Record each piece's BPE merges: the score, and the first and last parts before each."""
        piece_scores = {piece: float(self._scores[n]) for piece, n in self.ids.items()}
        self._merges = self._pair_table(
            {
                (self.ids[piece[:pos]], self.ids[piece[pos:]]): piece_scores[piece]
                for piece in piece_scores
                for pos in range(1, len(piece))
                if piece[:pos] in piece_scores and piece[pos:] in piece_scores
            }
        )
        self._next_merge = np.full(self.size * self.longest, -np.inf, np.float32)
        self._first_part, self._last_part = np.full(
            (2, len(self._next_merge)), self.size, np.int32
        )
        for piece, piece_id in self.ids.items():
            parts = list(piece)
            for step in range(piece_id * self.longest, (piece_id + 1) * self.longest):
                self._first_part[step] = self.ids[parts[0]]
                self._last_part[step] = self.ids[parts[-1]]
                merge_scores = [
                    piece_scores.get(left + right, -np.inf)
                    for left, right in zip(parts, parts[1:])
                ]
                self._next_merge[step] = best_score = max(merge_scores, default=-np.inf)
                if best_score == -np.inf:
                    break
                pos = merge_scores.index(best_score)
                parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
            self._scores[piece_id] = 0 if len(parts) == 1 else -np.inf

    def _merge_across(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay BPE on pairs of adjacent pieces and return whether a merge crosses each boundary."""
        crosses_boundary = np.zeros(len(left), bool)
        pair_idx = np.arange(len(left))
        left = left * self.longest
        right = right * self.longest
        while len(pair_idx):
            boundary_keys = self._pair_keys(
                self._last_part[left], self._first_part[right]
            )
            cross_scores = look_up(*self._merges, boundary_keys, -np.inf)
            left_scores = self._next_merge[left]
            right_scores = self._next_merge[right]
            crosses_boundary[pair_idx] = is_merged = (cross_scores > left_scores) & (
                cross_scores >= right_scores
            )
            active = np.flatnonzero(
                ~is_merged & (np.maximum(left_scores, right_scores) > -np.inf)
            )
            advance_left = left_scores >= right_scores
            left = (left + advance_left)[active]
            right = (right + ~advance_left)[active]
            pair_idx = pair_idx[active]
        return crosses_boundary

    def weights(self, prev_pieces: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return each piece's weight given the previous piece, which may be ``NO_PIECE``."""
        weights = self._scores[pieces]
        if self._is_bpe:
            pair_idx = np.flatnonzero(prev_pieces != NO_PIECE)
            keys = self._pair_keys(prev_pieces[pair_idx], pieces[pair_idx])
            unique_keys, inverse = np.unique(keys, return_inverse=True)
            weights[
                pair_idx[
                    self._merge_across(*np.divmod(unique_keys, self.size + 1))[inverse]
                ]
            ] = -np.inf
        return weights

    def sure_borders(self, code_points: np.ndarray) -> np.ndarray:
        """Mark forced boundaries: characters that never follow their predecessor within a piece."""
        char_idx = self._letter_of_code.take(code_points, mode="clip")
        bigram_keys = char_idx.copy()
        bigram_keys[1:] += char_idx[:-1] * len(self._never_joined)
        return self._never_joined.take(bigram_keys)

    def forward(
        self, code_points: np.ndarray, sizes: np.ndarray, prev_pieces: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the best path weight and last piece for every text prefix, including empty ones.

        The Viterbi forward pass is vectorised across texts and advances one character per step.
        ``prev_pieces`` gives the piece that precedes each text.
        """
        symbols = self._id_of_code.take(code_points, mode="clip")
        symbols = np.insert(symbols, sizes_to_offsets(sizes)[1:], self.size)
        positions = np.flatnonzero(symbols != self.size)
        nodes, edges = symbols[positions], []
        for length in range(1, self.longest + 1):
            edges.append(np.stack([positions, nodes])[:, nodes < self.size])
            nodes = look_up(
                *self._trie, self._pair_keys(nodes, symbols[positions + length]), -1
            )
            positions = positions[nodes >= 0]
            nodes = nodes[nodes >= 0]
        edges = np.concatenate(edges, axis=1)
        depths = concat_ranges(0, sizes + 1)[edges[0]]
        edges = edges[:, np.argsort(depths)]
        step_offsets = sizes_to_offsets(np.bincount(depths))[1:-1]

        best_weights = np.full(len(symbols), -np.inf)
        last_pieces = np.full(len(symbols), NO_PIECE)
        text_starts = sizes_to_offsets(sizes + 1)[:-1]
        best_weights[text_starts], last_pieces[text_starts] = 0, prev_pieces
        for step_edges in np.split(edges, step_offsets, axis=1):
            starts, pieces = step_edges[:, best_weights[step_edges[0]] > -np.inf]
            ends = starts + self.lengths[pieces]
            path_weights = best_weights[starts] + self.weights(
                last_pieces[starts], pieces
            )
            improved = np.flatnonzero(path_weights > best_weights[ends])
            best_weights[ends[improved]], last_pieces[ends[improved]] = (
                path_weights[improved],
                pieces[improved],
            )
        return best_weights, last_pieces

    def best_paths(self, code_points: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
        """Encode non-empty texts as ids, using byte fallback for out-of-vocabulary characters."""
        _, last_pieces = self.forward(code_points, sizes, NO_PIECE)
        text_starts = sizes_to_offsets(sizes + 1)[:-1]
        on_path = np.zeros(len(last_pieces), bool)
        positions = text_starts + sizes
        active_starts = text_starts
        while len(positions):
            on_path[positions] = True
            positions = positions - self.lengths[last_pieces[positions]]
            positions, active_starts = (
                positions[positions > active_starts],
                active_starts[positions > active_starts],
            )
        ends = np.flatnonzero(on_path)
        pieces = last_pieces[ends]
        text_idx = np.searchsorted(text_starts, ends) - 1
        is_unknown = pieces == self._unknown
        token_counts = np.ones(len(ends), np.int64)
        fallback_bytes = [
            chr(code).encode()
            for code in code_points[(ends - text_idx - 1)[is_unknown]]
        ]
        token_counts[is_unknown] = list(map(len, fallback_bytes))
        ids = np.repeat(pieces, token_counts).astype(np.int32)
        ids[ids == self._unknown] = self._byte_ids[
            np.frombuffer(b"".join(fallback_bytes), np.uint8)
        ]
        return list_array(
            ids, np.bincount(np.repeat(text_idx, token_counts), None, len(sizes))
        )

    def decode(self, id_lists: pa.ListArray) -> list[str | None]:
        """Decode lists of ids to text, treating null or out-of-range ids as the unknown piece."""
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids < 0) | (ids >= self.size), self._unknown, ids)
        data, piece_offsets = text_bytes(self._surfaces.take(ids))
        text_offsets = piece_offsets[
            sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        first_nonempty = np.searchsorted(piece_offsets, text_offsets[:-1], "right") - 1
        starts = (
            text_offsets[:-1]
            + np.append(self._has_added_space[ids], False)[first_nonempty]
        )
        return [
            data[start:end].tobytes().decode(errors="replace") if is_valid else None
            for start, end, is_valid in zip(
                starts, text_offsets[1:], id_lists.is_valid().to_pylist()
            )
        ]
