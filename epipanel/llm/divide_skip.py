"""An inverted index over one shard that answers T-occurrence queries with DivideSkip.

Follows Li, Lu and Lu (2008). A query's posting lists are split into long and short lists. The short
lists are merged with a heap, skipping records that cannot reach T even if they appear in every long
list. The few remaining candidates are looked up in the long lists by binary search.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np

from epipanel.llm.arrays import look_up, hash_integers, mark_run_starts

# The paper's coefficient for the cost of a binary search relative to a merge step.
_PROBE_COST = 0.0085


class InvertedIndex:
    """Map each token to a sorted posting list of the records that contain it.

    Near-duplicates share most of their tokens, so many posting lists are identical. Each distinct
    list is scanned once and weighted by the number of query tokens that map to it.
    """

    def __init__(self, tokens: np.ndarray, sizes: np.ndarray):
        order = np.argsort(tokens, kind="stable")
        run_starts = np.flatnonzero(mark_run_starts(tokens[order]))
        postings = np.repeat(np.arange(len(sizes)), sizes)[order]
        self._members = len(sizes)
        self._tokens = tokens[order[run_starts]]
        self._starts = run_starts
        self._lengths = np.diff(run_starts, append=len(order))
        self._postings = memoryview(postings)
        self._by_list = (
            np.repeat(np.arange(len(run_starts)), self._lengths) * len(sizes) + postings
        )
        list_hashes = np.add.reduceat(hash_integers(postings), run_starts)
        _, first_indices, inverse = np.unique(
            list_hashes, return_index=True, return_inverse=True
        )
        self._list_of_token = first_indices[inverse]

    def occurrences(
        self, tokens: np.ndarray, threshold: int, eligible: bytearray
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(record_id, count)`` for records containing at least ``threshold`` query tokens.

        Records whose byte in ``eligible`` is 0 are skipped. The mask may be updated between yields.
        """
        list_ids = look_up(self._tokens, self._list_of_token, tokens, -1)
        list_ids, weights = np.unique(list_ids[list_ids >= 0], return_counts=True)
        if weights.sum() < threshold:
            return
        longest_first = np.argsort(-self._lengths[list_ids])
        list_ids = list_ids[longest_first]
        weights = weights[longest_first]
        max_long_weight = threshold / (
            _PROBE_COST * math.log2(self._lengths[list_ids[0]]) + 1
        )
        is_long = np.cumsum(weights) <= min(max_long_weight, threshold - 1)
        long_base_keys = list_ids[is_long] * self._members
        long_weights = weights[is_long]
        short_threshold = threshold - int(long_weights.sum())
        for record_id, count in self._merge_skip(
            list_ids[~is_long], weights[~is_long], short_threshold, eligible
        ):
            probe_keys = long_base_keys + record_id
            is_match = (
                self._by_list.take(self._by_list.searchsorted(probe_keys), mode="clip")
                == probe_keys
            )
            count += int(long_weights @ is_match)
            if count >= threshold:
                yield record_id, count

    def _merge_skip(
        self,
        list_ids: np.ndarray,
        weights: np.ndarray,
        threshold: int,
        eligible: bytearray,
    ) -> Iterator[tuple[int, int]]:
        postings = self._postings
        starts = self._starts[list_ids]
        cursors = zip(
            starts.tolist(),
            (starts + self._lengths[list_ids]).tolist(),
            weights.tolist(),
        )
        heap = sorted((postings[pos], pos, end, weight) for pos, end, weight in cursors)
        while True:
            popped, count = [], 0
            while heap and (count < threshold or heap[0][0] == popped[-1][0]):
                popped.append(heapq.heappop(heap))
                count += popped[-1][3]
            # Records before the last popped one appear in too few lists to reach the threshold.
            record_id = eligible.find(1, popped[-1][0]) if count >= threshold else -1
            if record_id < 0:
                return
            if record_id == popped[0][0]:
                yield record_id, count
                record_id += 1
            for _, pos, end, weight in popped:
                pos = bisect_left(postings, record_id, pos, end)
                if pos < end:
                    heapq.heappush(heap, (postings[pos], pos, end, weight))
