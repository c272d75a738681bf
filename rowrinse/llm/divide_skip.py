"""T-occurrence search over one tile's inverted index, using DivideSkip (Li, Lu and Lu, 2008)."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np

# Cost of a binary search probe relative to one merge step (mu in the paper).
_PROBE_COST = 0.0085


class InvertedIndex:
    """Maps each element shared by multiple sets to a sorted posting list of set indices."""

    def __init__(
        self, elements: np.ndarray, set_indices: np.ndarray, n_sets: int
    ) -> None:
        """Index the ``elements`` of all sets. The input must be sorted by ``set_indices``."""
        _, list_ids, lengths = np.unique(
            elements, return_inverse=True, return_counts=True
        )
        is_shared = lengths[list_ids] > 1
        list_ids = list_ids[is_shared]
        set_indices = set_indices[is_shared]
        self.n_shared = np.bincount(set_indices, minlength=n_sets)
        self._n_sets = n_sets
        self._lists_of = np.split(list_ids, np.cumsum(self.n_shared)[:-1])
        self._lengths = np.where(lengths > 1, lengths, 0)
        self._ends = np.cumsum(self._lengths)
        # Concatenate the posting lists under composite keys so one call can search many lists.
        self._keys = np.sort(list_ids * n_sets + set_indices)
        self._entries = (self._keys % n_sets).tolist()

    def search(
        self, query: int, required: np.ndarray, candidate_mask: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield (set index, overlap) for each candidate that meets its ``required`` overlap.

        A set in T of the query's posting lists is in at least T - L of them once the L longest are
        excluded, so only the short lists are merged and the long ones are probed for each result.
        The caller may clear entries of ``candidate_mask`` between results to skip those sets.
        """
        candidate_mask &= np.minimum(self.n_shared, self.n_shared[query]) >= required
        if not candidate_mask.any():
            return
        threshold = int(required[candidate_mask].min())
        list_ids = self._lists_of[query]
        list_ids = list_ids[np.argsort(-self._lengths[list_ids])]
        n_long = int(
            threshold / (_PROBE_COST * math.log2(self._lengths[list_ids[0]]) + 1)
        )
        long_list_keys = np.sort(list_ids[:n_long]) * self._n_sets
        for candidate, count in self._merge_skip(
            list_ids[n_long:], threshold - n_long, candidate_mask
        ):
            probe_keys = long_list_keys + candidate
            found_keys = self._keys.take(
                np.searchsorted(self._keys, probe_keys), mode="clip"
            )
            overlap = count + int(np.count_nonzero(found_keys == probe_keys))
            if overlap >= required[candidate]:
                yield candidate, overlap

    def _merge_skip(
        self, list_ids: np.ndarray, threshold: int, candidate_mask: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield (set index, count) for each candidate in at least ``threshold`` of the lists."""
        entries = self._entries
        ends = self._ends[list_ids]
        starts = ends - self._lengths[list_ids]
        heap = [
            (entries[pos], pos, end) for pos, end in zip(starts.tolist(), ends.tolist())
        ]
        heapify(heap)
        while len(heap) >= threshold:
            min_entry, popped = heap[0][0], []
            while heap and heap[0][0] == min_entry:
                popped.append(heappop(heap))
            if len(popped) >= threshold:
                if candidate_mask[min_entry]:
                    yield min_entry, len(popped)
                target = min_entry + 1
            else:
                # No set below the threshold-th smallest list head can be in enough lists.
                popped += [heappop(heap) for _ in range(threshold - 1 - len(popped))]
                target = heap[0][0]
            if not candidate_mask[target:].any():
                return
            target += int(candidate_mask[target:].argmax())
            for _, pos, end in popped:
                if (pos := bisect_left(entries, target, pos, end)) < end:
                    heappush(heap, (entries[pos], pos, end))
