"""T-occurrence search on inverted lists with DivideSkip (Li, Lu and Lu, 2008).

A record shares T elements with a query if it occurs in T of the query's posting lists. The lists
are split into long and short ones. The short lists are merged with a heap, skipping records that
cannot reach the threshold (MergeSkip), and only the remaining candidates are looked up in the long
lists.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush

import numpy as np

from pricewright.llm.arrays import lengths_to_row_indices

# Cost of a binary search relative to a heap step, from the paper. Sets the number of long lists.
_MU = 0.0085


class InvertedIndex:
    """Maps each element to a sorted posting list of the ids of the records that contain it."""

    def __init__(self, records: Sequence[np.ndarray]) -> None:
        self._n_records = len(records)
        self._elements, list_ids = np.unique(
            np.concatenate(records), return_inverse=True
        )
        record_ids = lengths_to_row_indices(
            np.array([len(record) for record in records])
        )
        # Store all posting lists in one sorted array of composite (list id, record id) keys.
        self._postings = np.sort(list_ids * len(records) + record_ids)
        self._holders = memoryview(self._postings % len(records))

    def search(
        self, query: np.ndarray, min_overlap: np.ndarray, is_candidate: np.ndarray
    ) -> Iterator[int]:
        """Yield each candidate that shares at least ``min_overlap[record]`` elements with ``query``.

        Record ids are yielded in ascending order. The caller may clear flags in ``is_candidate``
        during iteration, and those records are skipped from then on.
        """
        if not is_candidate.any():
            return
        list_ids = np.searchsorted(self._elements, query).clip(
            max=len(self._elements) - 1
        )
        base_keys = list_ids[self._elements[list_ids] == query] * self._n_records
        min_record, max_record = np.flatnonzero(is_candidate)[[0, -1]]
        starts = np.searchsorted(self._postings, base_keys + min_record, "left")
        ends = np.searchsorted(self._postings, base_keys + max_record, "right")
        threshold = int(min_overlap[is_candidate].min())
        lengths = ends - starts
        if np.count_nonzero(lengths) < threshold:
            return

        n_long = min(
            threshold - 1, int(threshold / (_MU * math.log2(lengths.max()) + 1))
        )
        by_length = np.argsort(-lengths)[: np.count_nonzero(lengths)]
        long_lists = np.sort(by_length[:n_long])
        short_lists = by_length[n_long:]
        cursors = zip(starts[short_lists].tolist(), ends[short_lists].tolist())
        for record, overlap in self._merge_skip(
            cursors, threshold - n_long, is_candidate
        ):
            if overlap + n_long >= min_overlap[record]:
                probes = base_keys[long_lists] + record
                found = self._postings.take(
                    np.searchsorted(self._postings, probes), mode="clip"
                )
                if overlap + np.count_nonzero(found == probes) >= min_overlap[record]:
                    yield record

    def _merge_skip(
        self,
        cursors: Iterator[tuple[int, int]],
        threshold: int,
        is_candidate: np.ndarray,
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(record, count)`` for candidates in at least ``threshold`` of the given lists."""
        record_ids = self._holders
        heap = [(record_ids[start], start, end) for start, end in cursors]
        heapify(heap)
        while len(heap) >= threshold:
            record, popped = heap[0][0], []
            while heap and heap[0][0] == record:
                popped.append(heappop(heap))
            if len(popped) >= threshold:
                if is_candidate[record]:
                    yield record, len(popped)
                target = record + 1
            else:
                # Any record below the new top of the heap is in fewer than ``threshold`` lists.
                popped += [heappop(heap) for _ in range(threshold - 1 - len(popped))]
                target = heap[0][0]
            if not is_candidate[target:].any():
                return
            target += int(is_candidate[target:].argmax())
            for _, position, end in popped:
                position = bisect_left(record_ids, target, position, end)
                if position < end:
                    heappush(heap, (record_ids[position], position, end))
