"""T-occurrence search over posting lists using DivideSkip (Li, Lu and Lu, 2008).

A record that appears in T of a query's posting lists must appear in at least T - L of them once the L longest are
excluded. The short lists are merged with a heap, skipping records that cannot reach that count, and the few remaining
candidates are looked up in the long lists by binary search.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from heapq import heappop, heappush

import numpy as np

# The paper's coefficient for balancing merge cost against probe cost.
_MU = 0.0085


class InvertedIndex:
    """Maps each token to a sorted posting list of the IDs of the records that contain it."""

    def __init__(self, tokens: np.ndarray, sizes: np.ndarray) -> None:
        """Build the index from the concatenated ``tokens`` of all records. Record i has ``sizes[i]``, all distinct."""
        _, self._lists = np.unique(tokens, return_inverse=True)
        self._record_starts = np.append(0, np.cumsum(sizes))
        self._record_count = len(sizes)
        self._lengths = np.bincount(self._lists)
        self._ends = np.cumsum(self._lengths)
        self._postings = np.sort(
            self._lists * len(sizes) + np.repeat(np.arange(len(sizes)), sizes)
        )
        self._records = memoryview(self._postings % len(sizes))

    def _merge_skip(
        self, list_ids: np.ndarray, threshold: int, candidates: Sequence[int]
    ) -> Iterator[tuple[int, int]]:
        """Yield (record ID, count) in ID order for ``candidates`` found in at least ``threshold`` of the lists."""
        records, heap, target = self._records, [], 0
        pending = list(
            zip(
                (self._ends[list_ids] - self._lengths[list_ids]).tolist(),
                self._ends[list_ids].tolist(),
            )
        )
        while (position := bisect_left(candidates, target)) < len(candidates):
            target = candidates[position]
            while heap and heap[0][0] < target:
                pending.append(heappop(heap)[1:])
            for cursor, end in pending:
                cursor = bisect_left(records, target, cursor, end)
                if cursor < end:
                    heappush(heap, (records[cursor], cursor, end))
            if len(heap) < threshold:
                return
            pending = []
            while heap and heap[0][0] == target:
                pending.append(heappop(heap)[1:])
            if len(pending) >= threshold:
                yield target, len(pending)
                target += 1
            else:
                # Skip to the next heap top: any earlier record appears in at most these threshold - 1 lists.
                pending += [
                    heappop(heap)[1:] for _ in range(threshold - 1 - len(pending))
                ]
                target = heap[0][0]

    def _probe(self, list_ids: np.ndarray, record_id: int) -> int:
        """Count how many of the given posting lists contain the record."""
        postings = list_ids * self._record_count + record_id
        return int(
            (
                self._postings.take(
                    np.searchsorted(self._postings, postings), mode="clip"
                )
                == postings
            ).sum()
        )

    def matches(
        self, query_id: int, candidates: np.ndarray, min_overlap: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield (r, overlap) for each candidate r sharing at least ``min_overlap[r]`` tokens with record ``query_id``.

        ``candidates`` must be sorted in ascending order, and results follow the same order.
        """
        list_ids = self._lists[
            self._record_starts[query_id] : self._record_starts[query_id + 1]
        ]
        if not len(candidates) or (
            threshold := int(min_overlap[candidates].min())
        ) > len(list_ids):
            return
        list_ids = list_ids[np.argsort(self._lengths[list_ids], kind="stable")]
        long_count = min(
            int(threshold / (_MU * math.log2(self._lengths[list_ids[-1]]) + 1)),
            threshold - 1,
        )
        short_lists, long_lists = np.split(list_ids, [len(list_ids) - long_count])
        for record_id, count in self._merge_skip(
            short_lists, threshold - long_count, memoryview(candidates)
        ):
            if count + long_count < min_overlap[record_id]:
                continue
            if (overlap := count + self._probe(long_lists, record_id)) >= min_overlap[
                record_id
            ]:
                yield record_id, overlap

    def first_match(
        self, query_id: int, candidates: np.ndarray, min_overlap: np.ndarray
    ) -> int | None:
        """Return the first record ID from ``matches`` without searching further, or None if there is no match."""
        return next(
            (
                record_id
                for record_id, _ in self.matches(query_id, candidates, min_overlap)
            ),
            None,
        )
