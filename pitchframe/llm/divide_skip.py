"""T-occurrence search over the inverted lists of one index segment, using DivideSkip (Li, Lu and Lu, 2008)."""

from __future__ import annotations

from bisect import bisect_left
from heapq import heapify, heappop, heappush
from math import log2

import numpy as np

from pitchframe.llm.words import binary_search

# Each posting list entry is a bitmap over a page of this many consecutive sets. Near-duplicates
# are adjacent within a segment, so their posting lists compress by up to this factor.
SETS_PER_PAGE = 64

# Cost of probing relative to merging, which determines how many lists are treated as long.
PROBE_COST = 0.0085


class InvertedLists:
    """Inverted index mapping each shingle to a sorted posting list of the sets that contain it."""

    def __init__(self, offsets: np.ndarray, shingles: np.ndarray) -> None:
        order = np.argsort(shingles, kind="stable")
        set_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[order]
        self._shingles, self._lengths = np.unique(shingles, return_counts=True)
        self._page_count = len(offsets) // SETS_PER_PAGE + 1

        first_keys = np.arange(len(self._shingles) + 1) * self._page_count
        keys = np.repeat(first_keys[:-1], self._lengths) + set_ids // SETS_PER_PAGE
        entry_starts = np.flatnonzero(np.diff(keys, prepend=-1))
        self._keys = keys[entry_starts]
        self._bits = np.bitwise_or.reduceat(
            np.uint64(1) << (set_ids % SETS_PER_PAGE).astype(np.uint64), entry_starts
        )
        self._pages = (self._keys % self._page_count).tolist()
        self._begins = np.searchsorted(self._keys, first_keys)

    def search(
        self, shingles: np.ndarray, min_overlap: int, set_id_limit: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and overlaps of sets below `set_id_limit` containing at least `min_overlap` of the shingles.

        The longest posting lists are excluded from the merge. A match must still appear in enough of the
        short lists, and only those candidates are probed in the long lists.
        """
        positions, is_indexed = binary_search(self._shingles, shingles)
        list_ids = positions[is_indexed]
        if len(list_ids) < min_overlap or not set_id_limit:
            return list_ids[:0], list_ids[:0]
        list_ids = list_ids[np.argsort(self._lengths[list_ids], kind="stable")]
        long_count = min(
            min_overlap - 1,
            int(min_overlap / (PROBE_COST * log2(self._lengths[list_ids[-1]]) + 1)),
        )
        short_lists, long_lists = np.split(list_ids, [len(list_ids) - long_count])

        matched_ids = [list_ids[:0]]
        overlaps = [list_ids[:0]]
        long_keys = np.sort(long_lists) * self._page_count
        for page, entries in self._merge(
            short_lists, min_overlap - long_count, (set_id_limit - 1) // SETS_PER_PAGE
        ):
            counts = self._count(entries)[: set_id_limit - page * SETS_PER_PAGE]
            if counts.max() >= min_overlap - long_count:
                positions, is_present = binary_search(self._keys, long_keys + page)
                counts += self._count(positions[is_present])[: len(counts)]
                page_matches = np.flatnonzero(counts >= min_overlap)
                matched_ids.append(page_matches + page * SETS_PER_PAGE)
                overlaps.append(counts[page_matches])
        return np.concatenate(matched_ids), np.concatenate(overlaps)

    def _merge(
        self, short_lists: np.ndarray, min_count: int, last_page: int
    ) -> list[tuple[int, list[int]]]:
        """Heap-merge the lists and return the pages present in at least `min_count` of them, with their entries.

        When too few lists contain the smallest page, the `min_count - 1` smallest heads all skip to
        the next head, since no earlier page can appear in enough lists.
        """
        pages = self._pages
        heap = [
            (pages[pos], pos, end)
            for pos, end in zip(
                self._begins[short_lists].tolist(),
                self._begins[short_lists + 1].tolist(),
            )
        ]
        heapify(heap)
        merged = []
        while len(heap) >= min_count and (page := heap[0][0]) <= last_page:
            popped = []
            while heap and (heap[0][0] == page or len(popped) < min_count - 1):
                popped.append(heappop(heap))
            if len(popped) >= min_count:
                merged.append((page, [pos for _, pos, _ in popped]))
            target = page + 1 if len(popped) >= min_count else heap[0][0]
            for _, pos, end in popped:
                if (pos := bisect_left(pages, target, pos, end)) < end:
                    heappush(heap, (pages[pos], pos, end))
        return merged

    def _count(self, entries: np.ndarray | list[int]) -> np.ndarray:
        """Count how many of the given entries contain each set in their page."""
        bits = np.unpackbits(
            self._bits[entries].astype("<u8", copy=False).view(np.uint8),
            bitorder="little",
        )
        return bits.reshape(-1, SETS_PER_PAGE).sum(axis=0, dtype=np.int32)
