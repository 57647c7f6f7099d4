"""Relative Lempel-Ziv parsing of word passages against an indexed block of passages."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from pitchframe.llm.words import Words, concat_ranges


class ReferenceBlock:
    """Concatenated passages encoded as word ids, with a suffix array over the window start positions.

    Each passage ends in a unique sentinel, so matches never cross a passage boundary.
    """

    def __init__(self, passages: pa.Array, copies: np.ndarray, window: int) -> None:
        words = Words.of(passages)
        counts = words.counts
        self._window = window
        self._is_repeated = copies > 1
        self._begins = words.offsets[:-1] + np.arange(len(counts))
        self._ends = self._begins + counts

        suffix_length = counts.max() + 1
        symbols = -1 - np.arange(self._ends[-1] + suffix_length, dtype=np.int32)
        symbols[concat_ranges(self._begins, counts)] = (
            words.strings().dictionary_encode().indices.to_numpy()
        )
        self._suffixes = sliding_window_view(symbols, suffix_length)

        starts = concat_ranges(self._begins, counts - window + 1)
        suffix_array = starts[
            np.argsort(
                self._suffixes[starts]
                .view(f"S{suffix_length * symbols.itemsize}")
                .ravel()
            )
        ]
        self._sorted = np.concatenate([self._ends[-1:], suffix_array, self._ends[-1:]])
        self._ranks = np.zeros(len(symbols), np.int64)
        self._ranks[suffix_array] = np.arange(1, len(suffix_array) + 1)

    def long_factors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the passage index, word offset and length of each factor that is at least one window long.

        All passages are parsed greedily in lockstep, taking the longest match at the cursor, or one literal word
        if that is too short. A greedy parse could miss a repeated window that spans a factor boundary, so after
        a long factor parsing resumes at the first window that crosses the factor's end.
        """
        passages = np.arange(len(self._begins))
        cursors = self._begins
        factors = []
        while len(passages):
            lengths = self._longest_match(passages, cursors)
            is_long = lengths >= self._window
            factors.append(
                np.stack([passages, cursors - self._begins[passages], lengths])[
                    :, is_long
                ]
            )
            cursors = cursors + np.where(is_long, lengths - self._window + 1, 1)
            is_active = cursors + self._window <= self._ends[passages]
            passages = passages[is_active]
            cursors = cursors[is_active]
        return tuple(np.concatenate(factors, axis=1))

    def _longest_match(self, passages: np.ndarray, cursors: np.ndarray) -> np.ndarray:
        """Return the length of the longest word sequence starting at each cursor that also occurs elsewhere.

        The match is either a neighbour in the suffix array or a duplicate of the whole passage.
        """
        suffixes = self._suffixes[cursors]
        ranks = self._ranks[cursors]
        prev_lcp, next_lcp = (
            (suffixes == self._suffixes[self._sorted[ranks + offset]]).argmin(axis=1)
            for offset in (-1, 1)
        )
        return np.where(
            self._is_repeated[passages],
            self._ends[passages] - cursors,
            np.maximum(prev_lcp, next_lcp),
        )
