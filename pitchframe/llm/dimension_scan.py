"""Scan inverted lists with adaptive dimension sampling, based on Gao and Long (2023).

After a random rotation, the first d of D coordinates account for a Beta(d / 2, (D - d) / 2) fraction of any
squared distance. A candidate can only enter a query's top k if their unit vectors are within some radius. If the
partial distance after a block of columns exceeds the critical value for that radius, the hypothesis that it is
within the radius is rejected, and the candidate is pruned without reading its remaining columns.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

# Inverted lists are scanned in batches of this many vectors. Pruning radii tighten between batches.
STEP_VECTORS = 128

_EXACT_BATCH_VALUES = 1_000_000
_ROUNDING_TOLERANCE = np.float32(1e-4)
_NUM_SAMPLES = 100_000


def normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return unit vectors and L2 norms. Vectors are scaled first to avoid overflow and underflow when squaring."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled_norms = np.linalg.norm(vectors / max_abs, axis=1, keepdims=True)
    return (vectors / max_abs / scaled_norms).astype(np.float32), (
        max_abs * scaled_norms
    ).ravel()


def inner_products(
    queries: np.ndarray,
    vectors: np.ndarray,
    query_indices: np.ndarray,
    rows: np.ndarray,
) -> np.ndarray:
    """Score (query, row) pairs exactly. Each pair is summed independently, so equal vectors tie regardless of position."""
    batch_size = max(1, _EXACT_BATCH_VALUES // queries.shape[1])
    batches = [
        slice(start, start + batch_size)
        for start in range(0, max(1, len(rows)), batch_size)
    ]
    return np.concatenate(
        [
            (queries[query_indices[batch]] * vectors[rows[batch]]).sum(axis=1)
            for batch in batches
        ]
    )


@dataclass(frozen=True)
class VectorBlocks:
    """Rotated unit vectors split into column blocks, with their original norms."""

    columns: list[np.ndarray]
    lengths: np.ndarray


@dataclass(frozen=True)
class SequentialTest:
    """Pruning test parameters: a rotation, column block end offsets, and the critical distance fraction at each end."""

    rotation: np.ndarray
    ends: tuple[int, ...]
    shares: np.ndarray

    @classmethod
    def design(
        cls, dimensions: int, block_columns: int, significance: float, seed: int
    ) -> SequentialTest:
        """Build the test. `significance` is the probability that one check prunes a candidate exactly on the radius."""
        rng = np.random.default_rng(seed)
        rotation, _ = np.linalg.qr(rng.standard_normal((dimensions, dimensions)))
        ends = range(block_columns, dimensions, block_columns)
        quantiles = [
            np.quantile(
                rng.beta(end / 2, (dimensions - end) / 2, _NUM_SAMPLES),
                1 - significance,
            )
            for end in ends
        ]
        return cls(
            rotation.astype(np.float32),
            (*ends, dimensions),
            np.array([*quantiles, 1], np.float32),
        )

    def blocks(self, vectors: np.ndarray) -> VectorBlocks:
        unit_vectors, norms = normalize_vectors(vectors)
        return VectorBlocks(
            [
                unit_vectors @ self.rotation[:, start:end]
                for start, end in pairwise((0, *self.ends))
            ],
            norms,
        )

    def survivors(
        self,
        queries: VectorBlocks,
        vectors: VectorBlocks,
        query_indices: np.ndarray,
        rows: np.ndarray,
        thresholds: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, row) pairs whose inner product may reach the query's score threshold."""
        min_cosines = (
            thresholds[query_indices, None]
            / queries.lengths[query_indices, None]
            / vectors.lengths[rows]
        )
        radii = np.clip(2 - 2 * min_cosines, -1, 1e9).astype(np.float32)
        left = queries.columns[0][query_indices]
        right = vectors.columns[0][rows]
        distances = (
            (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
        )

        unpruned = np.flatnonzero(
            distances <= self.shares[0] * radii + _ROUNDING_TOLERANCE
        )
        pairs = [
            query_indices[unpruned // len(rows)],
            rows[unpruned % len(rows)],
            distances.take(unpruned),
            radii.take(unpruned),
        ]
        for left, right, max_fraction in zip(
            queries.columns[1:], vectors.columns[1:], self.shares[1:]
        ):
            query_indices, rows, distances, radii = pairs
            diffs = left.take(query_indices, axis=0) - right.take(rows, axis=0)
            distances += np.einsum("ij,ij->i", diffs, diffs)
            unpruned = np.flatnonzero(
                distances <= max_fraction * radii + _ROUNDING_TOLERANCE
            )
            pairs = [values.take(unpruned) for values in pairs]
        return pairs[0], pairs[1]


class TopK:
    """Track the top k rows per query and the score thresholds (`bars`) for new candidates. Earlier rows win ties."""

    def __init__(self, num_queries: int, k: int) -> None:
        self.bars = np.full(num_queries, -np.inf)
        self._k = k
        self._offers = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        self._waiting = 0

    def offer(
        self, query_indices: np.ndarray, rows: np.ndarray, scores: np.ndarray
    ) -> None:
        meets_threshold = scores >= self.bars[query_indices]
        self._offers.append(
            (
                query_indices[meets_threshold],
                rows[meets_threshold],
                scores[meets_threshold],
            )
        )
        self._waiting += np.count_nonzero(meets_threshold)
        if 2 * self._waiting > self._k * len(self.bars):
            self.settle()

    def settle(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merge buffered candidates, update the thresholds and return the top k as query indices, rows and scores."""
        query_indices, rows, scores = map(np.concatenate, zip(*self._offers))
        order = np.lexsort((rows, -scores, query_indices))
        ranks = np.arange(len(order)) - np.searchsorted(
            query_indices[order], query_indices[order]
        )
        kth = order[ranks == self._k - 1]
        top_k = order[ranks < self._k]
        self.bars[query_indices[kth]] = scores[kth]
        self._offers, self._waiting = [
            (query_indices[top_k], rows[top_k], scores[top_k])
        ], 0
        return self._offers[0]
