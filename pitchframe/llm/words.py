"""Tokenise a batch of texts into words and word shingles, stored as flat NumPy arrays.

Shingles are identified by 64-bit fingerprints, and equal fingerprints are assumed to mean equal shingles.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Lookup table of the byte values that separate words: space, and tab through carriage return.
WHITE_SPACE = np.array([bytes([value]).isspace() for value in range(256)])

_LONG_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST_MIXER, _SECOND_MIXER = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _FIRST_MIXER
    values = (values ^ (values >> 27)) * _SECOND_MIXER
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def lists(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def unpack_list_array(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and flattened values of a numeric list column."""
    list_array = column.combine_chunks()
    return (
        counts_to_offsets(list_array.value_lengths().to_numpy()),
        list_array.flatten().to_numpy(),
    )


def to_fraction(threshold: float) -> Fraction:
    """Convert a threshold to its intended fraction, so that comparisons avoid floating-point rounding."""
    if not 0 < threshold <= 1:
        raise ValueError(f"A threshold must be above 0 and at most 1, not {threshold}.")
    return Fraction(threshold).limit_denominator(1_000_000)


def ceil_fraction_of(sizes: np.ndarray | int, fraction: Fraction) -> np.ndarray | int:
    """Return `ceil(sizes * fraction)` using integer arithmetic."""
    return -(-sizes * fraction.numerator // fraction.denominator)


@dataclass(frozen=True)
class Words:
    """Tokenised texts: word i is `data[begins[i]:ends[i]]`, and text t has words `offsets[t]` to `offsets[t + 1]`."""

    data: np.ndarray
    in_word: np.ndarray
    text_bounds: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: np.ndarray = WHITE_SPACE) -> Words:
        """Split texts on the separator bytes. `texts` must not contain nulls."""
        texts = texts.cast(pa.large_string())
        _, bounds, data = texts.buffers()
        bounds = np.frombuffer(bounds, np.int64, len(texts) + 1, 8 * texts.offset)
        data = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
        bounds = bounds - bounds[0]

        in_word = np.frombuffer(data.tobytes().translate((~separators).tobytes()), bool)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[bounds] = False
        begins = np.flatnonzero(in_word > continues_word[:-1])
        ends = np.flatnonzero(in_word > continues_word[1:]) + 1
        return cls(data, in_word, bounds, begins, ends, np.searchsorted(begins, bounds))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def lengths(self) -> np.ndarray:
        return self.ends - self.begins

    def strings(self) -> pa.Array:
        buffers = pa.py_buffer(counts_to_offsets(self.lengths)), pa.py_buffer(
            self.data[self.in_word]
        )
        return pa.LargeStringArray.from_buffers(len(self.begins), *buffers).cast(
            pa.string()
        )

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean values for each text."""
        return np.diff(counts_to_offsets(values)[self.offsets])

    def hashes(self) -> np.ndarray:
        """Return each word's fingerprint. Hashing is vectorised across words, eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.lengths
        hashes = lengths.astype(np.uint64) * _GOLDEN
        for byte_offset in range(0, _LONG_WORD_BYTES, 8):
            remaining = (
                np.flatnonzero(lengths > byte_offset) if byte_offset else slice(None)
            )
            chunk = (
                uint64_view[self.begins[remaining] + byte_offset]
                & _LOW_BYTE_MASKS[np.minimum(lengths[remaining] - byte_offset, 8)]
            )
            hashes[remaining] = mix64(hashes[remaining] ^ chunk)
        for word_index in np.flatnonzero(lengths > _LONG_WORD_BYTES):
            hashes[word_index] = xxh3_64_intdigest(
                self.data[self.begins[word_index] : self.ends[word_index]]
            )
        return hashes

    def shingles(
        self, width: int, whole_if_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text offsets and the fingerprints of all shingles of `width` words, in order.

        A text with fewer words has no shingles. With `whole_if_short`, it yields one shingle if it has any words.
        """
        hashes = self.hashes()
        word_counts = self.counts
        text_starts = self.offsets[:-1]
        is_short = whole_if_short & (word_counts > 0) & (word_counts < width)
        rolling_hashes = hashes.copy()
        for step in range(1, width):
            finished_starts = text_starts[is_short & (word_counts <= step)]
            finished_hashes = rolling_hashes[finished_starts]
            rolling_hashes *= _GOLDEN
            rolling_hashes[:-step] += hashes[step:]
            rolling_hashes[finished_starts] = finished_hashes
        shingle_counts = np.maximum(word_counts - width + 1, is_short)
        return counts_to_offsets(shingle_counts), mix64(
            rolling_hashes[concat_ranges(text_starts, shingle_counts)]
        ).view(np.int64)


def dictionary_encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return text offsets, word IDs and the vocabulary, after lowercasing, stripping non-letters and dropping empty words."""
    words = Words.of(texts)
    raw_encoded = words.strings().dictionary_encode()
    letters = pc.replace_substring_regex(
        pc.utf8_lower(raw_encoded.dictionary), r"\PL+", ""
    )
    normalised_encoded = pc.if_else(
        pc.equal(letters, ""), None, letters
    ).dictionary_encode()
    word_ids = normalised_encoded.indices.fill_null(-1).to_numpy()[
        raw_encoded.indices.to_numpy()
    ]
    return *keep(words.offsets, word_ids, word_ids >= 0), normalised_encoded.dictionary


def keep(
    offsets: np.ndarray, values: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Filter grouped values by a boolean mask and return the new offsets and values."""
    indices = np.flatnonzero(mask)
    return np.searchsorted(indices, offsets), values[indices]


def count_values_by_group(
    offsets: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return new group offsets, each group's distinct values in ascending order, and their counts."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    run_offsets = np.flatnonzero(is_first)
    return (
        np.searchsorted(run_offsets, offsets),
        values[run_offsets[:-1]],
        np.diff(run_offsets),
    )


def binary_search(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Search a non-empty ascending array, returning an index for each target and whether it was found there."""
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return indices, sorted_values[indices] == targets
