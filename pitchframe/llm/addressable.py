"""Token shard format based on directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Token ids are replaced by their frequency rank, and each rank is split into bytes, least significant first.
Level 0 stores the first byte of every token, level 1 the second byte of those that have one, and so on. Each
level has a continuation bitmap; the number of set bits before a position is the index of its next byte in the
next level. A directory stores that count for every 512th bit, so random access to a token takes a few small
reads and does not decode its neighbours.

    magic, number of sections, start byte offset of each section, end offset of the last
    symbols      uint32 per rank: the token id
    doc_ids      int64 per document
    has_id       uint8 per document: 0 if its id is null
    doc_ends     int64 per document: the cumulative token count
    for each level:
      chunks     uint8 per token that reaches the level
      bitmap     one bit per chunk, least significant first; empty for the last level
      directory  uint32 per 512 bits; empty for the last level

All numbers are little-endian.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from pitchframe.llm.words import counts_to_offsets

MAGIC = b"TOKDAC01"
DIRECTORY_BITS = 512

_SYMBOLS, _DOC_IDS, _HAS_ID, _DOC_ENDS, _FIRST_LEVEL = range(5)
_SECTIONS_PER_LEVEL = 3


def write_shard(
    file: pa.NativeFile, doc_ids: pa.Array, doc_ends: np.ndarray, token_ids: np.ndarray
) -> None:
    """Write the token ids of one or more documents. A shard must have fewer than 2**32 tokens."""
    encoded = pa.array(token_ids).dictionary_encode()
    indices = encoded.indices.to_numpy()
    by_frequency = np.argsort(-np.bincount(indices), kind="stable")
    sections = [
        encoded.dictionary.to_numpy()[by_frequency].astype("<u4"),
        doc_ids.fill_null(0).to_numpy().astype("<i8"),
        doc_ids.is_valid().to_numpy(zero_copy_only=False).astype("u1"),
        doc_ends.astype("<i8"),
    ]

    remaining = np.argsort(by_frequency).astype(np.uint32).take(indices)
    while len(remaining):
        has_next_byte = remaining > 0xFF
        bitmap = np.packbits(
            has_next_byte if has_next_byte.any() else has_next_byte[:0],
            bitorder="little",
        )
        directory = counts_to_offsets(np.bitwise_count(bitmap))[
            : -1 : DIRECTORY_BITS // 8
        ]
        sections += [remaining.astype("u1"), bitmap, directory.astype("<u4")]
        remaining = remaining.compress(has_next_byte) >> 8

    header_bytes = len(MAGIC) + 8 * (len(sections) + 2)
    section_offsets = header_bytes + counts_to_offsets(
        [section.nbytes for section in sections]
    )
    file.write(MAGIC + np.array([len(sections), *section_offsets], "<i8").tobytes())
    for section in sections:
        file.write(section.tobytes())


class ShardReader:
    """Random-access reader that loads only the requested parts of an open shard."""

    def __init__(self, file: pa.NativeFile) -> None:
        header = file.read_at(len(MAGIC) + 8, 0)
        if not header.startswith(MAGIC):
            raise OSError("This is not a file of token ids.")
        num_sections = int.from_bytes(header[len(MAGIC) :], "little")
        self._file = file
        self._bounds = np.frombuffer(
            file.read_at(8 * (num_sections + 1), len(header)), "<i8"
        ).tolist()
        self._levels = range(_FIRST_LEVEL, num_sections, _SECTIONS_PER_LEVEL)
        if self._bounds[-1] != file.size():
            raise OSError("The file of token ids is incomplete.")

    def __len__(self) -> int:
        return self._bounds[_FIRST_LEVEL + 1] - self._bounds[_FIRST_LEVEL]

    def documents(self) -> tuple[pa.Array, np.ndarray]:
        """Return the document ids and their token offsets."""
        doc_ids = pa.array(
            self._read(_DOC_IDS, "<i8"), mask=self._read(_HAS_ID, "u1") == 0
        )
        return doc_ids, np.concatenate([[0], self._read(_DOC_ENDS, "<i8")])

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in `[start, end)`. Continuation bytes are contiguous, so each level needs one rank query."""
        if not 0 <= start < end <= len(self):
            raise IndexError(f"There are no tokens from {start} to {end}.")
        ranks = self._decode(self._levels[0], start, end)
        min_rank = int(ranks.min())
        return self._read(_SYMBOLS, "<u4", min_rank, int(ranks.max()) + 1).take(
            ranks - min_rank
        )

    def _decode(self, level: int, start: int, end: int) -> np.ndarray:
        values = self._read(level, "u1", start, end).astype(np.uint32)
        if level == self._levels[-1]:
            return values
        block, bit_offset = divmod(start, DIRECTORY_BITS)
        bits = np.unpackbits(
            self._read(level + 1, "u1", (start - bit_offset) // 8, -(-end // 8)),
            bitorder="little",
        )
        continuation_indices = np.flatnonzero(
            bits[bit_offset : bit_offset + len(values)].view(bool)
        )
        if len(continuation_indices):
            next_start = int(self._read(level + 2, "<u4", block, block + 1)[0]) + int(
                bits[:bit_offset].sum()
            )
            values[continuation_indices] |= (
                self._decode(
                    level + _SECTIONS_PER_LEVEL,
                    next_start,
                    next_start + len(continuation_indices),
                )
                << 8
            )
        return values

    def _read(
        self, section: int, dtype: str, start: int = 0, end: int | None = None
    ) -> np.ndarray:
        itemsize = np.dtype(dtype).itemsize
        section_offset = self._bounds[section]
        num_bytes = (
            self._bounds[section + 1] - section_offset
            if end is None
            else itemsize * (end - start)
        )
        return np.frombuffer(
            self._file.read_at(num_bytes, section_offset + itemsize * start), dtype
        )
