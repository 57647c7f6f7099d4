"""Exact token counting, with long documents encoded in parallel as overlapping chunks.

Adjacent chunks share `2 * overlap` characters, and tokenization is unreliable near a chunk's edges. The middle
half of the shared text is the *seam*. A seam is stable if both chunks produce the same tokens at the same
offsets in it, including one complete pre-token. The left chunk is correct up to that pre-token, since it is
correct from its previous seam onwards and its edge is far enough away. The right chunk is correct from there
on, since pre-tokens are encoded independently. The chunks can therefore be merged at the seam and their counts summed.

A document with an unstable seam, for example inside a very long word, is retried with a larger overlap.
In the worst case it is eventually encoded as a single chunk.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from pitchframe.functions.sql import aggregate
from pitchframe.llm.encoders import BroadcastTokenizer, Tokens
from pitchframe.llm.steps import (
    DOC_ID,
    SLICE_BYTES,
    TEXT,
    apply_text_udf,
    save_step_observing,
)

OVERLAP_GROWTH_FACTOR = 8

# A seam is half an overlap away from the chunk edge. No special token or lookahead may be longer than that.
MIN_OVERLAP = 64

_CONTENT_HASH = f"unhex(md5({TEXT})) AS content"
_CHUNK_SCHEMA = pa.schema(
    {
        "content": pa.binary(),
        "start": pa.int64(),
        "head": pa.int64(),
        "tail": pa.int64(),
        "text": pa.string(),
    }
)
_CHUNK_COUNT_SCHEMA = pa.schema(
    {
        "content": pa.binary(),
        "n_tokens": pa.int64(),
        "seams": pa.int64(),
        "is_anchored": pa.bool_(),
    }
)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | Path,
    chunk_chars: int = 8192,
    overlap: int = 256,
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, `n_tokens`, and the `n_chunks` and `overlap` used, for each row.

    `tokenizer_path` is a `.json` or `.model` file. Counts match encoding the whole text without added special
    tokens. A null text has no bytes and no tokens. A text shorter than two chunks is encoded as one chunk,
    with overlap 0. Longer texts are deduplicated before encoding.
    """
    if overlap < MIN_OVERLAP or chunk_chars < 2 * overlap:
        raise ValueError(
            f"The overlap must be at least {MIN_OVERLAP}, and at most half a chunk."
        )
    tokenizer = BroadcastTokenizer(docs.sparkSession, tokenizer_path)
    docs_with_size = docs.selectExpr(
        DOC_ID, "text", "BIGINT(coalesce(octet_length(text), 0)) AS n_bytes"
    )

    def count_unchunked(texts: pa.Array) -> pa.Array:
        return tokenizer.encoder().encode(texts).value_lengths().cast(pa.int64())

    short_docs = docs_with_size.where(f"n_bytes < {2 * chunk_chars}")
    short_docs = short_docs.select(
        "doc_id",
        "n_bytes",
        apply_text_udf(count_unchunked, "bigint", size=2 * SLICE_BYTES).alias(
            "n_tokens"
        ),
    )

    long_docs = docs_with_size.where(f"n_bytes >= {2 * chunk_chars}")
    chunked_counts = _count_tokens_in_chunks(
        long_docs.selectExpr(_CONTENT_HASH, f"{TEXT} AS text"),
        tokenizer,
        chunk_chars,
        overlap,
    )
    long_docs = (
        long_docs.selectExpr("doc_id", "n_bytes", _CONTENT_HASH)
        .join(chunked_counts, "content")
        .drop("content")
    )
    return short_docs.selectExpr("*", "1L AS n_chunks", "0L AS overlap").unionByName(
        long_docs
    )


def _count_tokens_in_chunks(
    texts: DataFrame, tokenizer: BroadcastTokenizer, chunk_chars: int, overlap: int
) -> DataFrame:
    """Count the tokens for each `content` hash, retrying texts with unstable seams.

    Each chunk reports a hash of the tokens in its two seams. If all adjacent chunks agree, these cancel out
    under XOR, so one partial aggregate both sums a document's counts and validates its seams.
    """
    chunks = texts.mapInArrow(
        lambda batches: _split_into_chunks(batches, chunk_chars, overlap),
        from_arrow_schema(_CHUNK_SCHEMA),
    ).distinct()
    chunk_counts = chunks.mapInArrow(
        lambda batches: _count(batches, tokenizer, overlap),
        from_arrow_schema(_CHUNK_COUNT_SCHEMA),
    )
    totals = aggregate(
        chunk_counts,
        ["content"],
        n_tokens="sum(n_tokens)",
        n_chunks="count(*)",
        overlap=f"IF(count(*) > 1, {overlap}L, 0L)",
        is_stable="bit_xor(seams) = 0 AND bool_and(is_anchored)",
    )
    totals, n_unstable = save_step_observing(
        totals, "token-counts", "count_if(NOT is_stable)"
    )
    stable_totals = totals.where("is_stable").drop("is_stable")
    if not n_unstable:
        return stable_totals
    retry_texts = texts.join(totals.where("NOT is_stable"), "content", "left_semi")
    return stable_totals.union(
        _count_tokens_in_chunks(
            retry_texts,
            tokenizer,
            max(chunk_chars, 4 * OVERLAP_GROWTH_FACTOR * overlap),
            OVERLAP_GROWTH_FACTOR * overlap,
        )
    )


def _split_into_chunks(
    batches: Iterable[pa.RecordBatch], chunk_chars: int, overlap: int
) -> Iterator[pa.RecordBatch]:
    """Yield each text's chunks, with their start offsets and the midpoints of their `head` and `tail` seams, if any."""
    for batch in batches:
        for content_hash, text_scalar in zip(
            batch["content"].to_pylist(), batch["text"]
        ):
            text = text_scalar.as_py()
            seams = range(chunk_chars, len(text) - chunk_chars + 1, chunk_chars)
            starts, ends = [0, *(seam - overlap for seam in seams)], [
                *(seam + overlap for seam in seams),
                None,
            ]
            chunks = [text[start:end] for start, end in zip(starts, ends)]
            yield pa.record_batch(
                [
                    [content_hash] * len(chunks),
                    starts,
                    [None, *seams],
                    [*seams, None],
                    chunks,
                ],
                _CHUNK_SCHEMA,
            )


def _count(
    batches: Iterable[pa.RecordBatch], tokenizer: BroadcastTokenizer, overlap: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunks = batch.drop_columns("text").to_pylist()
        encoded = (
            tokenizer.encoder().with_offsets(text.as_py()) for text in batch["text"]
        )
        yield pa.RecordBatch.from_pylist(
            [_summarize_chunk(*pair, overlap // 2) for pair in zip(chunks, encoded)],
            _CHUNK_COUNT_SCHEMA,
        )


def _summarize_chunk(chunk: dict, tokens: Tokens, seam_radius: int) -> dict:
    """Return a chunk's token count from its head seam up to its tail seam, and the values used to validate both."""
    begins = tokens.begins + chunk["start"]
    ends = tokens.ends + chunk["start"]
    lower_bound = 0 if chunk["head"] is None else chunk["head"] - seam_radius
    upper_bound = np.inf if chunk["tail"] is None else chunk["tail"] - seam_radius

    seam_hash, is_anchored = 0, True
    for midpoint in {chunk["head"], chunk["tail"]} - {None}:
        seam_indices = np.flatnonzero(
            (begins >= midpoint - seam_radius) & (begins < midpoint + seam_radius)
        )
        seam_hash ^= (
            xxh3_64_intdigest(
                np.stack(
                    [
                        field[seam_indices]
                        for field in (tokens.ids, begins, ends, tokens.opens)
                    ]
                )
            )
            >> 1
        )
        is_anchored &= np.count_nonzero(tokens.opens[seam_indices]) >= 2
    n_tokens = np.count_nonzero((begins >= lower_bound) & (begins < upper_bound))
    return {
        "content": chunk["content"],
        "n_tokens": n_tokens,
        "seams": seam_hash,
        "is_anchored": bool(is_anchored),
    }
