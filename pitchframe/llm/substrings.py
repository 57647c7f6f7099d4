"""Exact substring deduplication of a corpus, using relative Lempel-Ziv parsing.

The corpus serves as its own reference dictionary. Blocks are partitioned by content, which avoids sending
every document to every block. The *anchor* of a window is its minimizer, the smallest hash among its
shingles, so equal windows have equal anchors. Consecutive windows with the same anchor form a *passage*,
and the anchor determines the passage's block: the only one in which those windows can have a match.
Anchors are only used for partitioning; matches are found by comparing words.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchframe.functions.sql import aggregate
from pitchframe.llm.lempel_ziv import ReferenceBlock
from pitchframe.llm.steps import (
    DOC_ID,
    ROW_KEY,
    apply_text_udf,
    aggregate_by_key,
    save_step,
    save_step_observing,
)
from pitchframe.llm.words import (
    Words,
    lists,
    counts_to_offsets,
    concat_ranges,
    to_struct_array,
)

BLOCK_WORDS = 200_000

# An anchor with more distinct passages than this, such as one from boilerplate shared by many pages,
# would skew its block. Its passages are split into single windows, which are distributed across all tasks.
CROWDED_PASSAGES = 2_000

_SPANS_SCHEMA = "array<struct<first_word:bigint,n_words:bigint>>"
_RUNS_SCHEMA = (
    "array<struct<anchor:bigint,seen:bigint,first_word:bigint,n_words:bigint>>"
)
_DIGEST = "unhex(md5(passage))"


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of `window` consecutive words that occurs more than once in the corpus.

    Words are split on whitespace and compared exactly. Repeats within a document count, as do duplicate
    rows; all occurrences are removed, including the first. Returns for each row:

    - `doc_id`, `n_words` and `n_removed`;
    - `spans`: the removed spans in order, as `first_word` (zero-based) and `n_words`;
    - `kept_words`: the remaining words, joined by single spaces;
    - `text`: the text with those spans removed and otherwise unchanged.

    A null text has no words and stays null. Texts shorter than the window are never changed.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    keyed_docs = docs.selectExpr(DOC_ID, "text", f"{ROW_KEY} AS row_key")
    passages, total_words = save_step_observing(
        _find_candidate_passages(keyed_docs, window),
        "passages",
        "coalesce(sum(n_words), 0)",
    )
    factors = _find_long_factors(
        passages, window, blocks=max(1, ceil(total_words / BLOCK_WORDS))
    )

    matches = passages.select("digest", "row_key", "first_word").join(factors, "digest")
    span_expr = "struct(first_word + skipped AS first_word, n_words)"
    spans = save_step(
        aggregate(matches, ["row_key"], spans=f"collect_set({span_expr})"), "spans"
    )

    result_schema = f"n_words bigint, n_removed bigint, spans {_SPANS_SCHEMA}, kept_words string, text string"
    docs_with_spans = keyed_docs.join(spans.hint("shuffle_hash"), "row_key", "left")
    cleaned = docs_with_spans.select(
        "doc_id",
        "text",
        apply_text_udf(_remove_spans, result_schema, "spans").alias("cut"),
    )
    return cleaned.selectExpr(
        "doc_id", "cut.* EXCEPT (text)", "coalesce(cut.text, text) AS text"
    )


def _find_candidate_passages(keyed_docs: DataFrame, window: int) -> DataFrame:
    """Return the passages whose anchor occurs more than once. All others can only parse into literals."""
    runs_col = apply_text_udf(
        lambda texts: _find_anchor_runs(texts, window), _RUNS_SCHEMA
    )
    runs = save_step(keyed_docs.select("row_key", F.inline(runs_col)), "anchors")
    repeated_runs = runs.join(
        aggregate_by_key(runs, "anchor", having="seen > 1", seen="sum(seen)"),
        "anchor",
        "left_semi",
    )
    runs_by_row = aggregate(
        repeated_runs,
        ["row_key"],
        runs="collect_set(struct(anchor, first_word, n_words))",
    )
    candidate_runs = save_step(runs_by_row, "runs")

    extracted = keyed_docs.join(candidate_runs.hint("shuffle_hash"), "row_key").select(
        "row_key",
        "runs",
        apply_text_udf(_extract_spans, "array<string>", "runs").alias("passage"),
    )
    exploded = extracted.selectExpr("row_key", "inline(arrays_zip(runs, passage))")
    return exploded.selectExpr("row_key", "runs.*", "passage", f"{_DIGEST} AS digest")


def _find_long_factors(passages: DataFrame, window: int, blocks: int) -> DataFrame:
    """Return the long factors of each distinct passage as `digest`, `skipped` (word offset) and `n_words`."""

    def factorize_block(block: pa.Table) -> pa.Table:
        reference = ReferenceBlock(
            block["passage"].combine_chunks(), block["copies"].to_numpy(), window
        )
        passage_indices, starts, lengths = reference.long_factors()
        return pa.table(
            {
                "digest": block["digest"].take(passage_indices),
                "skipped": starts,
                "n_words": lengths,
            }
        )

    def factorize_passages(df: DataFrame) -> DataFrame:
        by_block = df.selectExpr(
            "passage",
            "copies",
            f"{_DIGEST} AS digest",
            f"pmod(anchor, {blocks}) AS block",
        )
        return by_block.groupBy("block").applyInArrow(
            factorize_block, "digest binary, skipped bigint, n_words bigint"
        )

    def deduplicate(df: DataFrame) -> DataFrame:
        return aggregate(df, ["anchor", "passage"], copies="count(*)")

    passage_counts = aggregate(passages, ["anchor"], passages="count(DISTINCT digest)")
    skewed_anchors, n_skewed = save_step_observing(
        passage_counts.filter(f"passages > {CROWDED_PASSAGES}"), "crowded", "count(*)"
    )
    if not n_skewed:
        return factorize_passages(deduplicate(passages))
    regular, skewed = (
        deduplicate(passages.join(skewed_anchors, "anchor", how))
        for how in ("left_anti", "left_semi")
    )
    return factorize_passages(regular).union(
        _find_single_window_factors(skewed, window)
    )


def _find_single_window_factors(passages: DataFrame, window: int) -> DataFrame:
    """Split passages into single windows and return the duplicated ones as factors. This needs no index."""
    tokenized = passages.selectExpr(
        f"{_DIGEST} AS digest", "copies", "split(passage, ' ') AS words"
    )
    windows = tokenized.selectExpr(
        "*", f"explode(sequence(0, size(words) - {window})) AS skipped"
    ).selectExpr(
        "digest",
        "copies",
        "skipped",
        f"unhex(md5(array_join(slice(words, skipped + 1, {window}), ' '))) AS content",
    )
    duplicates = aggregate_by_key(
        windows, "content", having="copies > 1", copies="sum(copies)"
    )
    return windows.join(duplicates, "content", "left_semi").selectExpr(
        "digest", "BIGINT(skipped)", f"{window}L"
    )


def _find_anchor_runs(texts: pa.Array, window: int) -> pa.Array:
    """Return each text's runs of windows that share an anchor. `seen` counts the anchor's occurrences in the run."""
    words = Words.of(texts)
    shingle_width = ceil(window / 3)
    shingles_per_window = window - shingle_width + 1
    shingle_offsets, shingles = words.shingles(shingle_width)
    rolling_min, covered = shingles, 1
    while covered < shingles_per_window:
        step = min(covered, shingles_per_window - covered)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        covered = covered + step

    window_counts = np.maximum(words.counts - window + 1, 0)
    offsets = counts_to_offsets(window_counts)
    window_starts = concat_ranges(shingle_offsets[:-1], window_counts)
    anchors = rolling_min[window_starts]
    bounds = np.union1d(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, offsets)

    # Repetitive text can keep the same anchor indefinitely, so split long runs.
    split_counts = -(-np.diff(bounds) // shingles_per_window)
    run_starts = np.repeat(
        bounds[:-1], split_counts
    ) + shingles_per_window * concat_ranges(np.zeros_like(split_counts), split_counts)
    run_offsets = np.searchsorted(run_starts, offsets)
    run_lengths = np.diff(run_starts, append=len(anchors))
    shingles_per_run = run_lengths + shingles_per_window - 1
    is_anchor = shingles[
        concat_ranges(window_starts[run_starts], shingles_per_run)
    ] == np.repeat(anchors[run_starts], shingles_per_run)
    runs = to_struct_array(
        anchor=anchors[run_starts],
        seen=np.diff(
            np.searchsorted(
                np.flatnonzero(is_anchor), counts_to_offsets(shingles_per_run)
            )
        ),
        first_word=run_starts - np.repeat(offsets[:-1], np.diff(run_offsets)),
        n_words=run_lengths + window - 1,
    )
    return lists(run_offsets, runs)


def _locate_spans(
    words: Words, spans: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the span count per text, and each span's start (a word index into the whole slice) and length."""
    counts = spans.value_lengths().fill_null(0).to_numpy()
    flat_spans = spans.flatten()
    starts = flat_spans.field("first_word").to_numpy() + np.repeat(
        words.offsets[:-1], counts
    )
    return counts, starts, flat_spans.field("n_words").to_numpy()


def _extract_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = Words.of(texts)
    counts, starts, lengths = _locate_spans(words, spans)
    span_words = lists(
        counts_to_offsets(lengths), words.strings().take(concat_ranges(starts, lengths))
    )
    return lists(counts_to_offsets(counts), pc.binary_join(span_words, " "))


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove the possibly overlapping spans from each text. The `text` field is null for texts without spans."""
    words = Words.of(texts)
    counts, first_words, lengths = _locate_spans(words, spans)
    is_removed = np.zeros(len(words.begins), bool)
    is_removed[concat_ranges(first_words, lengths)] = True
    removed_counts = words.total(is_removed)

    continues_span = np.zeros(len(is_removed) + 1, bool)
    continues_span[1:-1] = is_removed[:-1] & is_removed[1:]
    continues_span[words.offsets] = False
    first_words, last_words = np.flatnonzero(
        is_removed > continues_span[:-1]
    ), np.flatnonzero(is_removed > continues_span[1:])
    span_offsets = np.searchsorted(first_words, words.offsets)
    merged_spans = to_struct_array(
        first_word=first_words - np.repeat(words.offsets[:-1], np.diff(span_offsets)),
        n_words=last_words - first_words + 1,
    )

    def build_cleaned_text(text_index: int) -> bytes:
        span_slice = slice(span_offsets[text_index], span_offsets[text_index + 1])
        begins = [words.text_bounds[text_index], *words.ends[last_words[span_slice]]]
        ends = [
            *words.begins[first_words[span_slice]],
            words.text_bounds[text_index + 1],
        ]
        return b"".join(words.data[begin:end] for begin, end in zip(begins, ends))

    return to_struct_array(
        n_words=words.counts,
        n_removed=removed_counts,
        spans=lists(span_offsets, merged_spans),
        kept_words=pc.binary_join(
            lists(
                counts_to_offsets(words.counts - removed_counts),
                words.strings().filter(~is_removed),
            ),
            " ",
        ),
        text=pa.array(
            [
                build_cleaned_text(text_index) if count else None
                for text_index, count in enumerate(counts)
            ],
            pa.string(),
        ),
    )
