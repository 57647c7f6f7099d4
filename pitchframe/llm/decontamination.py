"""Detect benchmark contamination in documents using size-partitioned MinHash containment search.

The containment of an item in a document is the fraction of the item's shingles that appear in the document.
Jaccard similarity is near zero for a short item in a long document, so the sketches are asymmetric:

- An item's sketch is its k smallest shingle hashes. The fraction found in a document estimates
  the containment, regardless of document length.
- Items are partitioned by size, and each partition's k exceeds the number of shingles its largest item may miss.
  A contained item therefore always gets enough votes (sketch hits), so there are no false negatives.
- A document's sketch for a partition is all its hashes up to the largest one in that partition's sketches.

Items with enough votes are then verified against their full shingle sets.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchframe.llm.steps import (
    DOC_ID,
    ROW_KEY,
    apply_text_udf,
    aggregate_by_key,
    save_step,
    save_step_observing,
    pack_rows,
)
from pitchframe.llm.words import (
    Words,
    to_fraction,
    binary_search,
    keep,
    lists,
    concat_ranges,
    ceil_fraction_of,
    count_values_by_group,
    unpack_list_array,
)

# The benchmark is broadcast in blocks of about this many shingles, with one document scan per block.
BLOCK_SHINGLES = 5_000_000

# A contained item has at least this many sketch hashes in the document, or all of them if its sketch is smaller.
GUARANTEED_VOTES = 3

_FILTER_SLOTS = 2**22
_NOT_ALPHANUMERIC = np.array(
    [value < 128 and not chr(value).isalnum() for value in range(256)]
)
_MATCHES_TYPE = pa.list_(
    pa.struct({"item_id": pa.int64(), "containment": pa.float64()})
)


class _SizePartition(NamedTuple):
    """Sketches of similarly sized items, stored as sorted hashes and the item index of each hash."""

    hashes: np.ndarray
    items: np.ndarray

    def votes(self, shingles: np.ndarray) -> np.ndarray:
        """Return one item index per sketch hash found in a document's sorted shingles."""
        sketch = shingles[: np.searchsorted(shingles, self.hashes[-1], "right")]
        starts = np.searchsorted(self.hashes, sketch)
        return self.items[
            concat_ranges(
                starts, np.searchsorted(self.hashes, sketch, "right") - starts
            )
        ]


def find_contained_items(
    docs: DataFrame, benchmark: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return `doc_id`, `item_id` and exact `containment` for each pair with containment of at least `threshold`.

    `benchmark` has an integer `item_id` and a `text`. Words are lowercased runs of letters and digits, so
    matching ignores case, punctuation and whitespace. Documents and items with null text or fewer than `width`
    words have no shingles and never match. Duplicate rows in either table do not produce duplicate pairs.
    """
    return (
        _matches(docs, benchmark, width, to_fraction(threshold))
        .drop("row_key")
        .distinct()
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Summarize `find_contained_items` per row: `doc_id`, `contaminated`, `item_ids` and max `containment` (0 if none)."""
    matches = _matches(docs, benchmark, width, to_fraction(threshold))
    matches_by_row = aggregate_by_key(
        matches,
        "row_key",
        item_ids="sort_array(collect_set(item_id))",
        best="max(containment)",
    )
    return (
        docs.selectExpr(DOC_ID, f"{ROW_KEY} AS row_key")
        .join(matches_by_row, "row_key", "left")
        .selectExpr(
            "doc_id",
            "best IS NOT NULL AS contaminated",
            "coalesce(item_ids, array()) AS item_ids",
            "coalesce(best, 0D) AS containment",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Drop the rows matched by `find_contained_items`, preserving all columns."""
    matches = _matches(docs, benchmark, width, to_fraction(threshold)).select("row_key")
    return (
        pack_rows(docs, f"{ROW_KEY} AS row_key")
        .join(matches, "row_key", "left_anti")
        .select("whole.*")
    )


def _shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    return Words.of(normalized, _NOT_ALPHANUMERIC).shingles(width)


def _matches(
    docs: DataFrame, benchmark: DataFrame, width: int, share: Fraction
) -> DataFrame:
    shingles_col = apply_text_udf(
        lambda texts: lists(*count_values_by_group(*_shingles(texts, width))[:2]),
        "array<bigint>",
    )
    items = benchmark.select(
        F.expr("BIGINT(item_id) AS item_id"), shingles_col.alias("shingles")
    ).distinct()
    items, total_shingles = save_step_observing(
        items, "items", "coalesce(sum(size(shingles)), 0)"
    )
    num_blocks = max(1, ceil(total_shingles / BLOCK_SHINGLES))
    block_filter = (
        f"size(shingles) > 0 AND pmod(xxhash64(item_id, shingles), {num_blocks}) ="
    )
    block_matches = [
        _scan_documents(
            docs, items.filter(f"{block_filter} {block}").toArrow(), width, share
        )
        for block in range(num_blocks)
    ]
    return reduce(DataFrame.union, block_matches)


def _build_index(items: pa.Table, share: Fraction) -> dict:
    """Build the size partitions and candidate verification data for a block of items."""
    offsets, shingles = unpack_list_array(items["shingles"])
    sizes = np.diff(offsets)
    size_bounds = 2 ** np.ceil(np.log2(sizes)).astype(np.int64)
    sketch_sizes = np.minimum(
        sizes, size_bounds - ceil_fraction_of(size_bounds, share) + GUARANTEED_VOTES
    )

    partitions = []
    is_sketched = np.zeros(_FILTER_SLOTS, bool)
    for bound in np.unique(size_bounds):
        item_indices = np.flatnonzero(size_bounds == bound)
        hashes = shingles[
            concat_ranges(offsets[item_indices], sketch_sizes[item_indices])
        ]
        order = np.argsort(hashes)
        partitions.append(
            (hashes[order], np.repeat(item_indices, sketch_sizes[item_indices])[order])
        )
        is_sketched[hashes & (_FILTER_SLOTS - 1)] = True
    return {
        "item_ids": items["item_id"].to_pylist(),
        "offsets": offsets,
        "shingles": shingles,
        "partitions": partitions,
        "is_sketched": is_sketched,
        "votes_needed": sketch_sizes - (sizes - ceil_fraction_of(sizes, share)),
    }


def _scan_documents(
    docs: DataFrame, items: pa.Table, width: int, share: Fraction
) -> DataFrame:
    """Match the documents against one block of items in a single pass, without a shuffle."""
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        _build_index(items, share)
    )

    def search_batch(texts: pa.Array) -> pa.Array:
        index = broadcast_index.value
        partitions = [_SizePartition(*arrays) for arrays in index["partitions"]]
        offsets, shingles = _shingles(texts, width)
        hit_offsets, hits = keep(
            offsets, shingles, index["is_sketched"][shingles & (_FILTER_SLOTS - 1)]
        )
        matches = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(np.diff(hit_offsets)):
            doc_hits = np.unique(hits[hit_offsets[row] : hit_offsets[row + 1]])
            item_indices, votes = np.unique(
                np.concatenate([partition.votes(doc_hits) for partition in partitions]),
                return_counts=True,
            )
            candidates = item_indices[votes >= index["votes_needed"][item_indices]]
            if len(candidates):
                matches[row] = _verify_candidates(
                    index,
                    candidates,
                    np.sort(shingles[offsets[row] : offsets[row + 1]]),
                    share,
                )
        return pa.array(matches, _MATCHES_TYPE)

    match_cols = F.inline(
        apply_text_udf(search_batch, "array<struct<item_id:bigint,containment:double>>")
    )
    matches_df = save_step(
        docs.select(F.expr(DOC_ID), F.expr(f"{ROW_KEY} AS row_key"), match_cols),
        "contained",
    )
    broadcast_index.destroy()
    return matches_df


def _verify_candidates(
    index: dict, candidates: np.ndarray, shingles: np.ndarray, share: Fraction
) -> list[dict]:
    matches = []
    for item in candidates:
        _, is_present = binary_search(
            shingles,
            index["shingles"][index["offsets"][item] : index["offsets"][item + 1]],
        )
        if is_present.sum() >= ceil_fraction_of(len(is_present), share):
            matches.append(
                {"item_id": index["item_ids"][item], "containment": is_present.mean()}
            )
    return matches
