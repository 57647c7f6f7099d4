"""Pack multiple lineups into one row to reduce shuffle memory use.

A map task writing to many shuffle partitions buffers all its rows uncompressed and spills them if they
don't fit in memory. Player ids make up most of a lineup and rarely change between frames. A *bundle* stores
them once for all lineups that share them, and every other column as an array with one element per lineup.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructField, StructType

_ID_COLUMNS = ("opta_ids", "player_ids", "numbers")


def to_bundles(lineups: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Bundle lineups with the same `keys` and player ids, one Arrow batch at a time to limit memory use."""
    group_cols = [*keys, *_ID_COLUMNS]
    fields = [
        f if f.name in group_cols else StructField(f.name, ArrayType(f.dataType))
        for f in lineups.schema
    ]
    column_names = lineups.columns

    def get_dictionary_indices(values: pa.Array) -> np.ndarray:
        return values.dictionary_encode(null_encoding="encode").indices.to_numpy()

    def find_run_starts(column: pa.Array) -> np.ndarray:
        """Return the start index of each run of equal values. The result may contain duplicates."""
        if not pa.types.is_nested(column.type):
            return np.flatnonzero(np.diff(get_dictionary_indices(column), prepend=-1))
        lengths = column.value_lengths()
        sizes = lengths.fill_null(0).to_numpy()
        codes = get_dictionary_indices(column.flatten())
        parent_indices = np.repeat(np.arange(len(column)), sizes)
        previous_codes = codes[np.arange(len(codes)) - sizes[parent_indices]]
        return np.concatenate(
            [find_run_starts(lengths), parent_indices[codes != previous_codes]]
        )

    def bundle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            # The hash only makes matching lineups adjacent. Bundle boundaries come from the actual values.
            sorted_batch = batch.sort_by("shared_hash")
            starts = np.unique(
                np.concatenate(
                    [find_run_starts(sorted_batch[name]) for name in group_cols]
                )
            )
            offsets = pa.array(np.append(starts, len(sorted_batch)), pa.int32())
            columns = [
                (
                    sorted_batch[name].take(starts)
                    if name in group_cols
                    else pa.ListArray.from_arrays(offsets, sorted_batch[name])
                )
                for name in column_names
            ]
            yield pa.record_batch(columns, names=column_names)

    hashed_df = lineups.selectExpr(
        "*", f"xxhash64({', '.join(group_cols)}) AS shared_hash"
    )
    return hashed_df.mapInArrow(bundle_batches, StructType(fields))


def from_bundles(bundles: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode bundles back into lineups, preserving any partitioning on a subset of `keys`."""
    array_cols = [name for name in bundles.columns if name not in (*keys, *_ID_COLUMNS)]
    return bundles.selectExpr(
        *keys, *_ID_COLUMNS, f"inline(arrays_zip({', '.join(array_cols)}))"
    ).select(*bundles.columns)
