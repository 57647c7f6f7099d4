"""Shared helpers for corpus jobs: row keys, materialized steps and batched text UDFs."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from pitchframe.functions.sql import aggregate
from pitchframe.session import new_work_folder, session_options
from pitchframe.sources.parquet import save_new

DOC_ID = "BIGINT(doc_id) AS doc_id"

# Sanitized input text: nulls become empty strings and invalid UTF-8 bytes are replaced.
TEXT = "make_valid_utf8(coalesce(text, ''))"

# Surrogate key that distinguishes rows even when ids are null or duplicated. Identical texts with
# different ids get different keys, which avoids join skew.
ROW_KEY = "unhex(md5(concat_ws(':', STRING(doc_id), STRING(text IS NULL), text)))"

# Texts are processed in slices of about this size to limit per-task memory use.
SLICE_BYTES = 2 * 1024 * 1024

_STEP_OPTIONS = {
    # The shuffle files of a materialized step are never reused, so Spark can delete them immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # A Python worker holds a whole batch and its results, and retains that memory while idle.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 * SLICE_BYTES),
}


def save_step(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` as a table in the shared work folder, so that it survives executor loss."""
    spark = df.sparkSession
    with session_options(spark, _STEP_OPTIONS):
        return save_new(df, new_work_folder(spark, label))


def save_step_observing(
    df: DataFrame, label: str, metric: str
) -> tuple[DataFrame, Any]:
    """Like `save_step`, but also return the SQL aggregate `metric`, computed in the same pass."""
    observation = Observation()
    saved = save_step(df.observe(observation, F.expr(metric).alias("metric")), label)
    return saved, observation.get["metric"]


def aggregate_by_key(
    df: DataFrame, key: str, /, having: str = "true", **measures: str
) -> DataFrame:
    """Aggregate by `key` and materialize the result, for joining back to data that may be skewed.

    Materializing is needed because Spark splits a skewed join only if it shuffles both sides for that join alone.
    """
    return save_step(aggregate(df, [key], **measures).filter(having), f"per-{key}")


def slice_by_bytes(texts: pa.Array, size: int = SLICE_BYTES) -> list[slice]:
    """Return consecutive slices of about `size` bytes. Texts are never split; empty input gives one empty slice."""
    lengths = pc.binary_length(texts).to_numpy()
    split_points = np.flatnonzero(np.diff((np.cumsum(lengths) - lengths) // size)) + 1
    return [
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(texts)])
    ]


def apply_text_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    *extra_cols: str,
    size: int = SLICE_BYTES,
) -> Column:
    """Apply `func` as an Arrow UDF to slices of the text column and any `extra_cols`."""

    def apply(*columns: pa.Array) -> pa.Array:
        results = [
            func(*(column[row_slice] for column in columns))
            for row_slice in slice_by_bytes(columns[0], size)
        ]
        return pa.concat_arrays(results)

    return F.arrow_udf(apply, return_type)(F.expr(TEXT), *extra_cols)


def pack_rows(docs: DataFrame, *keys: str) -> DataFrame:
    """Select the SQL expressions `keys`, and pack the original row into the struct `whole` to avoid name collisions."""
    return docs.selectExpr("struct(*) AS whole", *keys)


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one arbitrary row per key. Spark drops most duplicates before the shuffle."""
    ranked = df.selectExpr(
        "*", f"row_number() OVER (PARTITION BY {key} ORDER BY {key}) AS occurrence"
    )
    return ranked.filter("occurrence = 1").drop("occurrence")


def bounded_sample(
    df: DataFrame, key: str, total_rows: int, max_rows: int
) -> DataFrame:
    """Deterministically sample at most `max_rows` of `total_rows` rows by hashing the SQL expression `key`."""
    if total_rows <= max_rows:
        return df
    hash_expr = f"(xxhash64({key}) / pow(2, 64) + 0.5D)"
    oversample_fraction = (2 * max_rows + 50) / total_rows
    lowest_hashes = (
        df.selectExpr(f"{hash_expr} AS draw")
        .filter(f"draw < {oversample_fraction}D")
        .orderBy("draw")
        .limit(max_rows + 1)
    )
    (cutoff,) = lowest_hashes.selectExpr(
        f"IF(count(*) > {max_rows}, max(draw), {oversample_fraction}D)"
    ).first()
    return df.filter(f"{hash_expr} < {cutoff}D")
