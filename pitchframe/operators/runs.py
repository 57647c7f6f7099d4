"""Maximal runs of consecutive frames in a track (gaps-and-islands), such as sprints and possession spells."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from pitchframe.functions.measures import frame_bucket
from pitchframe.functions.sql import aggregate, with_columns
from pitchframe.operators.ordering import with_previous
from pitchframe.schemas import TRACK_KEY
from pitchframe.session import materialize

RUN_BLOCK_FRAMES = 8192


def merge_spans(spans: DataFrame, aggregations: Mapping[str, str]) -> DataFrame:
    """Merge adjacent or overlapping spans within each track.

    A span has `start_frame` and `end_frame`, both inclusive, and must lie within one block. A
    single frame always does; use `split_at_blocks` for longer spans. `aggregations` maps additional
    columns to the SQL aggregate that merges them.

    Spans are first merged within their block. Only those at a block boundary, at most two per
    block, are then merged across the whole track.
    """
    block = frame_bucket(RUN_BLOCK_FRAMES, "start_frame")
    prev_frame_block = frame_bucket(RUN_BLOCK_FRAMES, "start_frame - 1L")
    next_frame_block = frame_bucket(RUN_BLOCK_FRAMES, "end_frame + 1L")
    return _merge(
        _merge(spans, block, aggregations),
        f"IF({prev_frame_block} = {next_frame_block}, {block}, NULL)",
        aggregations,
    )


def split_at_blocks(spans: DataFrame) -> DataFrame:
    """Split spans at block boundaries, copying the other columns to each resulting row."""
    block_size = RUN_BLOCK_FRAMES
    block_ids = f"sequence({frame_bucket(block_size, 'start_frame')}, {frame_bucket(block_size, 'end_frame')})"
    return with_columns(
        spans.selectExpr("*", f"explode({block_ids}) AS block"),
        start_frame=f"INT(greatest(start_frame, block * {block_size}L))",
        end_frame=f"INT(least(end_frame, (block + 1L) * {block_size} - 1))",
    ).drop("block")


def with_previous_run(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a `previous` struct containing the preceding run with the same `keys`.

    Runs are ordered by start, end, team and player.
    """
    sort_columns = [
        name
        for name in ("start_frame", "end_frame", "team", "player_key")
        if name not in keys
    ]
    value_columns = [
        name for name in runs.columns if name not in (*keys, *sort_columns)
    ]
    segmented_df = materialize(
        with_columns(runs, segment=frame_bucket(16 * RUN_BLOCK_FRAMES, "start_frame"))
    )
    return with_previous(segmented_df, keys, sort_columns, value_columns).drop(
        "segment"
    )


def _merge(
    spans: DataFrame, scope_expr: str, aggregations: Mapping[str, str]
) -> DataFrame:
    """Merge adjacent or overlapping spans that share a track and the same value of `scope_expr`."""
    keys = [*TRACK_KEY, "scope"]
    window_prefix = f"PARTITION BY {', '.join(keys)} ORDER BY start_frame, end_frame ROWS BETWEEN UNBOUNDED PRECEDING"
    labeled_df = (
        spans.selectExpr("*", f"{scope_expr} AS scope")
        .selectExpr(
            "*",
            f"start_frame <= max(end_frame) OVER ({window_prefix} AND 1 PRECEDING) + 1L AS continues",
        )
        .selectExpr(
            "*",
            f"max(IF(continues, NULL, start_frame)) OVER ({window_prefix} AND CURRENT ROW) AS run",
        )
    )
    runs = aggregate(
        labeled_df,
        [*keys, "run"],
        start_frame="min(start_frame)",
        end_frame="max(end_frame)",
        **aggregations,
    )
    return runs.drop("scope", "run")
