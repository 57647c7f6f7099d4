"""Threshold overrides that force small inputs through the library's large-data code paths."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from pitchframe.session import session_options

# Very low values for the size thresholds at which the library switches strategy or splits a group.
TINY_LIMITS = {
    "operators.lookup.BROADCAST_LIMIT_BYTES": 0,
    "operators.blocks.SMALLEST_RANGE_LINEUPS": 1,
    "operators.batching.SEGMENT_FILES": 5,
    "operators.runs.RUN_BLOCK_FRAMES": 4,
    "operators.pagerank.PACKED_NODES": 3,
    "sources.parquet.MAX_NAMED_PARTITIONS": 1,
    "sources.files.FILES_PER_LOT": 3,
    "sources.folder.WAVE_MATCHES": 20,
    "plans.quality.SEGMENT_FRAMES": 7,
    "plans.warehouse.SMALLEST_SPLIT_BYTES": 1,
    "replay.windows.SEGMENT_FRAMES": 40,
    "replay.focus.TRAIL_PAGE_FRAMES": 4,
    "replay.timeline.TICKS_PER_LOT": 7,
    "marts.tuning.PROFILES_PER_PASS": 3,
    "streaming.feeds.SPAN_FRAMES": 500,
    "streaming.play.HISTORY_FRAMES": 500,
}
FORCE_DUPLICATE_SKEW = {"operators.blocks.FLOOD_COPIES": 0}
NO_BROADCAST_OR_COALESCE = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def lowered(spark: SparkSession, limits: dict[str, int]) -> Iterator[None]:
    """Temporarily override limits. If any are given, also disable auto-broadcast and AQE partition coalescing."""
    with pytest.MonkeyPatch.context() as patch, session_options(
        spark, NO_BROADCAST_OR_COALESCE if limits else {}
    ):
        for name, value in limits.items():
            patch.setattr(f"pitchframe.{name}", value)
        yield
