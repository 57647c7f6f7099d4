"""Detect data quality issues in the raw frames that break possession runs and events."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pitchframe.functions.measures import frame_bucket
from pitchframe.functions.sql import aggregate
from pitchframe.operators.ordering import with_previous
from pitchframe.schemas import PERIOD_KEY, PLAYERS_PER_TEAM, RAW_FRAME_KEY, TEAMS
from pitchframe.session import materialize

SEGMENT_FRAMES = 50_000


def compute_frame_quality(frames: DataFrame) -> DataFrame:
    """Count duplicates, gaps, non-increasing clocks, missing balls and wrong lineup sizes per match and period."""
    has_full_teams = " AND ".join(
        f"array_size({team}players.number) <=> {PLAYERS_PER_TEAM}" for team in TEAMS
    )
    deduplicated_df = aggregate(
        frames,
        RAW_FRAME_KEY,
        copies="count(*)",
        clock="max(gameclock)",
        lacks_ball="max(get(ball.xyz, 0) IS NULL OR get(ball.xyz, 1) IS NULL)",
        has_full_teams=f"max({has_full_teams})",
        segment=frame_bucket(SEGMENT_FRAMES, "frameidx"),
    )
    lagged_df = with_previous(
        materialize(deduplicated_df), PERIOD_KEY, ["frameidx"], ["clock"]
    )
    return aggregate(
        lagged_df.selectExpr(
            "*", "coalesce(frameidx - 1L - previous.frameidx, 0) AS skipped"
        ),
        PERIOD_KEY,
        stored_rows="sum(copies)",
        frames="count(*)",
        gaps="count_if(skipped > 0)",
        missing_frames="sum(skipped)",
        longest_gap="max(skipped)",
        clock_faults="count_if(clock <= previous.clock)",
        frames_without_ball="count_if(lacks_ball)",
        odd_lineup_frames="count_if(NOT has_full_teams)",
    )
