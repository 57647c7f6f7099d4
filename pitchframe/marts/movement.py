"""Player distance and speed metrics. Each function takes raw frames."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pitchframe.functions.measures import (
    distance,
    is_sprinting,
    to_milliseconds,
    min_split,
    speed_band,
)
from pitchframe.functions.sql import aggregate, with_columns
from pitchframe.operators.blocks import WindowBounds, partition_by_block
from pitchframe.operators.lookup import Lookup
from pitchframe.operators.ordering import window
from pitchframe.operators.players import (
    identified_player_rows,
    player_rows,
    extract_team_lineups,
    deduplicate_player_rows,
)
from pitchframe.operators.runs import merge_spans, with_previous_run
from pitchframe.operators.tracks import section_window
from pitchframe.schemas import FRAMES_PER_SECOND, TRACK_KEY, UNKNOWN_PLAYER
from pitchframe.session import materialize
from pitchframe.settings import SpeedBands

SPRINT_MIN_FRAMES = 5

# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILES = (50, 90, 99)
PERCENTILE_ACCURACY = 1000


def compute_movement(frames: DataFrame, bands: SpeedBands = SpeedBands()) -> DataFrame:
    """Compute the time and distance since the previous frame, and the cumulative distance, per player and frame.

    Deltas are not computed across frame gaps. Distance is accumulated within each block, then offset
    by the player's total from all preceding blocks.
    """
    rows = partition_by_block(
        extract_team_lineups(frames), WindowBounds(back=1)
    ).player_rows
    window_spec = section_window(rows)
    previous_row = f"lag(struct(game_clock, player_x, player_y)) OVER ({window_spec})"
    deltas = materialize(
        rows.filter(f"part = 0 AND player_key <> '{UNKNOWN_PLAYER}'")
        .selectExpr("*", f"lag(frame_id) OVER ({window_spec}) AS frame_before")
        .filter("NOT frame_id <=> frame_before")
        .selectExpr(
            "*", f"IF(frame_before = frame_id - 1L, {previous_row}, NULL) AS before"
        )
        .filter("NOT borrowed")
        .selectExpr(
            "*",
            f"{distance('player_x', 'player_y', 'before.player_x', 'before.player_y')} AS step_m",
        )
        .selectExpr(
            *TRACK_KEY,
            "block",
            "frame_id",
            f"{to_milliseconds('game_clock - before.game_clock')} / 1000 AS time_delta",
            "live",
            "step_m",
            f"sum(step_m) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS in_block",
            f"({is_sprinting(bands)}) IS TRUE AS is_sprint",
        )
    )

    preceding_blocks = f"{window(TRACK_KEY, ['block'])} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    track_block_key = [*TRACK_KEY, "block"]
    block_distances = aggregate(deltas, track_block_key, metres="sum(step_m)")
    block_offsets = Lookup.measure(
        block_distances.selectExpr(
            *track_block_key, f"sum(metres) OVER ({preceding_blocks}) AS head_start"
        )
    )
    return block_offsets.join_to(deltas, track_block_key).selectExpr(
        *TRACK_KEY,
        "frame_id",
        "time_delta",
        "IF(live, time_delta, 0) AS live_time_delta",
        "step_m",
        "coalesce(head_start, 0) + coalesce(in_block, 0) AS distance_so_far_m",
        "is_sprint",
    )


def compute_speed_band_splits(
    frames: DataFrame, bands: SpeedBands = SpeedBands()
) -> DataFrame:
    """Compute each player's time and distance per speed band for every five-minute split of live play."""
    rows = deduplicate_player_rows(
        frames.filter("live AND gameclock IS NOT NULL")
    ).filter("player_speed IS NOT NULL")
    split_key = [*TRACK_KEY, "min_split"]
    totals = aggregate(
        with_columns(rows, min_split=min_split(), player_speed_band=speed_band(bands)),
        [*split_key, "player_speed_band"],
        frames="count(*)",
        seconds=f"count(*) / {FRAMES_PER_SECOND}",
        distance_m=f"sum(player_speed) / {FRAMES_PER_SECOND}",
    )
    return totals.selectExpr(
        "*",
        f"frames / sum(frames) OVER (PARTITION BY {', '.join(split_key)}) AS time_share",
    )


def sprints(
    frames: DataFrame,
    bands: SpeedBands = SpeedBands(),
    min_frames: int = SPRINT_MIN_FRAMES,
) -> DataFrame:
    """Return each sustained sprint with its top speed, distance and recovery frames since the previous sprint."""
    runs = find_sprint_runs(frames, bands, min_frames)
    recovery_expr = "start_frame - previous.end_frame - 1 AS recovery_frames"
    return with_previous_run(runs, TRACK_KEY).selectExpr(*runs.columns, recovery_expr)


def find_sprint_runs(
    frames: DataFrame,
    bands: SpeedBands = SpeedBands(),
    min_frames: int = SPRINT_MIN_FRAMES,
) -> DataFrame:
    """Find runs of at least `min_frames` consecutive frames in which a player is sprinting."""
    sprint_rows = identified_player_rows(extract_team_lineups(frames)).filter(
        is_sprinting(bands)
    )
    spans = sprint_rows.select(*TRACK_KEY, "frame_id", "player_speed").distinct()
    runs = merge_spans(
        with_columns(
            spans,
            start_frame="frame_id",
            end_frame="frame_id",
            top_speed_mps="player_speed",
            distance_m=f"player_speed / {FRAMES_PER_SECOND}",
        ),
        {"top_speed_mps": "max(top_speed_mps)", "distance_m": "sum(distance_m)"},
    )
    return runs.filter(f"end_frame + 1L - start_frame >= {min_frames}")


def estimate_speed_percentiles(frames: DataFrame) -> DataFrame:
    """Estimate each player's speed percentiles in live play using mergeable sketches."""
    rows = player_rows(extract_team_lineups(frames.filter("live")))
    quantiles = ", ".join(f"{percentile / 100}D" for percentile in PERCENTILES)
    percentiles_expr = (
        f"percentile_approx(player_speed, array({quantiles}), {PERCENTILE_ACCURACY})"
    )
    return aggregate(
        rows.filter("opta_player_id IS NOT NULL AND player_speed IS NOT NULL"),
        ["opta_player_id"],
        samples="count(*)",
        **{
            f"p{percentile}_mps": f"{percentiles_expr}[{index}]"
            for index, percentile in enumerate(PERCENTILES)
        },
    )
