"""Possession spells and pressure on the ball carrier."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pitchframe.functions.measures import distance, is_near_ball
from pitchframe.functions.sql import aggregate
from pitchframe.operators.players import (
    LINEUP_KEY,
    deduplicate_lineups,
    identified_player_rows,
    rank_player_rows,
    extract_team_lineups,
)
from pitchframe.operators.runs import merge_spans, split_at_blocks
from pitchframe.schemas import PERIOD_KEY, TRACK_KEY
from pitchframe.session import materialize
from pitchframe.settings import Possession

PRESSING_DISTANCE_M = 5

_ENDPOINT_AGGREGATES = {
    "start_x": "min_by(start_x, start_frame)",
    "start_y": "min_by(start_y, start_frame)",
    "end_x": "max_by(end_x, end_frame)",
    "end_y": "max_by(end_y, end_frame)",
}


def find_near_ball_frames(frames: DataFrame, possession: Possession) -> DataFrame:
    """Return a single-frame span for each frame in which an identified player is near the ball.

    Only these rows, a few percent of all player rows, are shuffled.
    """
    near_ball_rows = identified_player_rows(extract_team_lineups(frames)).filter(
        is_near_ball(possession.distance_m)
    )
    source_columns = {"frame": "frame_id", "x": "player_x", "y": "player_y"}
    endpoint_exprs = [
        f"{column} AS {endpoint}_{suffix}"
        for endpoint in ("start", "end")
        for suffix, column in source_columns.items()
    ]
    return (
        near_ball_rows.select(*TRACK_KEY, *source_columns.values())
        .distinct()
        .selectExpr(*TRACK_KEY, *endpoint_exprs)
    )


def merge_near_ball_spans(spans: DataFrame) -> DataFrame:
    """Merge near-ball spans into maximal runs, with the player's start and end positions."""
    return merge_spans(spans, _ENDPOINT_AGGREGATES)


def filter_possession_runs(runs: DataFrame, possession: Possession) -> DataFrame:
    """Keep the near-ball runs that are long enough to count as possession spells."""
    runs_with_length = runs.selectExpr(
        *TRACK_KEY,
        "start_frame",
        "end_frame",
        "end_frame + 1L - start_frame AS frames",
        *_ENDPOINT_AGGREGATES,
    )
    return runs_with_length.filter(f"frames >= {possession.min_frames}")


def find_possession_spells(
    frames: DataFrame, possession: Possession = Possession()
) -> DataFrame:
    """Return one row per possession spell. Duplicate frames count once and do not split a spell."""
    return filter_possession_runs(
        merge_near_ball_spans(find_near_ball_frames(frames, possession)), possession
    )


def compute_pressure(
    frames: DataFrame, possession: Possession = Possession()
) -> DataFrame:
    """Find the nearest opponent and count the pressing players for each frame of each possession spell."""
    near_ball_frames = materialize(find_near_ball_frames(frames, possession))
    possession_frames = split_at_blocks(
        filter_possession_runs(merge_near_ball_spans(near_ball_frames), possession)
    ).selectExpr(*TRACK_KEY, "explode(sequence(start_frame, end_frame)) AS start_frame")
    carriers = near_ball_frames.join(
        possession_frames.hint("shuffle_hash"), possession_frames.columns, "left_semi"
    ).selectExpr(
        *PERIOD_KEY,
        "start_frame AS frame_id",
        "IF(team = 'home', 'away', 'home') AS team",
        "team AS carrier_team",
        "player_key AS carrier",
        "start_x",
        "start_y",
    )
    opponents = rank_player_rows(
        carriers.join(
            deduplicate_lineups(extract_team_lineups(frames)), list(LINEUP_KEY)
        )
    )
    distance_expr = f"IF(counts, FLOAT({distance('player_x', 'player_y', 'start_x', 'start_y')}), NULL) AS gap"
    measures = {
        "nearest_opponent": "min_by(player_key, IF(gap IS NULL, NULL, (gap, player_key)))",
        "nearest_opponent_m": "min(gap)",
        "pressing_players": f"count_if(gap <= {PRESSING_DISTANCE_M})",
    }
    pressure = aggregate(
        opponents.selectExpr("*", distance_expr),
        [*LINEUP_KEY, "carrier_team", "carrier"],
        **measures,
    )
    return pressure.selectExpr(
        *PERIOD_KEY,
        "carrier_team AS team",
        "carrier AS player_key",
        "frame_id",
        *measures,
    )
