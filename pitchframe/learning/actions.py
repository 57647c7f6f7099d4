"""Classify kicks as passes, shots or clearances from the ball's start position and trajectory."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pitchframe.functions.sql import aggregate
from pitchframe.learning.classifier import Classifier
from pitchframe.marts.tags import KICK_TYPES, get_tagged_kicks
from pitchframe.operators.players import select_frame_columns
from pitchframe.schemas import FRAME_KEY, MATCH, PERIOD_KEY
from pitchframe.settings import Pitch
from pitchframe.sources.parquet import prune_by_keys

# Tag timestamps are off by a few tenths of a second, so the trajectory window starts just before the tag.
FRAMES_BEFORE, FRAMES_AFTER = 5, 40

_GOAL_LINE_M = Pitch().length_m / 2

# Positions are normalized to the tagged team's attacking direction.
_FEATURES = {
    "start_advance": "start.x",
    "start_width": "abs(start.y)",
    "start_to_goal": f"hypot({_GOAL_LINE_M}D - start.x, start.y)",
    "early_gain": "early.x - start.x",
    "gain": "late.x - start.x",
    "length": "hypot(late.x - start.x, late.y - start.y)",
    "aim_error": f"abs(atan2(early.y - start.y, early.x - start.x) - atan2(-start.y, {_GOAL_LINE_M}D - start.x))",
    "early_speed": "early_speed",
    "top_speed": "top_speed",
    "top_height": "top_height",
    "nearest_to_goal": "nearest_to_goal",
}

ACTION_CLASSIFIER = Classifier(
    KICK_TYPES, tuple(_FEATURES), "action_type", "predicted_type"
)


def build_kick_features(tags_df: DataFrame, frames_df: DataFrame) -> DataFrame:
    """Build ball trajectory features, with one row per tagged kick that has a matching frame."""
    frames_df = prune_by_keys(frames_df, tags_df, PERIOD_KEY)
    range_expr = f"explode(sequence(frame_id - {FRAMES_BEFORE}L, frame_id + {FRAMES_AFTER}L)) AS frame_id"
    kick_frames_df = get_tagged_kicks(tags_df, frames_df).selectExpr(
        "* EXCEPT (frame_id)", "frame_id AS kick_frame", range_expr
    )
    ball_df = (
        select_frame_columns(frames_df)
        .select(*FRAME_KEY, "ball_x", "ball_y", "ball_z", "ball_speed")
        .distinct()
    )
    trajectory_df = kick_frames_df.join(ball_df, list(FRAME_KEY)).selectExpr(
        "*",
        "frame_id - kick_frame AS since",
        "IF(team = 'away', -ball_x, ball_x) AS x",
        "ball_y AS y",
    )

    def get_nearest_position(frame_offset: int) -> str:
        return f"min_by(struct(x, y), IF(x + y IS NULL, NULL, (abs(since - {frame_offset}), since)))"

    group_keys = ("tag_id", MATCH, "action_type")
    trajectory_stats_df = aggregate(
        trajectory_df,
        group_keys,
        start=get_nearest_position(0),
        early=get_nearest_position(FRAMES_AFTER // 2),
        late=get_nearest_position(FRAMES_AFTER),
        early_speed=f"max(IF(since <= {FRAMES_AFTER // 3}, ball_speed, NULL))",
        top_speed="max(ball_speed)",
        top_height="max(ball_z)",
        nearest_to_goal=f"min(hypot({_GOAL_LINE_M}D - x, y))",
    )
    return trajectory_stats_df.selectExpr(
        *group_keys, *[f"{sql} AS {name}" for name, sql in _FEATURES.items()]
    )
