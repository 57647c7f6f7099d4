"""Join actions that analysts tagged from video to the tracking data."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pitchframe.functions.measures import to_milliseconds
from pitchframe.functions.sql import aggregate
from pitchframe.operators.lookup import Lookup
from pitchframe.operators.players import player_rows, extract_team_lineups
from pitchframe.schemas import FRAME_KEY, PERIOD_KEY
from pitchframe.sources.parquet import prune_by_keys

KICK_TYPES = ("pass", "shot", "clearance")
MAX_OFFSET_MS = 500

_TAG_COLUMNS = ("tag_id", *PERIOD_KEY, "team", "opta_player_id", "action_type")


def match_tags_to_frames(tags: DataFrame, frames: DataFrame) -> DataFrame:
    """Return one row per tag, with the nearest `frame_id` by game clock and that frame's `offset_ms`.

    Both are null if no frame is within `MAX_OFFSET_MS`. Each tag is joined only to frames in the surrounding
    one-second buckets. Frames that share a stalled clock are deduplicated before the join, keeping the first.
    """
    timed_frames = frames.filter("gameclock IS NOT NULL").selectExpr(
        "*", f"{to_milliseconds('gameclock')} AS frame_ms"
    )
    frame_times = aggregate(
        timed_frames,
        [*PERIOD_KEY, "frame_ms"],
        frame_id="min(frameidx)",
        second="floor(frame_ms / 1000)",
    )
    time_buckets = f"sequence(floor((tag_ms - {MAX_OFFSET_MS}) / 1000), floor((tag_ms + {MAX_OFFSET_MS}) / 1000))"
    candidates = (
        tags.selectExpr(*_TAG_COLUMNS, f"{to_milliseconds('game_clock')} AS tag_ms")
        .distinct()
        .selectExpr("*", f"explode_outer({time_buckets}) AS second")
        .join(frame_times, [*PERIOD_KEY, "second"], "left")
        .selectExpr(*_TAG_COLUMNS, "frame_id", "frame_ms - tag_ms AS offset_ms")
    )
    nearest = f"min(IF(abs(offset_ms) <= {MAX_OFFSET_MS}, (abs(offset_ms), frame_id, offset_ms), NULL))"
    return aggregate(
        candidates,
        _TAG_COLUMNS,
        frame_id=f"{nearest}.frame_id",
        offset_ms=f"BIGINT({nearest}.offset_ms)",
    )


def get_tagged_kicks(tags: DataFrame, frames: DataFrame) -> DataFrame:
    """Apply `match_tags_to_frames` to passes, shots and clearances, dropping unmatched tags."""
    return match_tags_to_frames(
        tags.filter(f"action_type IN {KICK_TYPES!r}"), frames
    ).filter("frame_id IS NOT NULL")


def locate_tags(tags: DataFrame, frames: DataFrame) -> DataFrame:
    """Return each tag with its matched frame and the ball and tagged player positions in that frame."""
    frames = prune_by_keys(frames, tags, PERIOD_KEY)
    aligned_tags = Lookup.measure(match_tags_to_frames(tags, frames))
    tag_keys = aligned_tags.table.selectExpr(
        *FRAME_KEY, "tag_id", "team AS tagged_team", "opta_player_id AS tagged_player"
    )
    tagged_player_slot = (
        "IF(team = tagged_team AND opta_player_id = tagged_player, slot, NULL)"
    )
    positions = aggregate(
        player_rows(
            aligned_tags.narrowed(tag_keys).join_to(
                extract_team_lineups(frames), FRAME_KEY
            )
        ),
        ["tag_id"],
        ball_x="min(ball_x)",
        ball_y="min(ball_y)",
        player_x=f"min_by(player_x, {tagged_player_slot})",
        player_y=f"min_by(player_y, {tagged_player_slot})",
    )
    return aligned_tags.table.drop("team", "opta_player_id").join(
        positions, "tag_id", "left"
    )
