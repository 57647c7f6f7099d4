"""SQL expressions for helper columns derived from a single player row."""

from __future__ import annotations

from dataclasses import astuple

from pitchframe.functions.sql import float_literal
from pitchframe.settings import SpeedBands

# The speed bands from slowest to fastest.
SPEED_BAND_LABELS = (
    "standing",
    "walking_low_speed",
    "jogging_moderate_running",
    "running",
    "high_speed_running",
    "sprinting",
)

SPLIT_MINUTES = 5


def frame_bucket(bucket_size: int, frame_id: str = "frame_id") -> str:
    """Return a frame's bucket index, with `bucket_size` frames per bucket."""
    return f"INT(floor(({frame_id}) / {bucket_size:d}))"


def min_split(game_clock: str = "game_clock") -> str:
    """Return the end minute of the five-minute split containing `game_clock`, or null on SMALLINT overflow."""
    return f"try_cast((DOUBLE(floor({game_clock} / {SPLIT_MINUTES * 60})) + 1) * {SPLIT_MINUTES} AS SMALLINT)"


def to_milliseconds(seconds: str) -> str:
    """Convert seconds to milliseconds, rounding half away from zero. Avoids the decimal conversion in Spark's `round`."""
    return f"sign({seconds}) * floor(abs({seconds}) * 1000 + 0.5D)"


def distance(x1: str, y1: str, x2: str, y2: str) -> str:
    """Compute the Euclidean distance between two points on the pitch, in double precision."""
    return f"sqrt(pow(DOUBLE({x1}) - {x2}, 2) + pow(DOUBLE({y1}) - {y2}, 2))"


def ball_distance(x: str = "player_x", y: str = "player_y") -> str:
    """Compute the player-to-ball distance as a FLOAT, the type used for storage and comparisons."""
    return f"FLOAT({distance(x, y, 'ball_x', 'ball_y')})"


def is_near_ball(max_distance_m: float) -> str:
    """Check whether the player is at most `max_distance_m` metres from the ball."""
    return f"player_ball_distance <= {float_literal(max_distance_m)}"


def speed_band(bands: SpeedBands = SpeedBands(), speed: str = "player_speed") -> str:
    """Return the speed band label, or null if the speed is null."""
    *slower, fastest = SPEED_BAND_LABELS
    cases = " ".join(
        f"WHEN {speed} <= {bound}D THEN '{label}'"
        for bound, label in zip(astuple(bands), slower)
    )
    return f"CASE {cases} WHEN {speed} IS NOT NULL THEN '{fastest}' END"


def is_sprinting(bands: SpeedBands = SpeedBands()) -> str:
    """Check whether the player's speed is in the fastest band."""
    return f"player_speed > {bands.high_speed_running_max_m_s}D"
