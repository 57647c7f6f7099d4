"""Flatten nested frames into one row per player and frame.

The intermediate format is *lineups*: one row per frame and team, with one array per player field.
Lineups are much smaller than player rows, so jobs shuffle them instead. Storing the fields
separately also lets Spark push column pruning down to the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from pitchframe.functions.measures import ball_distance
from pitchframe.functions.sql import aggregate
from pitchframe.functions.text import parse_bigint
from pitchframe.schemas import FRAME_FIELDS, FRAME_KEY, MATCH, TEAMS, UNKNOWN_PLAYER

LINEUP_KEY = (*FRAME_KEY, "team")

# The raw columns of a player row.
PLAYER_COLUMNS = (
    MATCH,
    "team",
    "period",
    "frame_id",
    "slot",
    "game_clock",
    "wall_clock",
    "live",
    "last_touch",
    "opta_player_id",
    "player_id",
    "player_number",
    "player_key",
    "player_x",
    "player_y",
    "player_z",
    "player_speed",
    "ball_x",
    "ball_y",
    "ball_z",
    "ball_speed",
)

# The slot indices of a lineup. A null or empty array still gets one slot so its frame isn't dropped.
ALL_SLOTS = "sequence(0, greatest(array_size(positions) - 1, 0))"

# Distance from the ball to the nearest player in a lineup.
TEAM_BALL_DISTANCE = f"array_min(transform(positions, xyz -> {ball_distance('get(xyz, 0)', 'get(xyz, 1)')}))"

_FRAME_EXPRESSIONS = (
    "period",
    "frameidx AS frame_id",
    "gameclock AS game_clock",
    "wallclock AS wall_clock",
    "live",
    "lasttouch AS last_touch",
    "get(ball.xyz, 0) AS ball_x",
    "get(ball.xyz, 1) AS ball_y",
    "get(ball.xyz, 2) AS ball_z",
    "ball.speed AS ball_speed",
)

# Maps each lineup array column to its source field in the raw player struct.
_PLAYER_ARRAY_FIELDS = {
    "opta_ids": "optaid",
    "player_ids": "playerid",
    "numbers": "number",
    "positions": "xyz",
    "speeds": "speed",
}


def validate_teams(teams: Iterable[str] | None) -> tuple[str, ...]:
    """Validate and return the distinct requested teams, home first. None selects both."""
    requested = set(TEAMS if teams is None else teams)
    if not requested or not requested <= set(TEAMS):
        raise ValueError(f"Choose one or both of {TEAMS}, not {teams!r}.")
    return tuple(team for team in TEAMS if team in requested)


def player_key(player_id: str, opta_player_id: str, number: str) -> str:
    """Build the SQL for a player's key within a team, using the best id available in the feed."""
    return f"coalesce({player_id}, STRING({opta_player_id}), STRING({number}), '{UNKNOWN_PLAYER}')"


_NUMERIC_ID_AT_SLOT = parse_bigint("get(opta_ids, slot)")
_KEY_AT_SLOT = player_key(
    "get(player_ids, slot)", _NUMERIC_ID_AT_SLOT, "get(numbers, slot)"
)


def select_frame_columns(frames: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select frame-level columns under their curated names, dropping players and keeping extra columns."""
    return frames.selectExpr(
        f"* EXCEPT ({', '.join(FRAME_FIELDS)})", *_FRAME_EXPRESSIONS, *extra_exprs
    )


def extract_team_lineups(
    frames: DataFrame, teams: Iterable[str] | None = None
) -> DataFrame:
    """Return one lineup per frame and team. An excluded team's player array is never read."""
    teams = validate_teams(teams)
    array_cols = {
        f"{team}_{name}": f"{team}players.{field}"
        for team in teams
        for name, field in _PLAYER_ARRAY_FIELDS.items()
    }
    first_team, last_team = teams[0], teams[-1]
    team_array_exprs = [
        f"IF(team = '{first_team}', {first_team}_{name}, {last_team}_{name}) AS {name}"
        for name in _PLAYER_ARRAY_FIELDS
    ]
    return (
        select_frame_columns(
            frames, *[f"{source} AS {name}" for name, source in array_cols.items()]
        )
        .selectExpr("*", f"explode(array({', '.join(map(repr, teams))})) AS team")
        .selectExpr(f"* EXCEPT ({', '.join(array_cols)})", *team_array_exprs)
    )


def deduplicate_lineups(lineups: DataFrame) -> DataFrame:
    """Deduplicate lineups, counting occurrences in `frame_copies`. Duplicates are combined before the shuffle."""
    agg_exprs = {
        name: f"first({name})" for name in lineups.columns if name not in LINEUP_KEY
    }
    return aggregate(lineups, LINEUP_KEY, frame_copies="count(*)", **agg_exprs)


def is_packed(df: DataFrame) -> bool:
    """Return whether `df` contains lineups rather than player rows."""
    return "positions" in df.columns


def player_rows(
    lineups: DataFrame, slots: str = ALL_SLOTS, keep_lists: bool = False
) -> DataFrame:
    """Explode lineups into one row per slot in `slots`, with the player's fields and distance to the ball."""
    exploded_df = lineups.selectExpr("*", f"explode({slots}) AS slot").selectExpr(
        "*" if keep_lists else f"* EXCEPT ({', '.join(_PLAYER_ARRAY_FIELDS)})",
        f"{_NUMERIC_ID_AT_SLOT} AS opta_player_id",
        "get(player_ids, slot) AS player_id",
        "get(numbers, slot) AS player_number",
        f"{_KEY_AT_SLOT} AS player_key",
        "get(get(positions, slot), 0) AS player_x",
        "get(get(positions, slot), 1) AS player_y",
        "get(get(positions, slot), 2) AS player_z",
        "get(speeds, slot) AS player_speed",
    )
    return exploded_df.selectExpr("*", f"{ball_distance()} AS player_ball_distance")


def rank_player_rows(lineups: DataFrame) -> DataFrame:
    """Return `player_rows` with each player's occurrence count in the lineup (`listings`) and a `counts` flag.

    `counts` marks the first entry of an identified player. A lineup holds all its entries in one row, so
    no shuffle is needed. Keys are compared only in lineups with duplicate or null provider ids.
    """
    has_unique_ids = "array_size(array_union(player_ids, array(NULL))) <=> array_size(player_ids) + 1"
    keyed_df = lineups.selectExpr("*", f"{has_unique_ids} AS all_differ").selectExpr(
        "*",
        f"IF(all_differ, NULL, transform({ALL_SLOTS}, slot -> {_KEY_AT_SLOT})) AS keys",
    )
    return player_rows(keyed_df).selectExpr(
        "* EXCEPT (keys, all_differ)",
        f"player_key <> '{UNKNOWN_PLAYER}' AND (all_differ OR array_position(keys, player_key) = slot + 1) AS counts",
        "IF(all_differ, 1, size(keys) - size(array_remove(keys, player_key))) AS listings",
    )


def identified_player_rows(lineups: DataFrame) -> DataFrame:
    """Return the first entry of each identified player in each lineup. Duplicate frames are preserved."""
    return rank_player_rows(lineups).filter("counts").drop("counts")


def deduplicate_player_rows(frames: DataFrame) -> DataFrame:
    """Return exactly one row per identified player and frame, with the original row count in `copies`."""
    players_df = identified_player_rows(
        deduplicate_lineups(extract_team_lineups(frames))
    )
    return players_df.selectExpr(
        "* EXCEPT (frame_copies, listings)", "frame_copies * listings AS copies"
    )
