"""The nine standard analyses. Each takes curated rows and partially aggregates them before any shuffle.

Home and away are compared using conditional aggregation in a single pass, which avoids
self-joins. Stored floats are cast to double before any arithmetic.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchframe.functions.sql import aggregate, with_columns
from pitchframe.schemas import MATCH, TEAMS

MATCH_COLUMNS = (MATCH, "fixture", "match_date")
FRAME_COLUMNS = (*MATCH_COLUMNS, "period", "frame_id")

# The pitch-control grid, as fractions of half the pitch length and of half its width.
GRID_X = (-0.4, -0.2, 0.0, 0.2, 0.4)
GRID_Y = (-0.3, 0.0, 0.3)

# Thresholds for distance and lateral offset from the ball, in metres.
NEAR_BALL_M, SECOND_RING_M = 10, 25
SAME_LANE_M, ADJACENT_LANE_M = 8, 18

PREVIEW_ROWS = 200


def _aggregate(rows: DataFrame, keys: Sequence[str], **agg_exprs: str) -> DataFrame:
    """Call `aggregate` after casting `period` from its stored TINYINT type to INT."""
    return aggregate(with_columns(rows, period="INT(period)"), keys, **agg_exprs)


def _extent(axis: str, condition: str = "true") -> str:
    return f"DOUBLE(max(IF({condition}, {axis}, NULL))) - min(IF({condition}, {axis}, NULL))"


def coverage(rows: DataFrame) -> DataFrame:
    """Return a single row with the curated row count and match id range."""
    return _aggregate(
        rows,
        (),
        row_count="count(*)",
        min_match=f"min({MATCH})",
        max_match=f"max({MATCH})",
    )


def nearest_distances(rows: DataFrame) -> DataFrame:
    """Compute the minimum player-to-ball distance per team and frame."""
    return _aggregate(
        rows,
        (*FRAME_COLUMNS, "team"),
        nearest_player_to_ball_m="min(player_ball_distance)",
    )


def team_shapes(rows: DataFrame) -> DataFrame:
    """Compute each team's extent and centroid per frame bucket. Width is along x and depth along y."""
    return _aggregate(
        rows,
        (*MATCH_COLUMNS, "period", "frame_bucket", "team"),
        team_width_m=_extent("player_x"),
        team_depth_m=_extent("player_y"),
        team_centroid_x_m="avg(player_x)",
        team_centroid_y_m="avg(player_y)",
    )


def compactness(rows: DataFrame) -> DataFrame:
    """Compute the distance between the two teams' centroids per frame, or null if either is missing."""
    dx, dy = (
        f"avg(IF(team = 'home', {axis}, NULL)) - avg(IF(team = 'away', {axis}, NULL))"
        for axis in ("player_x", "player_y")
    )
    return _aggregate(rows, FRAME_COLUMNS, centroid_distance_m=f"hypot({dx}, {dy})")


def zone_occupancy(rows: DataFrame) -> DataFrame:
    """Compute player row counts and ball proximity metrics per match, team and ball zone."""
    return _aggregate(
        rows,
        (*MATCH_COLUMNS, "team", "ball_zone"),
        player_rows="count(*)",
        avg_player_ball_distance_m="avg(player_ball_distance)",
        players_in_possession_radius="count_if(has_ball_possession)",
    )


def support_profiles(rows: DataFrame) -> DataFrame:
    """Compute ball proximity and speed metrics per match, player name and position."""
    return _aggregate(
        rows,
        (*MATCH_COLUMNS, "player_name", "player_position"),
        avg_distance_to_ball_m="avg(player_ball_distance)",
        avg_player_speed_mps="avg(player_speed)",
        frames_within_5m="count_if(player_ball_distance <= 5)",
        frames_within_10m="count_if(player_ball_distance <= 10)",
    )


def off_ball_movement(rows: DataFrame) -> DataFrame:
    """Compute movement and lane metrics for off-ball players on the team in possession."""
    off_ball_df = rows.filter(
        "team = last_touch AND NOT has_ball_possession AND player_name IS NOT NULL"
    )
    return _aggregate(
        off_ball_df.selectExpr("*", "abs(DOUBLE(player_y) - ball_y) AS sideways"),
        (*MATCH_COLUMNS, "team", "player_name", "player_position"),
        off_ball_frames="count(*)",
        avg_off_ball_speed_mps="avg(player_speed)",
        avg_distance_to_ball_m="avg(player_ball_distance)",
        avg_lane_offset_m="avg(sideways)",
        same_lane_frames=f"count_if(FLOAT(sideways) <= {SAME_LANE_M})",
        adjacent_lane_frames=f"count_if(FLOAT(sideways) > {SAME_LANE_M} AND FLOAT(sideways) <= {ADJACENT_LANE_M})",
    )


def preview_off_ball(movement_df: DataFrame, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Return the top rows of `off_ball_movement`, ordered by earliest match, then most off-ball frames.

    Each task computes a local top-N, and only the final rows are ranked.
    """
    sort_columns = [
        *map(F.asc_nulls_last, ("match_date", "fixture")),
        *map(F.desc_nulls_last, ("off_ball_frames", "avg_off_ball_speed_mps")),
        *map(F.asc_nulls_last, (MATCH, "team", "player_name", "player_position")),
    ]
    top_df = movement_df.orderBy(*sort_columns).limit(limit)
    return top_df.select(
        F.row_number().over(Window.orderBy(*sort_columns)).alias("preview_rank"), "*"
    )


def pitch_control(rows: DataFrame) -> DataFrame:
    """Count the grid points where each team has the nearest player, per frame.

    Uses one aggregate per team and point to avoid a cross join with the grid. A positive
    `avg_home_advantage_m` means that the home team is farther from the points on average.
    """
    squared_distances = [
        f"pow(player_x - {grid_x}D * pitch_length / 2, 2) + pow(player_y - {grid_y}D * pitch_width / 2, 2)"
        for grid_x, grid_y in product(GRID_X, GRID_Y)
    ]
    margins = {
        f"margin_{index}": " - ".join(
            f"sqrt(min(IF(team = '{team}', {squared_distance}, NULL)))"
            for team in TEAMS
        )
        for index, squared_distance in enumerate(squared_distances)
    }
    margins_df = _aggregate(rows, FRAME_COLUMNS, **margins)
    return margins_df.selectExpr(
        *FRAME_COLUMNS,
        " + ".join(f"IF({margin} < 0, 1L, 0L)" for margin in margins)
        + " AS home_controlled_cells",
        " + ".join(f"IF({margin} > 0, 1L, 0L)" for margin in margins)
        + " AS away_controlled_cells",
        f"({' + '.join(margins)}) / {len(margins)} AS avg_home_advantage_m",
    )


def overloads(rows: DataFrame) -> DataFrame:
    """Compare player counts, shape and speed per frame between the last-touch team and its opponent."""
    is_near_ball = f"player_ball_distance <= {NEAR_BALL_M}"
    in_second_ring = f"player_ball_distance > {NEAR_BALL_M} AND player_ball_distance <= {SECOND_RING_M}"
    possession_df = rows.filter(f"last_touch IN {TEAMS!r}").selectExpr(
        "*", "last_touch AS possession_team", "team = last_touch AS attacks"
    )
    return _aggregate(
        possession_df,
        (*FRAME_COLUMNS, "possession_team"),
        support_near_ball=f"count_if(attacks AND {is_near_ball})",
        support_second_ring=f"count_if(attacks AND {in_second_ring})",
        counterpress_near_ball=f"count_if(NOT attacks AND {is_near_ball})",
        defending_second_ring=f"count_if(NOT attacks AND {in_second_ring})",
        overload_delta_10m=f"count_if(attacks AND {is_near_ball}) - count_if(NOT attacks AND {is_near_ball})",
        possession_team_width_m=_extent("player_x", "attacks"),
        possession_team_depth_m=_extent("player_y", "attacks"),
        defending_team_width_m=_extent("player_x", "NOT attacks"),
        defending_team_depth_m=_extent("player_y", "NOT attacks"),
        possession_avg_speed_mps="avg(IF(attacks, player_speed, NULL))",
        defending_avg_speed_mps="avg(IF(attacks, NULL, player_speed))",
    )
