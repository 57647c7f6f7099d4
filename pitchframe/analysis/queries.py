"""Spatial analysis queries over the input tables in a data directory.

Each query computes only the helper columns it needs, so most avoid shuffling player rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchframe.analysis import spatial
from pitchframe.analysis.publish import publish_analyses
from pitchframe.operators.players import player_rows, extract_team_lineups
from pitchframe.plans.queries import curated_rows
from pitchframe.settings import ROW_HELPERS_ONLY, WITH_POSSESSION
from pitchframe.sources.tables import Tables


def dataset_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and match id range of the curated data, as a sanity check before analysis."""
    return spatial.coverage(
        player_rows(extract_team_lineups(Tables(spark, data_dir).frames))
    )


def nearest_distance_per_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum player-to-ball distance per team and frame."""
    return spatial.nearest_distances(curated_rows(spark, data_dir, ROW_HELPERS_ONLY))


def team_shape_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's width, depth and centroid per frame bucket."""
    return spatial.team_shapes(curated_rows(spark, data_dir, ROW_HELPERS_ONLY))


def inter_team_compactness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance between the two teams' centroids per frame."""
    return spatial.compactness(curated_rows(spark, data_dir, ROW_HELPERS_ONLY))


def ball_zone_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ball occupancy and each team's support near the ball, per pitch zone."""
    return spatial.zone_occupancy(curated_rows(spark, data_dir, WITH_POSSESSION))


def player_support_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ball proximity and speed metrics per player and match."""
    return spatial.support_profiles(curated_rows(spark, data_dir, ROW_HELPERS_ONLY))


def off_ball_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's movement metrics while a teammate has the ball."""
    return spatial.off_ball_movement(curated_rows(spark, data_dir, WITH_POSSESSION))


def off_ball_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 200 rows of the off-ball analysis in display order."""
    return spatial.preview_off_ball(off_ball_support(spark, data_dir))


def pitch_control_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate pitch control per frame from which team is nearer to each of 15 grid points."""
    return spatial.pitch_control(curated_rows(spark, data_dir, ROW_HELPERS_ONLY))


def overloads_and_counterpress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the team in possession with the defending team around the ball, per frame."""
    return spatial.overloads(curated_rows(spark, data_dir, ROW_HELPERS_ONLY))
