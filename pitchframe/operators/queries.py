"""Standalone queries for each curation step, run on the input tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchframe.functions.measures import frame_bucket, min_split, speed_band
from pitchframe.functions.zones import zone
from pitchframe.operators import tracks
from pitchframe.operators.blocks import BLOCK_KEY, partition_by_block, stretch
from pitchframe.operators.players import (
    PLAYER_COLUMNS,
    player_rows,
    extract_team_lineups,
    deduplicate_player_rows,
)
from pitchframe.operators.rules import EventFeature, WindowFeature, PossessionFeature
from pitchframe.schemas import PERIOD_KEY, TRACK_KEY
from pitchframe.settings import KICK_EVENTS, KICK_RULE, Possession, Settings
from pitchframe.sources.tables import Tables

_ROW_KEY = (*PERIOD_KEY, "team", "frame_id", "slot")
_TRACK_ROW_KEY = (*TRACK_KEY, "frame_id", "slot")


def _read_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_team_lineups(Tables(spark, data_dir).frames)


def _compute_feature(
    spark: SparkSession, data_dir: str, feature: WindowFeature
) -> DataFrame:
    blocks = partition_by_block(_read_lineups(spark, data_dir), feature.reach)
    return tracks.compute_window_features(blocks, [feature]).select(
        *_TRACK_ROW_KEY, feature.name
    )


def flatten_player_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten nested frames to one row per player entry, preserving raw values and duplicates."""
    return player_rows(_read_lineups(spark, data_dir)).select(*PLAYER_COLUMNS)


def unique_player_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to one row per identified player and frame, the grain that the marts build on."""
    return deduplicate_player_rows(Tables(spark, data_dir).frames).select(
        *PLAYER_COLUMNS, "copies"
    )


def row_helpers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player row's frame bucket, five-minute split, distance to the ball and speed band."""
    return player_rows(_read_lineups(spark, data_dir)).selectExpr(
        *_ROW_KEY,
        f"{frame_bucket(Settings().frame_bucket_size)} AS frame_bucket",
        f"{min_split()} AS min_split",
        "player_ball_distance",
        f"{speed_band()} AS player_speed_band",
    )


def pitch_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute player and ball zones from the match's pitch dimensions and each team's direction of attack."""
    tables = Tables(spark, data_dir)
    lineups = extract_team_lineups(tables.frames).selectExpr(
        "*", f"{stretch()} AS block"
    )
    enriched_df = tables.catalog.describe(lineups, cells=lineups.select(*BLOCK_KEY))
    players_df = player_rows(
        enriched_df.selectExpr("*", f"{zone('ball_x', 'ball_y')} AS ball_zone")
    )
    return players_df.selectExpr(
        *_ROW_KEY, f"{zone('player_x', 'player_y')} AS pitch_zone", "ball_zone"
    )


def possession_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag player rows that are part of a sustained run of frames near the ball."""
    return _compute_feature(spark, data_dir, PossessionFeature(Possession()))


def release_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect passes, shots and clearances as the last close touch before the ball leaves at speed."""
    return tracks.release_events(_read_lineups(spark, data_dir), KICK_RULE)


def event_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player row's event label, forward-filled for a few frames so that it shows in a replay."""
    return _compute_feature(spark, data_dir, EventFeature(KICK_EVENTS))
