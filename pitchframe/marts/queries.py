"""Queries that build the marts from the input tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchframe.marts import (
    movement,
    passing,
    possession,
    progression,
    tags,
    teams,
    tuning,
)
from pitchframe.session import new_work_folder
from pitchframe.sources.tables import Tables


def player_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return time deltas, distance travelled and a sprint flag for each player and frame."""
    return movement.compute_movement(Tables(spark, data_dir).frames)


def speed_band_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's time and distance per speed band for every five-minute split of live play."""
    return movement.compute_speed_band_splits(Tables(spark, data_dir).frames)


def sprint_efforts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sustained sprint with its distance, top speed and preceding recovery time."""
    return movement.sprints(Tables(spark, data_dir).frames)


def approx_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each player's speed percentiles, for setting individual speed bands."""
    return movement.estimate_speed_percentiles(Tables(spark, data_dir).frames)


def possession_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per spell in which a player stays near the ball."""
    return possession.find_possession_spells(Tables(spark, data_dir).frames)


def pressure_on_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ball carrier's distance to the nearest opponent and the number of pressing players per frame."""
    return possession.compute_pressure(Tables(spark, data_dir).frames)


def pass_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pass count and average pass length per match, passer and receiver."""
    return passing.count_passes(possession_spells(spark, data_dir))


def pass_network_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's weighted PageRank in their team's pass network."""
    return passing.compute_centrality(pass_network(spark, data_dir))


def build_team_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each club's possession, running and passing metrics per match, and return the saved table."""
    tables = Tables(spark, data_dir)
    return teams.save_team_mart(
        tables.frames, tables.catalog, new_work_folder(spark, "marts")
    )


def ball_zone_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each team's zone-to-zone ball transitions and its turnovers per zone."""
    tables = Tables(spark, data_dir)
    return progression.count_zone_transitions(tables.frames, tables.catalog)


def zone_progression_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability of reaching the attacking box from each zone before losing the ball."""
    return progression.compute_zone_values(ball_zone_transitions(spark, data_dir))


def align_tags_to_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each manually tagged action to its nearest frame, with the ball and tagged player positions."""
    tables = Tables(spark, data_dir)
    return tags.locate_tags(tables.read("tagged_events"), tables.frames)


def ranked_event_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows labelled by each threshold profile, giving precedence to the rule for the more forceful event."""
    tables = Tables(spark, data_dir)
    return tuning.label_by_profile(tables.frames, tables.read("threshold_profiles"))


def score_event_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each threshold profile's detected events against the kicks tagged from video."""
    tables = Tables(spark, data_dir)
    return tuning.score_profiles(
        tables.frames, tables.read("threshold_profiles"), tables.read("tagged_events")
    )


def sweep_possession_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each threshold profile's possession distance and run length on every match."""
    tables = Tables(spark, data_dir)
    return tuning.sweep_possession(tables.frames, tables.read("threshold_profiles"))
