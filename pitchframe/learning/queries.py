"""Model training jobs over the input tables in a data directory.

Each job saves its model to `model_dir`, which defaults to a new directory under the session's shared directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchframe.learning import shapes
from pitchframe.learning.actions import ACTION_CLASSIFIER, build_kick_features
from pitchframe.learning.lines import LINE_CLASSIFIER, build_player_features
from pitchframe.schemas import MATCH
from pitchframe.session import materialize, new_work_folder
from pitchframe.sources.parquet import save_new
from pitchframe.sources.tables import Tables


def cluster_team_shapes(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute each team's shape per live frame and assign it to one of six clusters."""
    shapes_df = materialize(shapes.compute_team_shapes(Tables(spark, data_dir).frames))
    centroids_df = save_new(
        shapes.fit_centroids(shapes_df),
        model_dir or new_work_folder(spark, "shape-centres"),
    )
    return shapes.assign_shape_clusters(shapes_df, centroids_df)


def learn_action_types(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train a classifier on ball trajectories and predict the action type of each tagged kick."""
    tables = Tables(spark, data_dir)
    features_df = build_kick_features(tables.read("tagged_events"), tables.frames)
    predictions_df = ACTION_CLASSIFIER.learn(
        features_df, model_dir or new_work_folder(spark, "action-model")
    )
    return predictions_df.select(
        "tag_id", MATCH, "action_type", "held_out", "predicted_type"
    )


def learn_player_lines(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train a classifier on movement and predict each player's line per match, including unlabelled players."""
    tables = Tables(spark, data_dir)
    features_df = build_player_features(tables.frames, tables.catalog)
    predictions_df = LINE_CLASSIFIER.learn(
        features_df, model_dir or new_work_folder(spark, "line-model")
    )
    return predictions_df.select(
        MATCH,
        "team",
        "opta_player_id",
        "frames",
        "listed_line",
        "held_out",
        "predicted_line",
    )
