"""Publish all spatial analyses as tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from pitchframe.analysis import spatial
from pitchframe.plans.curation import with_possession
from pitchframe.settings import Settings
from pitchframe.sources.parquet import replace_table

ANALYSES = {
    "dataset_coverage": spatial.coverage,
    "nearest_distance_per_team": spatial.nearest_distances,
    "team_shape_by_bucket": spatial.team_shapes,
    "inter_team_compactness": spatial.compactness,
    "ball_zone_occupancy": spatial.zone_occupancy,
    "player_support_profile": spatial.support_profiles,
    "off_ball_support": spatial.off_ball_movement,
    "pitch_control_grid": spatial.pitch_control,
    "overloads_and_counterpress": spatial.overloads,
}

POSSESSION_ANALYSES = ("ball_zone_occupancy", "off_ball_support")
REQUIRED_HELPER_COLUMNS = {"ball_zone", "frame_bucket", "player_ball_distance"}

# Run analyses concurrently so that one job's straggler tasks don't leave the cluster idle.
CONCURRENT_JOBS = 4


def publish_analyses(
    curated_df: DataFrame, output_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Write each analysis to `<output_dir>/table_name=<name>`, overwriting previous results.

    `curated_df` should be read from storage, since each analysis scans it for the few columns it needs.
    If it lacks possession data, that is computed from `settings` for the analyses that require it.
    Returns each table's name and the row count read back after writing.
    """
    if missing := REQUIRED_HELPER_COLUMNS - settings.helpers:
        raise ValueError(
            f"The analyses need {sorted(missing)}. Switch these on and curate again."
        )
    possession_df = with_possession(curated_df, settings.possession)

    @inheritable_thread_target(curated_df.sparkSession)
    def publish_table(name: str) -> DataFrame:
        saved_df = replace_table(
            ANALYSES[name](
                possession_df if name in POSSESSION_ANALYSES else curated_df
            ),
            output_dir,
            name,
        )
        return saved_df.selectExpr(f"'{name}' AS table_name", "count(*) AS row_count")

    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        return reduce(DataFrame.union, pool.map(publish_table, ANALYSES))
