"""The input tables in a data directory, each stored as `<name>.parquet`."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pitchframe import schemas
from pitchframe.sources.metadata import MatchCatalog

# The `storage_files` folder that contains source files. All other folders contain exports.
SOURCE_FOLDER = "tracking"

TABLE_SCHEMAS = {
    "tracking_frames": schemas.FRAME_SCHEMA,
    "feed_lines": schemas.LINE_SCHEMA,
    "match_documents": schemas.DOCUMENT_SCHEMA,
    "storage_files": schemas.LISTING_SCHEMA,
    "performance_logs": schemas.LOG_SCHEMA,
    "replay_requests": schemas.REPLAY_REQUEST_SCHEMA,
    "run_requests": (
        "request_id bigint, requested_at timestamp, match_refs array<string>, teams array<string>, "
        "output_model string"
    ),
    "tagged_events": (
        "tag_id bigint, opta_match_id bigint, period int, game_clock double, team string, "
        "opta_player_id bigint, action_type string, tagged_at timestamp"
    ),
    "legacy_rows": (
        "opta_match_id bigint, team string, period int, frame_id int, game_clock float, last_touch string, "
        "opta_id bigint, player_number int, player_x float, player_y float, player_speed float, "
        "ball_x float, ball_y float"
    ),
    "threshold_profiles": (
        "profile_name string, possession_distance_m double, possession_min_frames int, closest_frame double, "
        "persist_frames int, event_rules array<struct<name:string,frame_sequence:int,"
        "start_distance_min:double,start_distance_max:double,leaving_distance:double,min_speed:double>>"
    ),
}


@dataclass(frozen=True)
class Tables:
    """Reads the input tables in a data directory with their declared schemas."""

    spark: SparkSession
    data_dir: str

    def path(self, name: str) -> str:
        return f"{str(self.data_dir).rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    @cached_property
    def frames(self) -> DataFrame:
        return self.read("tracking_frames")

    @cached_property
    def catalog(self) -> MatchCatalog:
        return MatchCatalog(self.read("match_documents"))

    @property
    def source_listing(self) -> DataFrame:
        return self.read("storage_files").filter(f"folder = '{SOURCE_FOLDER}'")

    @property
    def export_listing(self) -> DataFrame:
        return self.read("storage_files").filter(f"folder <> '{SOURCE_FOLDER}'")
