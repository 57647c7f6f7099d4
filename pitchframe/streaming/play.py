"""Possession and event detection on a `frame_stream` whose frames may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchframe.functions.measures import frame_bucket
from pitchframe.functions.sql import with_columns
from pitchframe.marts.possession import (
    find_near_ball_frames,
    merge_near_ball_spans,
    filter_possession_runs,
)
from pitchframe.operators.frame_sets import among_frames
from pitchframe.operators.players import identified_player_rows, extract_team_lineups
from pitchframe.operators.rules import is_touch
from pitchframe.operators.runs import split_at_blocks
from pitchframe.operators.tracks import release_events
from pitchframe.schemas import MATCH, PERIOD_KEY, TRACK_KEY
from pitchframe.session import materialize
from pitchframe.settings import KICK_RULE, EventRule, EventRules, Possession
from pitchframe.sources.parquet import PartitionedTable, prune_by_keys
from pitchframe.streaming.job import StreamJob

# Runs and events are sparse, so a single file can cover this many frames.
FRAMES_PER_FILE = 10_000_000

# Frames per bucket in the history table (about three minutes).
HISTORY_FRAMES = 5_000

# A batch with more frame buckets than this is hash-partitioned into this many shared partitions.
SHARED_PARTITIONS = 32

_TRACK_KEY_SCHEMA = f"{MATCH} bigint, period int, team string, player_key string"


def _candidate_partitions(bucket_expr: str) -> tuple[str, str]:
    """Return SQL expressions for the dedicated and shared partitions that may hold a period's frame bucket."""
    dedicated_expr = f"concat_ws('_', {', '.join(PERIOD_KEY)}, {bucket_expr})"
    return (
        dedicated_expr,
        f"pmod(xxhash64({dedicated_expr}), {SHARED_PARTITIONS}) || '_shared'",
    )


class LiveSpells(StreamJob):
    """Maintains all runs of near-ball frames, including those still too short to be a possession spell.

    Each batch merges its near-ball frames into the existing runs for their matches. A late frame that
    fills a gap merges the adjacent runs, and a frame already covered by a run has no effect.
    """

    def __init__(
        self, spark: SparkSession, folder: str, possession: Possession = Possession()
    ) -> None:
        super().__init__(spark, folder)
        endpoints_schema = "start_frame int, end_frame int, start_x double, start_y double, end_x double, end_y double"
        self._possession = possession
        self._runs = PartitionedTable(
            spark, f"{folder}/runs", f"{_TRACK_KEY_SCHEMA}, {endpoints_schema}"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        near_ball_df = materialize(find_near_ball_frames(batch_df, self._possession))
        existing_df = split_at_blocks(self._runs.read_partitions_of(near_ball_df))
        runs_df = merge_near_ball_spans(near_ball_df.unionByName(existing_df))
        self._runs.replace_partitions(
            self._runs.gathered(runs_df, f"start_frame div {FRAMES_PER_FILE}")
        )

    def read(self) -> DataFrame:
        return filter_possession_runs(self._runs.read(), self._possession)


class LiveReleases(StreamJob):
    """Appends each touch-and-release event once all frames from touch to release have arrived.

    Player-to-ball distances are stored in a narrow history table, partitioned by match, period and frame bucket.
    Each batch reads only the buckets around its frames to find the touches that those frames could confirm.
    A backlog of many matches is hashed into a few shared partitions to avoid the overhead of a small file per bucket.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rule: EventRule = KICK_RULE
    ) -> None:
        super().__init__(spark, folder)
        (self._rule,) = EventRules((rule,)).ranked()
        history_schema = f"{_TRACK_KEY_SCHEMA}, frame_id int, player_ball_distance float, ball_speed float, cell string"
        event_schema = f"{_TRACK_KEY_SCHEMA}, frame_id int, release_frame_id int, release_ball_speed float"
        self._history = PartitionedTable(
            spark, f"{folder}/history", history_schema, "cell"
        )
        self._events = PartitionedTable(spark, f"{folder}/events", event_schema)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        join_keys = [*TRACK_KEY, "frame_id"]
        self._remember(batch_df)

        window_frames = self._rule.frame_sequence
        history_df = self._history_around(batch_df, window_frames)
        affected_frames_df = batch_df.selectExpr(
            *PERIOD_KEY,
            f"explode(sequence(frameidx - {window_frames}L, frameidx)) AS frame_id",
        )
        candidates_df = among_frames(
            history_df.filter(is_touch(self._rule)), affected_frames_df, PERIOD_KEY
        )
        required_frames_df = candidates_df.selectExpr(
            *TRACK_KEY,
            f"explode(sequence(frame_id, frame_id + {window_frames}L)) AS frame_id",
        )
        tracks_df = materialize(
            among_frames(history_df, required_frames_df, TRACK_KEY).distinct()
        )

        events_df = release_events(tracks_df, self._rule).drop("player_ball_distance")
        new_events_df = events_df.join(
            self._events.read_partitions_of(tracks_df), join_keys, "left_anti"
        )
        self._events.append(
            self._events.gathered(new_events_df, f"frame_id div {FRAMES_PER_FILE}")
        )

    def read(self) -> DataFrame:
        return self._events.read()

    def _remember(self, batch_df: DataFrame) -> None:
        dedicated_expr, shared_expr = _candidate_partitions(
            frame_bucket(HISTORY_FRAMES, "frameidx")
        )
        is_backlog = (
            batch_df.selectExpr(dedicated_expr).distinct().count() > SHARED_PARTITIONS
        )
        lineups_df = extract_team_lineups(
            with_columns(batch_df, cell=shared_expr if is_backlog else dedicated_expr)
        )
        repartitioned_df = self._history.gathered(
            lineups_df, None if is_backlog else "cell"
        )
        measure_exprs = "player_ball_distance", "FLOAT(ball_speed) AS ball_speed"
        history_df = identified_player_rows(repartitioned_df).selectExpr(
            *TRACK_KEY, "frame_id", *measure_exprs, "cell"
        )
        self._history.append(history_df.sortWithinPartitions("cell", *PERIOD_KEY))

    def _history_around(self, batch_df: DataFrame, window_frames: int) -> DataFrame:
        """Read all history within `window_frames` of the batch's frames. The result may include extra rows."""
        first_bucket, last_bucket = (
            frame_bucket(HISTORY_FRAMES, f"frameidx {sign} {window_frames}L")
            for sign in "-+"
        )
        buckets_df = materialize(
            batch_df.selectExpr(
                *PERIOD_KEY,
                f"explode(sequence({first_bucket}, {last_bucket})) AS stretch",
            ).distinct()
        )
        partitions_df = buckets_df.selectExpr(
            f"explode(array({', '.join(_candidate_partitions('stretch'))})) AS cell"
        )
        return prune_by_keys(
            self._history.read_partitions_of(partitions_df), buckets_df, PERIOD_KEY
        ).drop("cell")
