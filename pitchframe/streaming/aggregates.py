"""Streaming aggregations that deduplicate and aggregate in Spark's state store, then upsert changed rows.

Duplicates can arrive at any time, so the state retains one small key for every frame or record seen.
State is stored on disk in RocksDB, where each micro-batch accesses only its own keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pitchframe.functions.sql import aggregate, with_columns
from pitchframe.monitoring.costs import TOTAL_SECONDS
from pitchframe.operators.players import player_rows, extract_team_lineups
from pitchframe.schemas import LOG_FIELDS, MATCH, RAW_FRAME_KEY
from pitchframe.session import materialize, session_options
from pitchframe.sources.parquet import PartitionedTable
from pitchframe.streaming.job import StreamJob

SHAPE_WINDOW_MS = 20_000
_WEEK_MS = 7 * 24 * 3600 * 1000

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class _RunningAggregate(StreamJob):
    """Upserts the latest totals of the groups that changed in each micro-batch, so writes are idempotent.

    `file_by` is a SQL expression that splits each partition of the output table into files.
    """

    output_mode = "update"

    schema: str
    keys: Sequence[str]
    partition_by: str
    file_by: str

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._table = PartitionedTable(
            spark, f"{folder}/table", self.schema, self.partition_by
        )

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        with session_options(self.spark, _ROCKSDB_STATE_CONF):
            return super().start(stream_df, trigger_interval)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.upsert(materialize(batch_df), self.keys, self.file_by)

    def read(self) -> DataFrame:
        return self._table.read()


class LiveTeamShape(_RunningAggregate):
    """Aggregates each team's width, depth, centroid and last-touch frames over tumbling wall-clock windows."""

    schema = (
        f"{MATCH} bigint, window_start_ms bigint, team string, frames bigint, last_touch_frames bigint, "
        "width_m double, depth_m double, centroid_x_m double, centroid_y_m double"
    )
    keys = (MATCH, "window_start_ms", "team")
    partition_by = MATCH
    file_by = f"window_start_ms div {_WEEK_MS}"

    def __init__(
        self, spark: SparkSession, folder: str, window_ms: int = SHAPE_WINDOW_MS
    ) -> None:
        super().__init__(spark, folder)
        self._window_ms = window_ms

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        lineups_df = extract_team_lineups(
            stream_df.filter("wallclock IS NOT NULL").dropDuplicates(
                list(RAW_FRAME_KEY)
            )
        )
        return aggregate(
            player_rows(
                with_columns(
                    lineups_df,
                    window_start_ms=f"wall_clock - pmod(wall_clock, {self._window_ms:d})",
                )
            ),
            self.keys,
            frames="count_if(slot = 0)",
            last_touch_frames="count_if(slot = 0 AND last_touch = team)",
            width_m="max(player_x) - min(player_x)",
            depth_m="max(player_y) - min(player_y)",
            centroid_x_m="avg(player_x)",
            centroid_y_m="avg(player_y)",
        )


class LiveTaskCosts(_RunningAggregate):
    """Aggregates runtime metrics per task and UTC day from the performance log stream."""

    schema = (
        "log_date date, task string, executions bigint, total_seconds double, max_seconds double, "
        "rows_handled bigint, month date"
    )
    keys = ("log_date", "task")
    partition_by = file_by = "month"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # A record can contain a very long list of matches, so deduplicate on its hash to keep the state small.
        hash_inputs = ", ".join(
            f"unix_micros({name})" if dtype == "timestamp" else name
            for name, dtype in LOG_FIELDS.items()
        )
        records_df = with_columns(
            stream_df,
            digest=f"unhex(sha2(to_json(struct({hash_inputs})), 256))",
            log_date="date_from_unix_date(INT(floor(unix_seconds(logged_at_utc) / 86400)))",
        )
        return aggregate(
            records_df.dropDuplicates(["digest"]),
            self.keys,
            executions="count(*)",
            total_seconds=TOTAL_SECONDS,
            max_seconds="max(duration_seconds)",
            rows_handled="coalesce(sum(rows), 0)",
            month="trunc(log_date, 'month')",
        )

    def read(self) -> DataFrame:
        return super().read().drop("month")
