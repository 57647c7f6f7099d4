"""Streaming ingestion of JSON Lines feeds, as whole match files or individual lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchframe.functions.file_names import feed_match_id
from pitchframe.functions.measures import frame_bucket
from pitchframe.functions.sql import aggregate, with_columns
from pitchframe.operators.lookup import Lookup
from pitchframe.plans.processed import ProcessedMatches
from pitchframe.schemas import (
    BAD_LINE_SCHEMA,
    FRAME_FIELDS,
    FRAME_PAYLOAD,
    MATCH,
    to_ddl,
)
from pitchframe.session import materialize
from pitchframe.settings import ANALYST, Settings
from pitchframe.sources.feeds import (
    bad_lines,
    good_frames,
    lines_of,
    parse_lines,
    placed_lines,
    preferred_feed_files,
)
from pitchframe.sources.metadata import MatchCatalog
from pitchframe.sources.parquet import PartitionedTable
from pitchframe.streaming.job import StreamJob

# Frames per partition (about an hour). An upsert rewrites only the partitions affected by a batch.
SPAN_FRAMES = 100_000


class _FeedJob(StreamJob):
    """Quarantines invalid lines in a table partitioned by batch ID, so a retry overwrites its own partition."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = f"{BAD_LINE_SCHEMA}, batch_id bigint"
        self.quarantine = PartitionedTable(
            spark, f"{folder}/quarantine", schema, "batch_id"
        )

    def _set_aside(self, parsed_df: DataFrame, batch_id: int) -> None:
        self.quarantine.replace_partitions(
            bad_lines(parsed_df).withColumn("batch_id", F.lit(batch_id))
        )


class LiveMatchFiles(_FeedJob):
    """Curates each match file from a `feed_file_stream`, unless a higher-priority one was already ingested."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        catalog: MatchCatalog,
        settings: Settings = ANALYST,
    ) -> None:
        super().__init__(spark, folder)
        self._catalog = catalog.load()
        self._matches = ProcessedMatches(spark, f"{folder}/processed", settings)
        used_files_schema = f"{MATCH} bigint, file_name string, batch_id bigint"
        self._used = PartitionedTable(spark, f"{folder}/used_files", used_files_schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(f"{feed_match_id()} IS NOT NULL")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        lines_df = parse_lines(placed_lines(batch_df))
        incoming_df = materialize(preferred_feed_files(lines_df))
        ingested_df = (
            self._used.read_partitions_of(incoming_df)
            .filter(F.col("batch_id") < batch_id)
            .select("file_name")
        )
        preferred_df = preferred_feed_files(
            incoming_df.select("file_name").union(ingested_df)
        )
        new_files = Lookup.measure(
            preferred_df.join(ingested_df, "file_name", "left_anti")
        )
        if new_files.is_empty:
            return
        parsed_df = lines_of(lines_df, new_files)
        self._set_aside(parsed_df, batch_id)
        self._matches.save(
            good_frames(parsed_df), self._catalog, delivered=new_files.table
        )
        self._used.replace_partitions(
            new_files.table.withColumn("batch_id", F.lit(batch_id))
        )

    def read(self) -> DataFrame:
        return self._matches.table.read()


class LiveFrames(_FeedJob):
    """Upserts the latest version of each frame from a `line_stream` and counts its `versions`."""

    _KEY = ("file_name", "period", "frameidx")

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = f"file_name string, line_no bigint, versions bigint, {to_ddl(FRAME_FIELDS)}, batch_id bigint, part string"
        self._frames = PartitionedTable(spark, f"{folder}/frames", schema, "part")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        partition_expr = (
            f"url_encode(file_name) || '-' || {frame_bucket(SPAN_FRAMES, 'frameidx')}"
        )
        parsed_df = parse_lines(batch_df)
        self._set_aside(parsed_df, batch_id)
        incoming_df = with_columns(
            good_frames(parsed_df).drop(MATCH),
            versions="1L",
            batch_id="BIGINT(NULL)",
            part=partition_expr,
        )
        merged_df = aggregate(
            incoming_df.unionByName(self._frames.read_partitions_of(incoming_df)),
            ["part", *self._KEY],
            latest=f"max_by(struct(line_no, {', '.join(FRAME_PAYLOAD)}), line_no)",
            # Avoid double-counting on retry: a stored row with this batch ID already includes the batch's lines.
            versions=f"coalesce(max(IF(batch_id = {batch_id}, versions, NULL)), sum(versions))",
        )
        output_df = merged_df.selectExpr(
            "* EXCEPT (latest)", "latest.*", f"{batch_id}L AS batch_id"
        )
        self._frames.replace_partitions(self._frames.gathered(output_df))

    def read(self) -> DataFrame:
        return self._frames.read().select(
            *self._KEY, "line_no", "versions", *FRAME_PAYLOAD
        )
