"""Base class and file sources for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from pitchframe.schemas import FRAME_SCHEMA, LINE_SCHEMA, LOG_SCHEMA
from pitchframe.sources.feeds import split_lines

FILES_PER_BATCH = 1000


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in `folder`, which must be on shared storage.

    Spark replays the last micro-batch after a failure, so `process` must be idempotent.
    Jobs do not use watermarks, so late data is never dropped.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations whose output is passed to `process`."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the output tables with one micro-batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current output."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query with a trigger interval such as '10 seconds', or `availableNow` by default."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        return writer.foreachBatch(self.process).start(
            checkpointLocation=f"{self.folder}/checkpoint"
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last checkpoint, then stop."""
        self.start(stream_df).awaitTermination()


def _stream_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    return spark.readStream.option("maxFilesPerTrigger", files_per_batch)


def frame_stream(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream raw frames for any number of matches from Parquet files."""
    return _stream_reader(spark, files_per_batch).schema(FRAME_SCHEMA).parquet(folder)


def line_stream(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream individual feed lines, with their file names and line numbers, from Parquet files."""
    return _stream_reader(spark, files_per_batch).schema(LINE_SCHEMA).parquet(folder)


def feed_file_stream(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream lines from complete JSON Lines match files as they land in `folder`."""
    return split_lines(
        _stream_reader(spark, files_per_batch).text(
            folder, pathGlobFilter="*.{jsonl,ndjson}"
        )
    )


def log_stream(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream records as they are appended to a performance log."""
    reader = _stream_reader(spark, files_per_batch).schema(LOG_SCHEMA)
    return reader.options(
        recursiveFileLookup=True, timeZone="UTC", mode="FAILFAST"
    ).json(folder)
