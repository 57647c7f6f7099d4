"""File and metadata queries over the input tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchframe.settings import Settings
from pitchframe.sources import discovery
from pitchframe.sources.tables import Tables


def discover_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the matches that have a source file, even a corrupt one, in processing order."""
    return discovery.find_matches(Tables(spark, data_dir).source_listing)


def validate_parquet_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every Parquet file in storage, flagging those that are empty, truncated or corrupt."""
    return discovery.check_parquet_files(Tables(spark, data_dir).read("storage_files"))


def resolve_match_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selected source for each match and the reason it was chosen."""
    return discovery.choose_sources(Tables(spark, data_dir).source_listing).drop(
        "layout", "modified_at"
    )


def resolve_curated_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the files to scan in each export directory so that no match is double-counted."""
    return discovery.choose_export_files(
        Tables(spark, data_dir).export_listing, Settings().output_name
    )


def match_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pitch size, fixture and date of every match that has a metadata document."""
    return Tables(spark, data_dir).catalog.matches()


def player_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, position and team of every player listed in a match's metadata document."""
    return Tables(spark, data_dir).catalog.players()
