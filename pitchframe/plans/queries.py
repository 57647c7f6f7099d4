"""Curation jobs that run on the input tables in a data directory.

Jobs that write output use a new subdirectory of the session's shared directory and read their results back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchframe.functions.sql import aggregate
from pitchframe.plans import clustering
from pitchframe.plans.audit import audit
from pitchframe.plans.curation import curate, recurate
from pitchframe.plans.quality import compute_frame_quality
from pitchframe.schemas import MATCH, RAW_FRAME_KEY
from pitchframe.session import materialize, new_work_folder, small_splits
from pitchframe.settings import (
    ANALYST,
    CLUB_SETTINGS_FILE,
    LEAN,
    ROW_HELPERS_ONLY,
    Settings,
    load_settings,
)
from pitchframe.sources import discovery, runlog
from pitchframe.sources.parquet import save_new
from pitchframe.sources.tables import Tables


def curated_rows(
    spark: SparkSession, data_dir: str, settings: Settings, **options: bool
) -> DataFrame:
    """Build the fact table for all matches in a data directory. `options` are passed to `curate`."""
    tables = Tables(spark, data_dir)
    return curate(tables.frames, tables.catalog, settings, **options)


def curate_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the normalized fact table for all matches, with every helper column, in warehouse order."""
    return curated_rows(spark, data_dir, LEAN, in_order=True)


def curate_denormalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the denormalized fact table, which adds fixture, date, player name and position."""
    return curated_rows(spark, data_dir, ANALYST, in_order=True)


def curate_custom_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table with the thresholds, names and helper columns from the example club's settings file."""
    return curated_rows(
        spark, data_dir, load_settings(CLUB_SETTINGS_FILE), in_order=True
    )


def audit_curated_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the denormalized table, then count failed rows and frames per match and audit test."""
    tables = Tables(spark, data_dir)
    catalog = tables.catalog.load()
    return audit(
        save_new(
            curate(tables.frames, catalog, ANALYST), new_work_folder(spark, "curated")
        ),
        catalog,
    )


def players_near_ball(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the sorted table, then query it for players within 5 m of the ball in their attacking zones."""
    curated_df = curated_rows(spark, data_dir, ANALYST, in_order=True)
    with small_splits(spark):
        saved_df = save_new(curated_df, new_work_folder(spark, "curated"))
    return clustering.attackers_near_ball(saved_df)


def upgrade_legacy_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the legacy export to the denormalized schema. It has no ball speeds, so no events are detected."""
    tables = Tables(spark, data_dir)
    return recurate(tables.read("legacy_rows"), tables.catalog, ANALYST)


def warehouse_sort_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row offset and row group range of each cluster key value in the sorted table."""
    return clustering.build_sort_index(curated_rows(spark, data_dir, ROW_HELPERS_ONLY))


def approx_layout_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sort key prefix's cardinality. Low values suit partitioning; high values suit clustering."""
    return clustering.estimate_prefix_cardinalities(
        curated_rows(spark, data_dir, ROW_HELPERS_ONLY)
    )


def frame_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicates, gaps, clock errors and missing ball or player data per match and period."""
    return compute_frame_quality(Tables(spark, data_dir).frames)
