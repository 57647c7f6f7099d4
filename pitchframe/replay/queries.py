"""Replay jobs that process all replay requests in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchframe.functions.measures import frame_bucket
from pitchframe.functions.sql import with_columns
from pitchframe.operators.lookup import Lookup
from pitchframe.operators.players import select_frame_columns
from pitchframe.operators.tracks import get_combined_reach
from pitchframe.plans.curation import get_frames_per_block, curate, get_enabled_features
from pitchframe.plans.queries import curated_rows
from pitchframe.schemas import PERIOD_KEY
from pitchframe.session import new_work_folder
from pitchframe.settings import ANALYST, ROW_HELPERS_ONLY, WITH_POSSESSION, Settings
from pitchframe.sources.parquet import prune_by_keys, save_new
from pitchframe.sources.tables import Tables
