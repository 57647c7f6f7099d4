"""Tests for job shuffles and output when match metadata and replay windows are too large to broadcast."""

import gzip
import json

import pyarrow.parquet as pq
import pytest

from pitchframe import ANALYST, curate
from pitchframe.analysis.spatial import pitch_control
from pitchframe.plans import queries as plans
from pitchframe.replay import queries as replay
from pitchframe.settings import ROW_HELPERS_ONLY
from pitchframe.sources.parquet import save_new
from pitchframe.sources.tables import Tables
from tests.support.builders import table
from tests.support.compare import assert_same_rows, is_sorted
from tests.support.plans import count_player_row_shuffles, get_shuffle_columns


@pytest.fixture
def season(spark, season_dir) -> Tables:
    return Tables(spark, season_dir)


@pytest.fixture
def row_shuffles(spark, season_dir):
    return lambda query: count_player_row_shuffles(
        spark, lambda: query(spark, season_dir)
    )


@pytest.fixture
def no_broadcasts(season_dir, monkeypatch) -> None:
    """Disable metadata broadcasts, even for the recorded matches, and split frames across several range partitions."""
    monkeypatch.setattr("pitchframe.operators.lookup.Lookup.is_small", False)
    monkeypatch.setattr("pitchframe.operators.blocks.SMALLEST_RANGE_LINEUPS", 1)


def test_unsorted_curation_shuffles_lineups_once(spark, season):
    shuffles = get_shuffle_columns(
        spark, lambda: curate(season.frames, season.catalog, ANALYST)
    )
    assert sum("positions" in columns for columns in shuffles) == 1


@pytest.mark.parametrize("in_order", [False, True])
def test_curation_partition_count_scales_with_frame_count(
    season, set_conf, monkeypatch, in_order
):
    set_conf({"spark.sql.shuffle.partitions": "2"})
    expected_df = curate(season.frames, season.catalog, ANALYST)
    monkeypatch.setattr("pitchframe.operators.blocks.SMALLEST_RANGE_LINEUPS", 1)
    monkeypatch.setattr("pitchframe.operators.blocks.LINEUPS_PER_TASK", 600)
    curated_df = curate(season.frames, season.catalog, ANALYST, in_order=in_order)
    assert curated_df.rdd.getNumPartitions() == 6
    assert not in_order or is_sorted(curated_df.collect(), ANALYST.sort_columns)
    assert_same_rows(curated_df, expected_df)


def test_selective_read_shuffles_no_player_rows(row_shuffles):
    assert row_shuffles(plans.players_near_ball) == 0


def test_denormalized_curation_shuffles_no_player_rows(row_shuffles):
    assert row_shuffles(plans.curate_denormalized) == 0


@pytest.mark.parametrize("is_loaded", [False, True])
def test_filtered_catalog_preserves_metadata_for_selected_matches(season, is_loaded):
    full_catalog = season.catalog.load() if is_loaded else season.catalog
    filtered_catalog = full_catalog.covering(season.frames)
    assert filtered_catalog.lookup.is_small and not full_catalog.lookup.is_small
    assert_same_rows(
        filtered_catalog.matches(), full_catalog.matches().filter("opta_match_id <= 6")
    )
    assert_same_rows(
        filtered_catalog.players(), full_catalog.players().filter("opta_match_id <= 6")
    )


def test_normalized_curation_shuffles_no_player_rows(row_shuffles):
    assert row_shuffles(plans.curate_normalized) == 0


def test_curation_with_custom_settings_shuffles_no_player_rows(row_shuffles):
    assert row_shuffles(plans.curate_custom_settings) == 0


def test_selective_read_shuffles_no_player_rows_without_broadcasts(
    no_broadcasts, row_shuffles
):
    assert row_shuffles(plans.players_near_ball) == 0


@pytest.mark.parametrize(
    "settings", [ANALYST, ROW_HELPERS_ONLY], ids=["rules", "no_rules"]
)
@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_sorted_curation_keeps_rows_and_order_without_broadcasts(
    spark, season, request, set_conf, settings, adaptive
):
    expected = curate(season.frames, season.catalog, settings, in_order=True).collect()
    request.getfixturevalue("no_broadcasts")
    set_conf({"spark.sql.adaptive.enabled": adaptive})
    curated_df = curate(season.frames, season.catalog, settings, in_order=True)
    shuffles = get_shuffle_columns(spark, lambda: curated_df)
    assert sum(bool(columns & {"positions", "player_x"}) for columns in shuffles) == 1
    assert curated_df.collect() == expected


def test_metadata_join_does_not_reshuffle_blocks(
    spark, season, no_broadcasts, set_conf, monkeypatch
):
    cores = spark.sparkContext.defaultParallelism
    set_conf(
        {
            "spark.sql.shuffle.partitions": str(2 * cores + 5),
            "spark.sql.autoBroadcastJoinThreshold": "10m",
        }
    )
    monkeypatch.setattr(
        "pitchframe.operators.blocks.LINEUPS_PER_TASK", 3600 // (cores + 1)
    )
    shuffles = get_shuffle_columns(
        spark, lambda: curate(season.frames, season.catalog, ANALYST)
    )
    assert sum("positions" in columns for columns in shuffles) == 1


def test_pitch_control_shuffles_distances_once(spark, season, tmp_path):
    curated_df = save_new(
        curate(season.frames, season.catalog, ANALYST), f"{tmp_path}/curated"
    )
    assert len(get_shuffle_columns(spark, lambda: pitch_control(curated_df))) == 1


def test_normalized_curation_shuffles_no_player_rows_without_broadcasts(
    no_broadcasts, row_shuffles
):
    assert row_shuffles(plans.curate_normalized) == 0


@pytest.fixture
def assert_replays_in_place(spark, season_dir, request):
    """Assert that, without broadcasts, a replay job returns the same rows and shuffles unexploded player data once."""

    def check(query) -> None:
        expected_df = query(spark, season_dir)
        request.getfixturevalue("no_broadcasts")
        shuffles = get_shuffle_columns(spark, lambda: query(spark, season_dir))
        assert (
            sum(bool(columns & {"positions", "player_id"}) for columns in shuffles) == 1
        )
        assert not expected_df.isEmpty()
        assert_same_rows(query(spark, season_dir), expected_df)

    return check


def test_curation_with_custom_settings_shuffles_no_player_rows_without_broadcasts(
    no_broadcasts, row_shuffles
):
    assert row_shuffles(plans.curate_custom_settings) == 0
