"""Tests for per-task input, partition and shuffle sizes, which determine whether a large job spills."""

import json

import pytest
from pitchframe.functions.sql import aggregate
from pitchframe.operators.blocks import WindowBounds, partition_by_range, plan_ranges
from pitchframe.operators.hundredths import from_hundredths, to_hundredths
from pitchframe.plans import queries as plans
from tests.support.plans import get_shuffle_columns

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.mark.parametrize("sparse_blocks", [1_000, 4_000])
def test_skewed_match_is_split_across_range_partitions(
    spark, monkeypatch, sparse_blocks
):
    monkeypatch.setattr("pitchframe.operators.blocks.SMALLEST_RANGE_LINEUPS", 1)
    monkeypatch.setattr("pitchframe.operators.blocks.LINEUPS_PER_TASK", 2_000)
    sparse_df = spark.range(sparse_blocks).selectExpr(
        "id + 2 AS opta_match_id", "0 AS frame_id"
    )
    dense_df = spark.range(20_000).selectExpr("1L", "INT(id)")
    df = sparse_df.union(dense_df).selectExpr(
        "*", "1 AS period", "'home' AS team", "array(array(1D)) AS positions"
    )
    partitioned_df = partition_by_range(
        df, WindowBounds(), 500, plan_ranges(df, 500)
    ).rows
    partition_sizes = [
        size for _, size in partitioned_df.groupBy("part").count().collect()
    ]
    assert sum(partition_sizes) == 20_000 + sparse_blocks
    assert max(partition_sizes) <= 2_000 + 125 + 500


@pytest.fixture
def splits_when_saving(spark, set_conf, monkeypatch) -> list[str]:
    """Record the input split size at each write of player rows, in a session configured with large splits."""
    set_conf({MAX_PARTITION_BYTES_KEY: "1g"})
    dataframe_cls = type(spark.range(0))
    split_sizes = []
    original_write = dataframe_cls.write.fget

    def spy_on_write(df):
        if "player_x" in df.columns:
            split_sizes.append(spark.conf.get(MAX_PARTITION_BYTES_KEY))
        return original_write(df)

    monkeypatch.setattr(dataframe_cls, "write", property(spy_on_write))
    return split_sizes


def test_selective_read_table_is_written_with_small_input_splits(
    spark, season_dir, splits_when_saving
):
    plans.players_near_ball(spark, season_dir)
    assert splits_when_saving == [str(16 * 1024**2)]
    assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == "1g"


@pytest.fixture
def shuffled_lineup(spark, season_dir):
    """Return a function that gets the columns of a query's single lineup shuffle."""

    def get_lineup_columns(query) -> set[str]:
        (columns,) = [
            names
            for names in get_shuffle_columns(spark, lambda: query(spark, season_dir))
            if "positions" in names
        ]
        return columns

    return get_lineup_columns


def test_denormalized_curation_shuffles_measures_as_hundredths(shuffled_lineup):
    assert {"positions_in_hundredths", "speeds_in_hundredths"} <= shuffled_lineup(
        plans.curate_denormalized
    )


def test_two_decimal_values_round_trip_as_hundredths(spark):
    df = spark.range(-32_767, 32_768).selectExpr("DOUBLE(id || 'e-2') AS written")
    encoded_df = to_hundredths(
        df.selectExpr(
            "*", "array(array(written, 1, 0)) positions", "array(written) speeds"
        )
    )
    assert encoded_df.filter("positions IS NOT NULL OR speeds IS NOT NULL").isEmpty()
    is_restored = "positions = array(array(written, 1, 0)) AND speeds = array(written)"
    assert from_hundredths(encoded_df).filter(is_restored).count() == 65_535


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_arrays_not_representable_as_hundredths_round_trip_losslessly(
    spark, set_conf, ansi
):
    set_conf({"spark.sql.ansi.enabled": ansi})
    edge_values = [
        None,
        -0.0,
        0.001,
        0.1 + 0.2,
        327.68,
        -327.69,
        1.7e308,
        5e-324,
        float("inf"),
        float("nan"),
    ]
    valid = [1.07, -12.42, 0.0]
    arrays = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0, 4.0],
        valid,
        *[[1.0, value, 0.0] for value in edge_values],
    ]
    rows = [([valid, values], values) for values in arrays] + [
        (None, valid),
        ([], valid),
        ([[1.0] * 2, [2.0] * 4], []),
    ]
    lineups_df = spark.createDataFrame(
        rows, "positions array<array<double>>, speeds array<double>"
    )
    assert repr(
        [tuple(row) for row in from_hundredths(to_hundredths(lineups_df)).collect()]
    ) == repr(rows)


def test_normalized_curation_shuffles_measures_as_hundredths(shuffled_lineup):
    assert {"positions_in_hundredths", "speeds_in_hundredths"} <= shuffled_lineup(
        plans.curate_normalized
    )


def test_curation_with_custom_settings_shuffles_measures_as_hundredths(shuffled_lineup):
    assert {"positions_in_hundredths", "speeds_in_hundredths"} <= shuffled_lineup(
        plans.curate_custom_settings
    )
