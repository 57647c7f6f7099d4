"""Tests that sorted curation shuffles large inputs as memory-efficient, lossless bundles."""

import pytest

from pitchframe.crosscheck import SqlStatements
from pitchframe.operators.bundles import from_bundles, to_bundles
from pitchframe.plans import queries
from tests.support.builders import table, write_tables
from tests.support.compare import assert_equals_sql, assert_same_rows, is_sorted
from tests.support.limits import lowered
from tests.support.plans import get_shuffle_columns

LINEUP_SCHEMA = "part int, opta_ids array<string>, player_ids array<string>, numbers array<int>, speeds array<double>"
FORCE_BUNDLING = {"operators.blocks.MOST_LOOSE_LINEUPS": 0}


@pytest.mark.parametrize("batch_rows", ["7", "10000"])
def test_bundle_round_trip_preserves_lineups(spark, set_conf, batch_rows):
    set_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows})
    # Spark's hash skips nulls, so several of these arrays cause hash collisions.
    id_arrays = [
        None,
        [],
        [None],
        [None, None],
        [""],
        ["a"],
        ["a", None],
        [None, "a"],
        ["a", "b"],
        ["b", "a"],
    ]
    rows = [
        (part, opta_ids, player_ids, numbers, speeds)
        for part in (None, 1)
        for opta_ids in id_arrays
        for player_ids in id_arrays
        for numbers in (None, [], [7, None])
        for speeds in (None, [], [], [-0.0, None, float("nan"), 0.1 + 0.2])
    ]
    lineups_df = table(spark, rows, LINEUP_SCHEMA)
    assert_same_rows(
        from_bundles(to_bundles(lineups_df, ["part"]), ["part"]), lineups_df
    )


def test_lineups_with_same_players_share_bundle_regardless_of_row_order(spark):
    lineups_df = spark.range(600, numPartitions=1).selectExpr(
        "id % 2 AS part",
        "array('1') opta_ids",
        "array(STRING(id % 3)) player_ids",
        "array(7) numbers",
        "id",
    )
    assert [
        len(bundle.id) for bundle in to_bundles(lineups_df, ["part"]).collect()
    ] == [100] * 6


@pytest.fixture(scope="module")
def full_match_dir(spark, tmp_path_factory) -> str:
    """Write 90 minutes of tracking frames for 22 players with synthetic ids."""
    data_dir = write_tables(
        tmp_path_factory.mktemp("full_match"), {"match_documents": []}, only_these=True
    )
    team_sql = """transform(sequence(1, 11), n -> struct(
        STRING(81000000 + n) AS optaid, lpad(STRING(n), 36, 'x') AS playerid, n AS number,
        array(id % 5000 / 100D, n, 0) AS xyz, id % 900 / 100D AS speed))"""
    spark.range(135_000).selectExpr(
        "1L AS opta_match_id",
        "1 AS period",
        "INT(id) AS frameidx",
        f"{team_sql} AS homeplayers",
        f"{team_sql} AS awayplayers",
    ).write.parquet(f"{data_dir}/tracking_frames.parquet")
    return data_dir


@pytest.fixture
def ids_shuffled_by(spark, full_match_dir, monkeypatch):
    """Count the provider ids a query shuffles, out of the 2,970,000 in the full match."""
    df_class = type(spark.range(0))
    shuffle_inputs = []
    original_repartition = df_class.repartitionById

    def repartition_spy(df, *args):
        shuffle_inputs.append(df)
        return original_repartition(df, *args)

    def count_shuffled_ids(query) -> int:
        query(spark, full_match_dir)
        (df,) = shuffle_inputs
        return df.selectExpr("sum(size(player_ids))").first()[0]

    monkeypatch.setattr(df_class, "repartitionById", repartition_spy)
    return count_shuffled_ids


def assert_correct_when_bundled(spark, data_dir, query, settings, limits):
    with lowered(spark, limits | FORCE_BUNDLING):
        df = query(spark, data_dir)
        assert (
            sum(
                bool(columns & {"positions", "player_x"})
                for columns in get_shuffle_columns(spark, lambda: df)
            )
            == 1
        )
        assert_equals_sql(df, SqlStatements().compose(query.__name__), data_dir)
        assert is_sorted(df.collect(), settings.sort_columns)


def test_normalized_curation_does_not_shuffle_ids_per_frame(ids_shuffled_by):
    assert 22 <= ids_shuffled_by(queries.curate_normalized) < 10_000


def test_custom_settings_curation_does_not_shuffle_ids_per_frame(ids_shuffled_by):
    assert 22 <= ids_shuffled_by(queries.curate_custom_settings) < 10_000
