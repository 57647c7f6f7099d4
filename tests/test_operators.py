"""Tests for the generic operators against plain Python references, with groups split into many segments."""

from itertools import accumulate, groupby
from random import Random
from types import SimpleNamespace

import pytest
from pitchframe.operators.lookup import Lookup
from pitchframe.operators.ordering import (
    number_rows,
    rank_rows,
    with_preceding_sum,
    with_previous,
)
from pitchframe.operators.runs import merge_spans, split_at_blocks
from pitchframe.session import CHECKPOINT_DIR, new_work_folder, get_shared_folder
from tests.support.builders import collect_column, table

pytestmark = pytest.mark.usefixtures("as_if_large")

VALUES = [Random(seed).randrange(10) for seed in range(200)]


@pytest.fixture
def rows(spark):
    """Create a DataFrame with one large group and one single-row group."""
    large_group = [
        ("long", index, value, index // 30 * 2) for index, value in enumerate(VALUES)
    ]
    return table(
        spark,
        [*large_group, ("lone", 999, 5, 0)],
        "key string, place int, value bigint, segment int",
    )


def test_with_preceding_sum(rows):
    result_df = with_preceding_sum(rows, ["key"], ["place"], "value", "total")
    assert collect_column(result_df, "total", "place") == [
        0,
        *accumulate(VALUES[:-1]),
        0,
    ]


def test_with_previous(rows):
    result_df = with_previous(rows, ["key"], ["place"], ["value"]).selectExpr(
        "place", "previous.value"
    )
    assert collect_column(result_df, "value", "place") == [None, *VALUES[:-1], None]


def test_number_rows(rows):
    assert collect_column(
        number_rows(rows.drop("segment"), ["place"], "number"), "number", "place"
    ) == list(range(1, 202))


def test_rank_rows_leaves_gaps_after_ties(rows):
    expected = [1 + sum(other > value for other in VALUES) for value in VALUES]
    assert collect_column(
        rank_rows(rows, ["-value"], "rank", ["key"]), "rank", "place"
    ) == [*expected, 1]


def test_overlapping_spans_merge_into_maximal_runs(spark):
    spans = [
        (7 * index - 300, 7 * index - 300 + 2 * value)
        for index, value in enumerate(VALUES)
    ]
    frame_ids = sorted(
        {frame for start, end in spans for frame in range(start, end + 1)}
    )
    runs = [
        [frame for _, frame in run]
        for _, run in groupby(enumerate(frame_ids), lambda pair: pair[1] - pair[0])
    ]
    spans_df = table(spark, spans, "start_frame int, end_frame int").selectExpr(
        "*", "1L AS opta_match_id", "1 AS period", "'home' AS team", "'p' AS player_key"
    )
    actual = (
        merge_spans(split_at_blocks(spans_df), {})
        .select("start_frame", "end_frame")
        .collect()
    )
    assert sorted(actual) == [(run[0], run[-1]) for run in runs]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_broadcast_and_shuffle_joins_return_same_rows(spark, rows, how, capsys):
    large_lookup = Lookup.measure(
        table(spark, [("long", "x" * 1000)], "key string, note string")
    )
    assert large_lookup.size_bytes > 1000
    shuffle_join_df = large_lookup.join_spread(rows, ["key"], "place % 5", how)
    shuffle_join_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
    expected_df = rows.join(large_lookup.table, "key", how)
    for joined_df in (
        shuffle_join_df,
        Lookup(large_lookup.table, 0).join_spread(rows, ["key"], "place % 5", how),
    ):
        assert (
            joined_df.select(*expected_df.columns).orderBy("place").collect()
            == expected_df.orderBy("place").collect()
        )


def test_work_folder_is_under_shared_folder(spark):
    assert new_work_folder(spark, "job").startswith(
        spark.conf.get(CHECKPOINT_DIR) + "/job-"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_must_be_configured_on_cluster(master):
    stub_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_shared_folder(stub_session)
