import json
from pathlib import Path

import pytest

from pitchframe import ANALYST, curate
from pitchframe.replay.single import ReplayRequest, export_replay
from pitchframe.sources.parquet import save_new
from tests.support.builders import (
    frames_at_distances,
    make_catalog,
    document,
    frames_table,
)


@pytest.fixture(scope="module")
def rows(spark, tmp_path_factory):
    """A kick after five frames of possession. The clock stalls at frame 2, and frame 6 has no home player."""
    frames = frames_at_distances([1, 1, 1, 1, 0.8, 3, 3], [9] * 7)
    frames[2]["gameClock"] = frames[1]["gameClock"]
    frames[6]["homePlayers"] = []
    curated_df = curate(
        frames_table(spark, frames),
        make_catalog(spark, {"1.json": document()}),
        ANALYST,
    )
    return save_new(curated_df, str(tmp_path_factory.mktemp("replay") / "curated"))


def test_export_writes_single_self_contained_json_file(rows, tmp_path):
    request = ReplayRequest(
        1, clock_start=0, fps=10, ball_tail=0, focus_player_name=" a. NORVEK"
    )
    export_replay(ReplayRequest(1, max_frames=1), rows, str(tmp_path))
    (file,) = Path(export_replay(request, rows, str(tmp_path))).glob("part*")
    replay = json.loads(file.read_text())
    meta, frames = replay["meta"], replay["frames"]

    assert (meta["title"], meta["match_date"], meta["ball_tail"]) == (
        "NOR - SOU",
        "2019-11-17",
        1,
    )
    assert meta["focus_label"] == "player_name= a. NORVEK"
    assert meta["zone_config"]["penalty_box_side_inset_m"] == 13.84
    assert [frame["time_s"] for frame in frames] == pytest.approx(
        [0, 0.04, 0.14, 0.24, 0.34, 0.44, 0.54]
    )
    assert replay["total_duration_s"] == frames[-1]["time_s"]
    assert [frame["reference"]["label"] for frame in frames] == ["A. Norvek"] * 6 + [
        "T. Soulith"
    ]
    assert frames[0]["ball"] == {"x": 0, "y": 0, "z": 0, "speed": 9}
    kicker = frames[4]["home"][0]
    assert (kicker["replay_key"], kicker["speed_band"]) == (
        "home::home-1",
        "walking_low_speed",
    )
    assert (kicker["has_ball_possession"], kicker["event_type"]) == (
        True,
        "pass/shot/clearance",
    )


@pytest.mark.parametrize(
    ("options", "message"),
    [
        ({"clock_start": 2, "clock_end": 1}, "ends before"),
        ({"period": 2}, "No curated frame"),
        ({"focus_opta_player_id": 99}, "Try: A. Norvek, T. Soulith"),
    ],
)
def test_invalid_request_is_rejected_with_reason(
    spark, rows, tmp_path, options, message
):
    with pytest.raises(ValueError, match=message):
        export_replay(ReplayRequest(1, **options), rows, str(tmp_path))
    assert (
        spark.read.parquet(str(tmp_path / "reports" / "rejected_replays")).count() == 1
    )
    assert not list(tmp_path.glob("documents/replay_id=*"))
