"""Tests for the team mart, using small synthetic seasons with hand-calculated expected values."""

from pytest import approx

from pitchframe.marts.teams import save_team_mart, team_matches
from tests.support.builders import (
    make_catalog,
    collect_column,
    document,
    frame,
    frames_table,
    player,
)


def frames_with_last_touch(*teams: str | None) -> list[dict]:
    return [frame(index, lastTouch=team) for index, team in enumerate(teams)]


def test_club_metrics_accumulate_by_date_across_home_and_away_matches(spark):
    documents = {
        "1.json": document(description="NOR - SOU", day=20),
        "2.json": document(description="WES  -  NOR", day=10),
        "3.json": document(description="NOR - nor", year=None),
        "4.json": document(description="NOR - SOU - WES"),
    }
    frames_by_match = {
        1: frames_with_last_touch("home", "home", "home", "away", "HOME"),
        2: frames_with_last_touch("home", "home", "home", "away")
        + [frame(9, lastTouch="away", live=False)],
        3: frames_with_last_touch(None),
        4: frames_with_last_touch("home"),
        5: frames_with_last_touch("away"),
    }
    mart_df = team_matches(
        frames_table(spark, frames_by_match), make_catalog(spark, documents)
    )
    columns = (
        "club",
        "opponent",
        "match_no",
        "possession_frames",
        "possession_share",
        "possession_share_so_far",
    )
    assert mart_df.orderBy("opta_match_id", "team").select(*columns).collect() == [
        ("SOU", "NOR", 1, 1, 0.25, 0.25),
        ("NOR", "SOU", 3, 3, 0.75, 0.5),
        ("NOR", "WES", 2, 1, 0.25, 0.25),
        ("WES", "NOR", 1, 3, 0.75, 0.75),
        ("nor", "NOR", 1, 0, None, None),
        ("NOR", "nor", 1, 0, None, None),
        (None, None, None, 0, 0.0, None),
        (None, None, None, 1, 1.0, None),
        (None, None, None, 1, 1.0, None),
        (None, None, None, 0, 0.0, None),
    ]


def test_deduplicates_frames_and_player_entries(spark):
    """One player sprints with the ball for five frames, and then a teammate has it for five."""
    sprinting = [
        frame(index, [player("h1", speed=8.0), player("h1", speed=50.0)], [])
        for index in range(5)
    ]
    receiving = [frame(index, [player("h2", speed=2.0)], []) for index in range(10, 15)]
    mart_df = team_matches(
        frames_table(spark, sprinting * 3 + receiving), make_catalog(spark)
    )
    away, home = (
        mart_df.orderBy("team")
        .select("possession_frames", "distance_m", "sprints", "passes")
        .collect()
    )
    assert (tuple(away), tuple(home)) == ((0, 0.0, 0, 0), (10, approx(2.0), 1, 1))


def test_rerun_overwrites_table(spark, tmp_path):
    save_team_mart(
        frames_table(spark, {1: [frame(0)]}), make_catalog(spark), str(tmp_path)
    )
    saved_df = save_team_mart(
        frames_table(spark, {2: [frame(0)]}), make_catalog(spark), str(tmp_path)
    )
    assert collect_column(saved_df, "opta_match_id") == [2, 2]
