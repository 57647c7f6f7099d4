"""Team mart with one row per team and match: club name plus possession, running and passing metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pitchframe.functions.sql import aggregate, with_columns
from pitchframe.marts.movement import find_sprint_runs
from pitchframe.marts.passing import count_passes
from pitchframe.marts.possession import find_possession_spells
from pitchframe.operators.ordering import window
from pitchframe.operators.players import (
    LINEUP_KEY,
    rank_player_rows,
    extract_team_lineups,
)
from pitchframe.schemas import FRAMES_PER_SECOND, MATCH
from pitchframe.sources.metadata import MatchCatalog
from pitchframe.sources.parquet import replace_table

TABLE_NAME = "team_matches"

_TEAM_KEY = [MATCH, "team"]


def save_team_mart(
    frames: DataFrame, catalog: MatchCatalog, output_dir: str
) -> DataFrame:
    """Overwrite the `team_matches` table in `output_dir` and return the saved table."""
    return replace_table(team_matches(frames, catalog), output_dir, TABLE_NAME)


def team_matches(frames: DataFrame, catalog: MatchCatalog) -> DataFrame:
    """Return metrics for both teams of every match in `frames`. Duplicate frames count once.

    `match_no` numbers a club's rows by date, nulls first, and `possession_share_so_far` is the running average
    of its possession share. Both are null, as are `club` and `opponent`, unless the fixture names two clubs.
    """
    sprints = aggregate(find_sprint_runs(frames), _TEAM_KEY, sprints="count(*)")
    passes = aggregate(
        count_passes(find_possession_spells(frames)), _TEAM_KEY, passes="sum(passes)"
    )
    team_stats = (
        _possession_and_distance(frames)
        .join(sprints, _TEAM_KEY, "left")
        .join(passes, _TEAM_KEY, "left")
    )

    # Rows with a null club are unrelated, so partition them by match to keep them out of a single window partition.
    club_window = window(
        ["club", f"IF(club IS NULL, {MATCH}, NULL)"],
        ["match_date NULLS FIRST", *_TEAM_KEY],
    )
    share_expr = f"try_divide(possession_frames, sum(possession_frames) OVER (PARTITION BY {MATCH}))"
    running_avg_share = (
        f"avg(possession_share) OVER ({club_window} ROWS UNBOUNDED PRECEDING)"
    )
    return with_columns(
        _with_clubs(team_stats, catalog), possession_share=share_expr
    ).selectExpr(
        *_TEAM_KEY,
        "club",
        "opponent",
        "match_date",
        f"IF(club IS NULL, NULL, BIGINT(row_number() OVER ({club_window}))) AS match_no",
        "possession_frames",
        "possession_share",
        f"IF(club IS NULL, NULL, {running_avg_share}) AS possession_share_so_far",
        "distance_m",
        "coalesce(sprints, 0) AS sprints",
        "coalesce(passes, 0) AS passes",
    )


def _possession_and_distance(frames: DataFrame) -> DataFrame:
    """Compute team totals, pre-aggregating lineups before the shuffle. Dividing by the slot 0 count corrects for duplicates."""
    lineups = aggregate(
        rank_player_rows(extract_team_lineups(frames)),
        LINEUP_KEY,
        has_ball="bool_or(live AND last_touch = team)",
        speeds="sum(IF(counts, player_speed, NULL)) / count_if(slot = 0)",
    )
    distance_expr = f"coalesce(sum(speeds), 0) / {FRAMES_PER_SECOND}"
    return aggregate(
        lineups,
        _TEAM_KEY,
        possession_frames="count_if(has_ball)",
        distance_m=distance_expr,
    )


def _with_clubs(team_stats: DataFrame, catalog: MatchCatalog) -> DataFrame:
    names_expr = "transform(split(fixture, ' - '), name -> trim(name)) AS names"
    clubs_expr = "IF(array_size(names) = 2 AND NOT array_contains(names, ''), names, NULL) AS clubs"
    fixtures = (
        catalog.matches()
        .selectExpr(MATCH, "match_date", names_expr)
        .selectExpr(MATCH, "match_date", clubs_expr)
    )
    joined = team_stats.join(fixtures, MATCH, "left")
    return with_columns(
        joined, club="clubs[INT(team = 'away')]", opponent="clubs[INT(team = 'home')]"
    )
