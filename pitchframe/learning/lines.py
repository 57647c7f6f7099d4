"""Classify a player's positional line from their movement and position relative to their team."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pitchframe.functions.sql import aggregate, with_columns
from pitchframe.learning.classifier import Classifier
from pitchframe.operators.ordering import window
from pitchframe.operators.players import LINEUP_KEY, deduplicate_player_rows
from pitchframe.schemas import MATCH
from pitchframe.sources.metadata import MatchCatalog

# The listed positions that belong to each line.
LINE_POSITIONS = {
    "midfield": ("CDM", "CM", "CAM", "LM", "RM"),
    "goalkeeper": ("GK",),
    "defence": ("CB", "LB", "RB"),
    "attack": ("LW", "RW", "ST"),
}

MIN_FRAMES = 25

_FEATURES = {
    "advance_in_team": "avg(advance - team_advance)",
    "rank_in_team": "avg(rank)",
    "lead_over_rearmost": "avg(advance - rearmost)",
    "lag_behind_foremost": "avg(foremost - advance)",
    "width_in_team": "abs(avg(player_y - team_y))",
    "mean_advance": "avg(advance)",
    "mean_speed": "avg(player_speed)",
}

LINE_CLASSIFIER = Classifier(
    tuple(LINE_POSITIONS), tuple(_FEATURES), "listed_line", "predicted_line"
)


def build_player_features(frames_df: DataFrame, catalog: MatchCatalog) -> DataFrame:
    """Build features and the `listed_line` label per match, team and player with at least `MIN_FRAMES` frames."""
    team_window = window(LINEUP_KEY, ["advance"])
    unbounded_window = (
        f"{team_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    players_df = deduplicate_player_rows(frames_df).filter(
        "player_x IS NOT NULL AND player_y IS NOT NULL"
    )
    positions_df = with_columns(
        with_columns(players_df, advance="IF(team = 'away', -player_x, player_x)"),
        rank=f"(rank() OVER ({team_window}) - 0.5D) / count(*) OVER ({unbounded_window})",
        team_advance=f"avg(advance) OVER ({unbounded_window})",
        team_y=f"avg(player_y) OVER ({unbounded_window})",
        rearmost=f"min(advance) OVER ({unbounded_window})",
        foremost=f"max(advance) OVER ({unbounded_window})",
    )
    # Cast to FLOAT to mask rounding differences caused by nondeterministic summation order.
    features_df = aggregate(
        positions_df.filter("opta_player_id IS NOT NULL"),
        [MATCH, "team", "opta_player_id"],
        frames="count(*)",
        **{name: f"FLOAT({sql})" for name, sql in _FEATURES.items()},
    )
    cases = " ".join(
        f"WHEN '{position}' THEN '{line}'"
        for line in LINE_POSITIONS
        for position in LINE_POSITIONS[line]
    )
    labels_df = catalog.players().selectExpr(
        MATCH, "opta_player_id", f"CASE player_position {cases} END AS listed_line"
    )
    return features_df.filter(f"frames >= {MIN_FRAMES}").join(
        labels_df, [MATCH, "opta_player_id"], "left"
    )
