"""Pass networks and player centrality."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pitchframe.functions.measures import distance
from pitchframe.functions.sql import aggregate
from pitchframe.operators.pagerank import pagerank
from pitchframe.operators.runs import with_previous_run
from pitchframe.schemas import FRAMES_PER_SECOND, MATCH, PERIOD_KEY

MAX_PASS_FRAMES = 5 * FRAMES_PER_SECOND


def count_passes(spells: DataFrame) -> DataFrame:
    """Count passes per passer and receiver, inferred from consecutive possession spells of teammates."""
    passes = (
        with_previous_run(spells, PERIOD_KEY)
        .selectExpr("*", "previous.player_key AS passer", "player_key AS receiver")
        .filter("team = previous.team AND passer <> receiver")
        .filter(
            f"BIGINT(start_frame) - previous.end_frame BETWEEN 1 AND {MAX_PASS_FRAMES}"
        )
    )
    pass_length = distance("previous.end_x", "previous.end_y", "start_x", "start_y")
    return aggregate(
        passes,
        [MATCH, "team", "passer", "receiver"],
        passes="count(*)",
        avg_length_m=f"avg({pass_length})",
    )


def compute_centrality(network: DataFrame) -> DataFrame:
    """Compute each player's PageRank per match and team from the output of `count_passes`."""
    team_key = (MATCH, "team")
    edges = network.selectExpr(
        *team_key, "passer AS source", "receiver AS target", "passes AS weight"
    )
    return pagerank(edges, team_key).selectExpr(
        *team_key,
        "node AS player_key",
        "score AS centrality",
        "out_weight AS passes_made",
        "in_weight AS passes_received",
    )
