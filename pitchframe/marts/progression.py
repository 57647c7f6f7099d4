"""Ball transitions between pitch zones, and the progression value of each zone."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pitchframe.functions.sql import aggregate
from pitchframe.functions.zones import zone
from pitchframe.operators.blocks import BLOCK_KEY, stretch
from pitchframe.operators.players import select_frame_columns
from pitchframe.schemas import MATCH, PERIOD_KEY, TEAMS
from pitchframe.settings import Settings
from pitchframe.sources.metadata import MatchCatalog

LOST = "lost"
GOAL_ZONES = "att_box"
VALUE_ITERATIONS = 30


def count_zone_transitions(
    frames: DataFrame, catalog: MatchCatalog, settings: Settings = Settings()
) -> DataFrame:
    """Count each team's zone-to-zone ball transitions and turnovers between consecutive frames."""
    live_frames = select_frame_columns(
        frames, f"{stretch('frameidx')} AS block"
    ).filter(
        f"live AND ball_x IS NOT NULL AND ball_y IS NOT NULL AND last_touch IN {TEAMS!r}"
    )
    state_expr = f"struct(last_touch AS team, {zone('ball_x', 'ball_y', settings.zones, 'last_touch')} AS zone) AS state"
    states = catalog.describe(
        live_frames, settings.pitch, live_frames.select(*BLOCK_KEY)
    ).selectExpr("*", state_expr)

    # Each frame ends one step and starts the next. Grouping by step pairs consecutive frames and deduplicates them.
    endpoints_expr = "stack(2, frame_id + 1L, state, NULL, frame_id + 0L, NULL, state) AS (step, a, b)"
    steps = aggregate(
        states.selectExpr(*PERIOD_KEY, endpoints_expr),
        [*PERIOD_KEY, "step"],
        a="max(a)",
        b="max(b)",
    )
    transitions = steps.filter("a <> b").selectExpr(
        MATCH,
        "a.team",
        "a.zone AS from_zone",
        f"IF(a.team = b.team, b.zone, '{LOST}') AS to_zone",
    )
    transition_counts = aggregate(transitions, transitions.columns, moves="count(*)")
    return transition_counts.selectExpr(
        "*", f"moves / sum(moves) OVER (PARTITION BY {MATCH}, team, from_zone) AS share"
    )


def compute_zone_values(transition_counts: DataFrame) -> DataFrame:
    """Compute the probability of reaching the attacking box from each zone before losing the ball.

    Once the output of `count_zone_transitions` is summed over all matches, a team's Markov chain has one
    state per zone regardless of data volume, so value iteration runs within a single row.
    """
    totals = aggregate(
        transition_counts, ["team", "from_zone", "to_zone"], moves="sum(moves)"
    )
    endpoints = totals.selectExpr(
        "team", "stack(2, from_zone, (to_zone, moves), to_zone, NULL) AS (zone, exit)"
    )
    states = aggregate(
        endpoints.filter(f"zone <> '{LOST}'"),
        ["team", "zone"],
        state="struct(coalesce(sum(exit.moves), 0) AS moves, sort_array(collect_list(exit)) AS exits)",
    )
    chains = aggregate(
        states, ["team"], chain="map_from_entries(collect_list((zone, state)))"
    )

    def map_zone_values(value_expr: str) -> str:
        return f"transform_values(chain, (zone, s) -> IF(startswith(zone, '{GOAL_ZONES}'), 1D, {value_expr}))"

    weighted_exit_value = (
        "e.moves / s.moves * coalesce(try_element_at(worth, e.to_zone), 0)"
    )
    update_expr = map_zone_values(
        f"aggregate(s.exits, 0D, (total, e) -> total + {weighted_exit_value})"
    )
    zone_values_expr = f"aggregate(sequence(1, {VALUE_ITERATIONS}), {map_zone_values('0D')}, (worth, i) -> {update_expr})"
    return chains.selectExpr(
        "*", f"explode({zone_values_expr}) AS (ball_zone, reach_chance)"
    ).selectExpr("team", "ball_zone", "reach_chance", "chain[ball_zone].moves AS moves")
