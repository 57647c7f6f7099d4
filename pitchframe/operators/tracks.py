"""Apply the possession and event rules to all players, block by block.

The rules only apply to *candidates*: players who are near the ball or recently were. Only candidate
entries, a small fraction of the total, go through the window functions as individual rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame

from pitchframe.functions.measures import is_near_ball
from pitchframe.functions.sql import text_literal, with_columns
from pitchframe.operators.blocks import (
    BLOCK_KEY,
    PartitionedBlocks,
    WindowBounds,
    partition_by_block,
    track_order,
)
from pitchframe.operators.players import ALL_SLOTS, is_packed, player_rows
from pitchframe.operators.rules import (
    EventFeature,
    WindowFeature,
    ProximityFilter,
    value_at_next_release,
    is_rule_triggered,
)
from pitchframe.schemas import TRACK_KEY
from pitchframe.settings import EventRule, EventRules

# A section is the part of a track that lies in one block.
_SECTION_PARTITION = f"PARTITION BY {', '.join(BLOCK_KEY)}, part, team, player_key"
LANE_PARTITION = f"{_SECTION_PARTITION}, lane"
LANE_WINDOW = f"{LANE_PARTITION} ORDER BY frame_id"

# Each player hashes to one of 64 bits. Collisions are harmless, as they only add extra candidates.
_PLAYER_BITMASK = "shiftleft(1L, hash(player_key))"
_IS_IN_WATCHLIST = f"(watchlist <> 0 AND watchlist & {_PLAYER_BITMASK} <> 0)"


def get_combined_reach(features: Sequence[WindowFeature]) -> WindowBounds:
    return reduce(or_, (feature.reach for feature in features), WindowBounds())


def section_window(df: DataFrame) -> str:
    return f"{_SECTION_PARTITION} ORDER BY {', '.join(track_order(df))}"


def with_lanes(df: DataFrame) -> DataFrame:
    """Add `lane`, the gaps-and-islands group key, to block-partitioned player rows."""
    return df.selectExpr(
        "*", f"BIGINT(frame_id) - row_number() OVER ({section_window(df)}) AS lane"
    )


def select_candidate_rows(
    blocks: PartitionedBlocks, filters: Sequence[ProximityFilter]
) -> DataFrame:
    """Return a superset of the player rows selected by the proximity filters."""
    if not is_packed(blocks.rows):
        return blocks.rows
    return player_rows(
        _with_watchlist(blocks.rows, filters).filter("watchlist <> 0")
    ).filter(_IS_IN_WATCHLIST)


def compute_window_features(
    blocks: PartitionedBlocks,
    features: Sequence[WindowFeature],
    enrich: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return all player rows with the feature columns added, excluding block overlap rows.

    Each lineup stays nested on the row of its first entry while the windows are evaluated. Its
    non-candidate entries are exploded only afterwards. `enrich` may add columns that are constant
    within a lineup; it runs before that explode, so it processes far fewer rows.
    """
    if not get_combined_reach(features).span:
        return _add_window_features(
            PartitionedBlocks(enrich(blocks.rows)).player_rows, features
        )
    if not is_packed(blocks.rows):
        return enrich(_add_window_features(blocks.rows, features))

    lineups = _with_watchlist(
        blocks.rows,
        [proximity for feature in features for proximity in feature.watches],
    )
    window_input_df = player_rows(lineups, keep_lists=True).filter(
        f"slot = 0 OR {_IS_IN_WATCHLIST}"
    )
    features_df = _add_window_features(window_input_df, features).selectExpr(
        *lineups.columns, "slot AS carrier", *[feature.name for feature in features]
    )
    players_df = player_rows(
        enrich(features_df), slots=f"IF(carrier = 0, {ALL_SLOTS}, array(carrier))"
    )
    return with_columns(
        players_df.filter(f"slot = carrier OR NOT {_IS_IN_WATCHLIST}"),
        **{
            feature.name: f"IF(slot = carrier, {feature.name}, {feature.unmarked})"
            for feature in features
        },
    )


def release_events(lineups: DataFrame, rule: EventRule) -> DataFrame:
    """Return each last touch before the ball leaves a player at speed, with the release frame and ball speed."""
    feature = EventFeature(EventRules((rule,)))
    (rule,) = feature.events.ranked()
    candidates_df = select_candidate_rows(
        partition_by_block(lineups, feature.reach), feature.watches
    )
    flagged_df = with_lanes(candidates_df).selectExpr(
        *TRACK_KEY,
        *track_order(candidates_df),
        "player_ball_distance",
        f"{value_at_next_release('frame_id', rule, LANE_WINDOW)} AS release_frame_id",
        f"{value_at_next_release('FLOAT(ball_speed)', rule, LANE_WINDOW)} AS release_ball_speed",
        f"NOT borrowed AND {is_rule_triggered(rule, LANE_WINDOW)} AS is_event",
    )
    return flagged_df.filter("is_event").drop("is_event")


def label_rows_by_profile(
    lineups: DataFrame, profiles: Mapping[str, EventRules]
) -> DataFrame:
    """Return one row per profile and labeled player row. All profiles share one pass over the frames."""
    features = [
        EventFeature(events, f"label_{index}")
        for index, events in enumerate(profiles.values())
    ]
    blocks = partition_by_block(lineups, get_combined_reach(features))
    candidates_df = select_candidate_rows(
        blocks, [proximity for feature in features for proximity in feature.watches]
    )
    stack_args = ", ".join(
        f"{text_literal(name)}, {feature.name}, {feature.own} IS NOT NULL"
        for name, feature in zip(profiles, features)
    )
    id_columns = (*TRACK_KEY, "opta_player_id", "frame_id", "slot")
    return (
        _add_window_features(candidates_df, features)
        .selectExpr(
            *id_columns,
            f"stack({len(features)}, {stack_args}) AS (profile_name, event_type, is_trigger)",
        )
        .filter("event_type IS NOT NULL")
        .select("profile_name", *id_columns, "event_type", "is_trigger")
    )


def _add_window_features(df: DataFrame, features: Sequence[WindowFeature]) -> DataFrame:
    """Add the feature columns to block-partitioned player rows, then drop the overlap (`borrowed`) rows."""
    window = section_window(df)
    if any(feature.needs_lanes and feature.reach.span for feature in features):
        df, window = with_lanes(df), LANE_WINDOW
    df = with_columns(
        df,
        **{
            name: sql
            for feature in features
            for name, sql in feature.first_pass(window).items()
        },
    )
    df = with_columns(
        df,
        **{
            name: sql
            for feature in features
            for name, sql in feature.second_pass(window).items()
        },
    )
    return df.filter("NOT borrowed") if get_combined_reach(features).span else df


def _with_watchlist(
    lineups: DataFrame, filters: Sequence[ProximityFilter]
) -> DataFrame:
    """Add `watchlist`, a bitmask of the candidate players in each lineup.

    The bits of entries near the ball are ORed into the first entry of the same and following lineups.
    """
    team_window = (
        f"PARTITION BY {', '.join(BLOCK_KEY)}, part, team ORDER BY BIGINT(frame_id)"
    )
    predicates_by_lookback = {
        lookback: " OR ".join(
            dict.fromkeys(
                proximity.covers()
                for proximity in filters
                if proximity.frames == lookback
            )
        )
        for lookback in sorted({proximity.frames for proximity in filters})
    }
    bitmask_exprs = [
        f"bit_or(IF({predicate}, {_PLAYER_BITMASK}, 0)) OVER ({team_window} RANGE {lookback} PRECEDING)"
        for lookback, predicate in predicates_by_lookback.items()
    ]
    return (
        player_rows(lineups, keep_lists=True)
        .filter(
            f"slot = 0 OR {is_near_ball(max((proximity.farthest for proximity in filters), default=0))}"
        )
        .selectExpr(
            *lineups.columns,
            "slot",
            f"{' | '.join(bitmask_exprs) or '0L'} AS watchlist",
        )
        .filter("slot = 0")
        .drop("slot")
    )
