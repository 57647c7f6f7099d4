"""Window features over player tracks: sustained possession and release events.

A row's *k-th successor* is the k-th next row of its track, provided that it is exactly k frames
later. As in gaps-and-islands, this holds if and only if frame number minus row number is the same
for both rows. That difference is stored in the `lane` column. In a window partitioned by `lane`,
finding the first matching successor takes a single `lead`, however many frames a rule spans.

Throughout this module, `window` is a SQL window specification string.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar, Protocol

from pitchframe.functions.measures import is_near_ball
from pitchframe.functions.sql import float_literal, text_literal
from pitchframe.operators.blocks import WindowBounds
from pitchframe.settings import EventRule, EventRules, Possession


@dataclass(frozen=True)
class ProximityFilter:
    """Selects a player's rows within a distance range of the ball, and for `frames` frames afterwards."""

    nearest: float
    farthest: float
    frames: int = 0

    def covers(self) -> str:
        return f"player_ball_distance BETWEEN {float_literal(self.nearest)} AND {float_literal(self.farthest)}"


class WindowFeature(Protocol):
    """A column computed in two window passes. All features share the same two passes.

    The column defaults to `unmarked` on rows that none of the filters in `watches` selects.
    """

    name: str
    unmarked: ClassVar[str]
    needs_lanes: ClassVar[bool]

    @property
    def reach(self) -> WindowBounds: ...

    @property
    def watches(self) -> list[ProximityFilter]: ...

    def first_pass(self, window: str) -> dict[str, str]: ...

    def second_pass(self, window: str) -> dict[str, str]: ...


def is_touch(rule: EventRule) -> str:
    """Build a predicate that checks whether the player's distance to the ball is in the rule's start range."""
    return ProximityFilter(rule.start_distance_min, rule.start_distance_max).covers()


def value_at_next_release(value: str, rule: EventRule, window: str) -> str:
    """Build an expression for `value` at the first successor that meets the rule's release distance and speed."""
    is_beyond_reach = f"player_ball_distance >= {float_literal(rule.leaving_distance)}"
    return _next_value_where(
        value,
        f"{is_beyond_reach} AND FLOAT(ball_speed) >= {float_literal(rule.min_speed)}",
        window,
    )


def is_rule_triggered(rule: EventRule, window: str) -> str:
    """Build a predicate for a touch released within `frame_sequence` frames and no later than the next touch."""
    max_release_frame = f"least(frame_id + {rule.frame_sequence}L, {_next_value_where('frame_id', is_touch(rule), window)})"
    return f"{is_touch(rule)} AND {value_at_next_release('frame_id', rule, window)} <= {max_release_frame}"


@dataclass(frozen=True)
class PossessionFeature:
    """Flags every row in a run of at least `min_frames` consecutive frames near the ball."""

    possession: Possession
    name: str = "has_ball_possession"
    unmarked: ClassVar[str] = "false"
    needs_lanes: ClassVar[bool] = False

    @property
    def reach(self) -> WindowBounds:
        context_frames = max(self.possession.min_frames - 1, 0)
        return WindowBounds(context_frames, context_frames)

    @property
    def watches(self) -> list[ProximityFilter]:
        return [ProximityFilter(0, self.possession.distance_m)]

    def first_pass(self, window: str) -> dict[str, str]:
        if not self.reach.span:
            return {}
        near_ball_frame = (
            f"IF({is_near_ball(self.possession.distance_m)}, BIGINT(frame_id), NULL)"
        )
        return {
            f"{self.name}_starts": f"NOT lag({near_ball_frame}) OVER ({window}) <=> frame_id - 1L",
            f"{self.name}_ends": f"NOT lead({near_ball_frame}) OVER ({window}) <=> frame_id + 1L",
        }

    def second_pass(self, window: str) -> dict[str, str]:
        is_close = f"({is_near_ball(self.possession.distance_m)}) IS TRUE"
        if not self.reach.span:
            return {self.name: is_close}
        run_start = _last_value_where("frame_id", f"{self.name}_starts", window)
        run_end = f"IF({self.name}_ends, frame_id, {_next_value_where('frame_id', f'{self.name}_ends', window)})"
        return {
            self.name: f"{is_close} AND {run_end} - {run_start} >= {self.reach.ahead}"
        }


@dataclass(frozen=True)
class EventFeature:
    """Labels a row with the highest-priority rule it triggers, or else forward-fills a recent event's label.

    The first pass stores the label triggered by the row itself, if any, in the column named by `own`.
    """

    events: EventRules
    name: str = "event_type"
    unmarked: ClassVar[str] = "STRING(NULL)"
    needs_lanes: ClassVar[bool] = True

    @property
    def own(self) -> str:
        return f"{self.name}_own"

    @property
    def reach(self) -> WindowBounds:
        lookaheads = [rule.frame_sequence for rule in self.events.ranked()]
        return (
            WindowBounds(max(self.events.persist_frames - 1, 0), max(lookaheads))
            if lookaheads
            else WindowBounds()
        )

    @property
    def watches(self) -> list[ProximityFilter]:
        frames = max(self.reach.back, self.reach.ahead)
        return [
            ProximityFilter(rule.start_distance_min, rule.start_distance_max, frames)
            for rule in self.events.ranked()
        ]

    def first_pass(self, window: str) -> dict[str, str]:
        cases = " ".join(
            f"WHEN {is_rule_triggered(rule, window)} THEN {text_literal(rule.name)}"
            for rule in self.events.ranked()
        )
        return {self.own: f"CASE {cases} END" if cases else self.unmarked}

    def second_pass(self, window: str) -> dict[str, str]:
        if not self.reach.back:
            return {self.name: self.own}
        is_event = f"{self.own} IS NOT NULL"
        event_age = (
            f"BIGINT(frame_id) - {_last_value_where('frame_id', is_event, window)}"
        )
        return {
            self.name: f"IF({event_age} <= {self.reach.back}, {_last_value_where(self.own, is_event, window)}, NULL)"
        }


def _next_value_where(value: str, condition: str, window: str) -> str:
    """Build an expression for `value` at the first following row that matches `condition`."""
    return f"lead(IF({condition}, {value}, NULL)) IGNORE NULLS OVER ({window})"


def _last_value_where(value: str, condition: str, window: str) -> str:
    """Build an expression for `value` at the last row matching `condition`, up to and including the current row."""
    return f"last(IF({condition}, {value}, NULL)) IGNORE NULLS OVER ({window} ROWS UNBOUNDED PRECEDING)"
