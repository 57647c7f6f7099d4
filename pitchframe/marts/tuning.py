"""Evaluate possession and event thresholds across all matches for parameter tuning."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from pitchframe.functions.sql import aggregate, float_literal, text_literal
from pitchframe.marts.tags import get_tagged_kicks
from pitchframe.operators.blocks import WindowBounds, partition_by_block
from pitchframe.operators.players import extract_team_lineups
from pitchframe.operators.rules import ProximityFilter
from pitchframe.operators.tracks import (
    LANE_PARTITION,
    label_rows_by_profile,
    select_candidate_rows,
    with_lanes,
)
from pitchframe.schemas import FRAME_KEY, MATCH, PERIOD_KEY
from pitchframe.session import materialize, materialize_with_metric
from pitchframe.settings import EventRule, EventRules, Possession, apply_overrides

# Maximum number of profiles evaluated in a single pass over the frames.
PROFILES_PER_PASS = 16

# A detection matches a tagged kick if they are at most this many frames apart.
MATCH_TOLERANCE_FRAMES = 12


@dataclass(frozen=True)
class ThresholdProfile:
    """A named set of thresholds."""

    name: str
    possession: Possession = Possession()
    events: EventRules = EventRules()

    @classmethod
    def from_row(cls, row: Row) -> ThresholdProfile:
        """Build a profile from a row of the profiles table, using defaults for null values."""
        overrides = row.asDict(recursive=True)
        rules = tuple(
            apply_overrides(EventRule(""), rule)
            for rule in overrides["event_rules"] or ()
        )
        possession = {
            "distance_m": overrides["possession_distance_m"],
            "min_frames": overrides["possession_min_frames"],
        }
        return cls(
            overrides["profile_name"],
            apply_overrides(Possession(), possession),
            apply_overrides(EventRules(rules), overrides),
        )


def label_by_profile(frames: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return one row per profile and player row labelled by that profile's event rules."""
    return _apply_profiles(
        profiles,
        lambda batch: label_rows_by_profile(
            extract_team_lineups(frames), {p.name: p.events for p in batch}
        ),
    )


def score_profiles(
    frames: DataFrame, profiles: DataFrame, tags: DataFrame
) -> DataFrame:
    """Compute precision and recall of each profile's detections against kicks tagged from video."""
    player_keys = [*PERIOD_KEY, "team", "opta_player_id"]
    triggers = label_by_profile(frames, profiles).filter(
        "is_trigger AND opta_player_id IS NOT NULL"
    )
    detections = materialize(
        triggers.select("profile_name", *player_keys, "frame_id").distinct()
    )
    tagged_kicks = get_tagged_kicks(
        tags.filter("team IS NOT NULL AND opta_player_id IS NOT NULL"), frames
    )
    kicks, kick_count = materialize_with_metric(
        aggregate(tagged_kicks, [*player_keys, "frame_id"], tags="count(*)"),
        F.sum("tags"),
    )

    tolerance_expr = f"explode(sequence(frame_id - {MATCH_TOLERANCE_FRAMES}L, frame_id + {MATCH_TOLERANCE_FRAMES}L)) AS frame_id"
    exploded_kicks = kicks.selectExpr(
        *player_keys, "tags", "frame_id AS kick_frame", tolerance_expr
    )
    pairs = detections.join(exploded_kicks, [*player_keys, "frame_id"], "left")
    scored_detections = aggregate(
        pairs, detections.columns, agrees="count(kick_frame) > 0"
    )
    precision = aggregate(
        scored_detections,
        ["profile_name"],
        detections="count(*)",
        confirmed="count_if(agrees)",
    )
    recall = aggregate(
        pairs.drop("frame_id").distinct(), ["profile_name"], found="sum(tags)"
    )
    counts = profiles.select("profile_name").join(
        precision.join(recall, "profile_name"), "profile_name", "left"
    )
    return counts.fillna(0).selectExpr(
        "* EXCEPT (found)",
        f"{kick_count or 0}L AS kicks",
        "found",
        "try_divide(confirmed, detections) AS precision_share",
        "try_divide(found, kicks) AS recall_share",
    )


def sweep_possession(frames: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute possession counts and plausibility metrics per profile and match."""
    return _apply_profiles(profiles, lambda batch: _sweep(frames, batch))


def _apply_profiles(
    profiles: DataFrame,
    evaluate_batch: Callable[[Sequence[ThresholdProfile]], DataFrame],
) -> DataFrame:
    """Evaluate profiles in batches. As config, they are inlined in the query plan, not joined to the frames."""
    batches = list(
        batched(
            map(ThresholdProfile.from_row, profiles.toLocalIterator()),
            PROFILES_PER_PASS,
        )
    )
    return (
        reduce(DataFrame.union, map(evaluate_batch, batches))
        if batches
        else evaluate_batch([ThresholdProfile("")]).limit(0)
    )


def _sweep(frames: DataFrame, profiles: Sequence[ThresholdProfile]) -> DataFrame:
    overlap = max(1, *(profile.possession.min_frames - 1 for profile in profiles))
    widest_filter = ProximityFilter(
        0, max(profile.possession.distance_m for profile in profiles)
    )
    profile_literals = ", ".join(
        f"{text_literal(p.name)}, {float_literal(p.possession.distance_m)}, {p.possession.min_frames}"
        for p in profiles
    )
    profiles_expr = f"stack({len(profiles)}, {profile_literals}) AS (profile_name, distance_m, min_frames)"
    lane_window = f"{LANE_PARTITION}, profile_name"
    run_window = f"{LANE_PARTITION}, profile_name, run"
    possession_rows = (
        with_lanes(
            select_candidate_rows(
                partition_by_block(
                    extract_team_lineups(frames), WindowBounds(overlap, overlap)
                ),
                [widest_filter],
            )
        )
        .selectExpr("*", profiles_expr)
        .filter("player_ball_distance <= distance_m")
        .selectExpr(
            "*",
            f"BIGINT(frame_id) - row_number() OVER ({lane_window} ORDER BY frame_id) AS run",
        )
        .selectExpr(
            "*",
            f"count(*) OVER ({run_window}) AS run_rows",
            f"min(frame_id) OVER ({run_window}) AS run_start",
        )
        .filter("run_rows >= min_frames AND NOT borrowed")
    )
    count_exprs = {
        "possession_rows": "count(*)",
        "runs": "count_if(frame_id = run_start)",
        "agreeing_rows": "count_if(team = last_touch)",
        "contested_frames": "BIGINT(bool_or(team = 'home') AND bool_or(team = 'away'))",
    }
    frame_counts = aggregate(
        possession_rows, ["profile_name", *FRAME_KEY, "block"], **count_exprs
    )
    match_profiles = frames.select(MATCH).distinct().selectExpr(MATCH, profiles_expr)
    return aggregate(
        frame_counts.unionByName(match_profiles, allowMissingColumns=True),
        ["profile_name", MATCH],
        **{name: f"coalesce(sum({name}), 0)" for name in count_exprs},
    )
