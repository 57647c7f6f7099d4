"""Grain, referential integrity and value checks on the curated table, to run before building marts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pitchframe.functions.sql import aggregate, with_columns
from pitchframe.operators.blocks import stretch
from pitchframe.operators.players import player_key
from pitchframe.schemas import FRAME_KEY, MATCH, PERIOD_KEY, TEAMS, TRACK_KEY
from pitchframe.sources.metadata import MatchCatalog

# A player's rows are counted in buckets of this many frames, one counter per frame. Must be a power of two.
FRAMES_PER_BUCKET = 16

_IS_UNIDENTIFIED = (
    "player_id IS NULL AND opta_player_id IS NULL AND player_number IS NULL"
)

# Failure predicate for each row-level test. A null result does not count as a failure.
ROW_TESTS = {
    "unidentified_player": _IS_UNIDENTIFIED,
    "missing_metadata": "squad IS NULL",
    "unlisted_player": "opta_player_id IS NOT NULL AND listed_team IS NULL",
    "wrong_team": "listed_team <> team",
    "bad_last_touch": f"last_touch NOT IN {TEAMS!r}",
    "off_pitch": "abs(player_x) > pitch_length / 2 OR abs(player_y) > pitch_width / 2",
}
GRAIN_TEST = "repeated_grain"


def audit(df: DataFrame, catalog: MatchCatalog) -> DataFrame:
    """Count checked rows, failed rows and failed frames per match and test, including tests with no failures.

    Runs `ROW_TESTS` and a uniqueness test on identified player and frame, in which all duplicates fail.
    A row may fail several tests. `df` is scanned twice, for a few columns each time, so it should be a saved table.
    """
    tests = [*ROW_TESTS, GRAIN_TEST]
    frame_counts_df = _count_failures_per_frame(df, catalog).unionByName(
        _count_duplicates_per_frame(df), allowMissingColumns=True
    )
    result_structs = ", ".join(
        f"""struct('{test}' AS test_name, sum(checked) AS checked_rows,
                   coalesce(sum({test}), 0) AS failed_rows, count_if({test} > 0) AS failed_frames)"""
        for test in tests
    )
    return aggregate(
        frame_counts_df, [MATCH], outcomes=f"array({result_structs})"
    ).selectExpr(MATCH, "inline(outcomes)")


def _count_failures_per_frame(df: DataFrame, catalog: MatchCatalog) -> DataFrame:
    squad_lookup = catalog.lookup.narrowed(catalog.lookup.table.select(MATCH, "squad"))
    joined_df = squad_lookup.join_spread(df, [MATCH], stretch(), "left")
    return aggregate(
        with_columns(
            joined_df, listed_team="try_element_at(squad, opta_player_id).team"
        ),
        FRAME_KEY,
        checked="count(*)",
        **{test: f"count_if({predicate})" for test, predicate in ROW_TESTS.items()},
    )


def _count_duplicates_per_frame(df: DataFrame) -> DataFrame:
    """Count duplicate rows per frame via frame buckets, since grouping by the grain would shuffle the whole table."""
    offset_expr = f"(frame_id & {FRAMES_PER_BUCKET - 1})"
    identified_df = with_columns(
        df.filter(f"NOT ({_IS_UNIDENTIFIED})"),
        player_key=player_key("player_id", "opta_player_id", "player_number"),
        first_frame=f"frame_id - {offset_expr}",
    )
    count_exprs = ", ".join(
        f"count_if({offset_expr} = {offset})" for offset in range(FRAMES_PER_BUCKET)
    )
    buckets_df = aggregate(
        identified_df, [*TRACK_KEY, "first_frame"], counters=f"array({count_exprs})"
    )
    duplicates_df = (
        buckets_df.filter("array_max(counters) > 1")
        .selectExpr(
            *PERIOD_KEY, "first_frame", "posexplode(counters) AS (place, copies)"
        )
        .filter("copies > 1")
    )
    return aggregate(
        with_columns(duplicates_df, frame_id="first_frame + place"),
        FRAME_KEY,
        **{GRAIN_TEST: "sum(copies)"},
    )
