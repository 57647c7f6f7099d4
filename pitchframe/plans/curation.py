"""Build the curated fact table: one row per player and frame, with metadata and helper columns."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchframe.functions.file_names import parse_match_id
from pitchframe.functions.measures import (
    ball_distance,
    frame_bucket,
    min_split,
    speed_band,
)
from pitchframe.functions.sql import with_columns
from pitchframe.functions.zones import zone
from pitchframe.operators.blocks import (
    PartitionedBlocks,
    PartitionRanges,
    choose_block_size,
    partition_by_block,
    partition_by_range,
    plan_ranges,
)
from pitchframe.operators.players import (
    PLAYER_COLUMNS,
    TEAM_BALL_DISTANCE,
    player_key,
    extract_team_lineups,
)
from pitchframe.operators.rules import EventFeature, WindowFeature, PossessionFeature
from pitchframe.operators.tracks import compute_window_features, get_combined_reach
from pitchframe.schemas import CURATED_FIELDS, MATCH, quote_identifier
from pitchframe.settings import Possession, Settings
from pitchframe.sources.exports import COMMON_FIELDS, canonical
from pitchframe.sources.metadata import MatchCatalog, with_player_details

MatchRef = int | str | Path
MatchRefs = MatchRef | Iterable[MatchRef]


def match_ids(matches: MatchRefs) -> list[int]:
    """Parse distinct match ids from one or more ids, file names or paths, preserving input order."""
    return list(
        dict.fromkeys(
            map(parse_match_id, [matches] if isinstance(matches, MatchRef) else matches)
        )
    )


def curate(
    frames: DataFrame,
    catalog: MatchCatalog,
    settings: Settings = Settings(),
    matches: MatchRefs | None = None,
    teams: Iterable[str] | None = None,
    in_order: bool = False,
    with_slot: bool = False,
    with_block: bool = False,
    with_team_distance: bool = False,
) -> DataFrame:
    """Transform raw frames into the fact table, optionally filtered by match and team.

    Duplicate frames are preserved. `in_order` sorts the rows in warehouse order. `with_slot` adds each
    player's index in the source array. `with_block` adds `block` (see `get_frames_per_block`), which lets
    a later join reuse the existing partitioning. Neither column is part of the stored table.
    `with_team_distance` adds `team_ball_distance`, the minimum distance to the ball in each row's lineup.
    """
    if matches is not None:
        frames = frames.filter(F.col(MATCH).isin(match_ids(matches)))
    lineups = extract_team_lineups(frames, teams)
    return curate_lineups(
        lineups, catalog, settings, in_order, with_slot, with_block, with_team_distance
    )


def recurate(
    export_df: DataFrame,
    catalog: MatchCatalog,
    settings: Settings,
    in_order: bool = False,
) -> DataFrame:
    """Recompute metadata and helper columns for already flattened rows, such as a legacy export.

    Raw columns missing from the export are null, so no events are detected if it lacks ball speeds.
    """
    fields = {
        name: data_type
        for name, data_type in COMMON_FIELDS.items()
        if name in PLAYER_COLUMNS
    }
    raw_df = canonical(export_df, fields=fields, assume_false=False)
    return curate_lineups(
        _export_to_tracks(raw_df, ball_distance()), catalog, settings, in_order
    )


def with_possession(df: DataFrame, possession: Possession) -> DataFrame:
    """Recompute `has_ball_possession` if any value is null; otherwise return the curated rows unchanged."""
    if df.filter("has_ball_possession IS NULL").isEmpty():
        return df
    feature = PossessionFeature(possession)
    tracks = _export_to_tracks(df, f"coalesce(player_ball_distance, {ball_distance()})")
    blocks = (
        partition_by_block(tracks, feature.reach)
        if feature.reach.span
        else PartitionedBlocks(tracks)
    )
    return compute_window_features(blocks, [feature]).select(*df.columns)


def _export_to_tracks(df: DataFrame, distance_expr: str) -> DataFrame:
    """Add track columns. Exports lack source order, so a player's rows within a frame are ordered nearest first."""
    keyed_df = with_columns(
        df, player_key=player_key("player_id", "opta_player_id", "player_number")
    )
    return with_columns(
        keyed_df, slot=distance_expr, player_ball_distance=distance_expr
    )


def curate_lineups(
    lineups: DataFrame,
    catalog: MatchCatalog,
    settings: Settings = Settings(),
    in_order: bool = False,
    with_slot: bool = False,
    with_block: bool = False,
    with_team_distance: bool = False,
) -> DataFrame:
    """Build the fact table from lineups or already flattened player rows. See `curate` for the options.

    After a scan of the keys, the data is read once and shuffled at most once, while still nested. Blocks
    align with frame buckets, so the same shuffle serves the window features and the warehouse order.
    Without window features or sorting, no shuffle is needed. Metadata too large to broadcast is joined
    per block. Sorting costs a second shuffle for all matches from the first skewed match to the last.
    """
    catalog = catalog.covering(lineups)
    bounds = get_combined_reach(get_enabled_features(settings))
    block_size = get_frames_per_block(settings)
    lineups = with_columns(
        lineups, period=f"CAST(period AS {CURATED_FIELDS['period']})"
    )
    sort_columns = [quote_identifier(name) for name in settings.sort_columns]
    optional_columns = {
        "slot": with_slot,
        "block": with_block,
        "team_ball_distance": with_team_distance,
    }
    extra_columns = [
        name for name, is_enabled in optional_columns.items() if is_enabled
    ]

    def curate_unsorted(df: DataFrame) -> DataFrame:
        if bounds.span or not catalog.lookup.is_small:
            return _curate_blocks(
                partition_by_block(df, bounds, block_size),
                catalog,
                settings,
                extra_columns,
            )
        return _curate_blocks(
            PartitionedBlocks(with_columns(df, block=frame_bucket(block_size))),
            catalog,
            settings,
            extra_columns,
        )

    def curate_by_range(df: DataFrame, ranges: PartitionRanges) -> DataFrame:
        blocks = partition_by_range(df, bounds, block_size, ranges)
        return _curate_blocks(
            blocks, catalog, settings, extra_columns
        ).sortWithinPartitions(*sort_columns)

    def curate_then_sort(df: DataFrame) -> DataFrame:
        """Curate, then sort globally. Duplicates tie on every column, so salt the sort key with the partition id."""
        return (
            with_columns(curate_unsorted(df), origin="spark_partition_id()")
            .orderBy(*sort_columns, "origin")
            .drop("origin")
        )

    if not in_order:
        return curate_unsorted(lineups)
    ranges = plan_ranges(lineups, block_size)
    if len(ranges.starts) < 2 and not catalog.lookup.is_small:
        # Spark may reshuffle a single partition for a join, which would lose the sort order.
        return curate_then_sort(lineups)
    if not ranges.flooded:
        return curate_by_range(lineups, ranges)
    first_skewed, last_skewed = ranges.flooded
    return (
        curate_by_range(
            lineups.filter(f"{MATCH} < {first_skewed} OR {MATCH} IS NULL"), ranges
        )
        .union(
            curate_then_sort(
                lineups.filter(f"{MATCH} BETWEEN {first_skewed} AND {last_skewed}")
            )
        )
        .union(curate_by_range(lineups.filter(f"{MATCH} > {last_skewed}"), ranges))
    )


def _curate_blocks(
    blocks: PartitionedBlocks,
    catalog: MatchCatalog,
    settings: Settings,
    extra_columns: list[str],
) -> DataFrame:
    def add_lineup_columns(df: DataFrame) -> DataFrame:
        if "team_ball_distance" in extra_columns:
            df = with_columns(df, team_ball_distance=TEAM_BALL_DISTANCE)
        return with_columns(
            catalog.describe(df, settings.pitch, blocks.cells, blocks.partitions),
            frame_bucket=frame_bucket(settings.frame_bucket_size),
            min_split=min_split(),
            ball_zone=zone("ball_x", "ball_y", settings.zones),
        )

    players_df = with_columns(
        with_player_details(
            compute_window_features(
                blocks, get_enabled_features(settings), add_lineup_columns
            )
        ),
        pitch_zone=zone("player_x", "player_y", settings.zones),
        player_speed_band=speed_band(settings.speed_bands),
    )
    output_exprs = [
        f"CAST({name} AS {CURATED_FIELDS[name]}) {quote_identifier(settings.name_of(name))}"
        for name in settings.columns
    ]
    return players_df.selectExpr(*output_exprs, *extra_columns)


def get_frames_per_block(settings: Settings) -> int:
    """Return the number of frames per block when curating with these settings."""
    return choose_block_size(
        get_combined_reach(get_enabled_features(settings)), settings.frame_bucket_size
    )


def get_enabled_features(settings: Settings) -> list[WindowFeature]:
    """Return the window features enabled in the settings."""
    features = (PossessionFeature(settings.possession), EventFeature(settings.events))
    return [feature for feature in features if feature.name in settings.helpers]
