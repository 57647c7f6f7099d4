"""Partition recordings into blocks of frames so that no window has to span a whole track.

Possession and event rules only need a few frames of lookback and lookahead. Each block overlaps
its neighbours by that many frames, which makes it self-contained: the rules give the same
result within a block as over the whole track. A recording of any length can be distributed
across the cluster at the cost of replicating a few percent of its rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchframe.functions.measures import frame_bucket
from pitchframe.functions.sql import aggregate, text_literal, with_columns
from pitchframe.operators.bundles import from_bundles, to_bundles
from pitchframe.operators.hundredths import from_hundredths, to_hundredths
from pitchframe.operators.lookup import Lookup
from pitchframe.operators.players import LINEUP_KEY, is_packed, player_rows
from pitchframe.schemas import MATCH, PERIOD_KEY, PLAYERS_PER_TEAM
from pitchframe.session import (
    materialize_with_metric,
    get_shuffle_partitions,
    get_repartition_args,
)

BLOCK_FRAMES = 500
MAX_BLOCK_FRAMES = 10_000
BLOCK_KEY = (*PERIOD_KEY, "block")

# A block is skewed (`is_flooded`) when it averages more than this many copies per frame.
FLOOD_COPIES = 20

# Minimum target size of a range partition in lineups, so that small inputs produce few files.
SMALLEST_RANGE_LINEUPS = 10_000

# Approximate maximum number of lineups per task, so their player rows can be sorted without spilling.
LINEUPS_PER_TASK = 50_000

# A single task can buffer this many lineups for a shuffle. Larger inputs are bundled before range partitioning.
MOST_LOOSE_LINEUPS = 250_000

# A range deviates from its target size by at most one subrange plus one block.
SUBRANGES_PER_RANGE = 16

_TEAM_BLOCK_KEY = (*PERIOD_KEY, "team", "block")


@dataclass(frozen=True)
class WindowBounds:
    """The lookback and lookahead a rule requires, in frames."""

    back: int = 0
    ahead: int = 0

    def __or__(self, other: WindowBounds) -> WindowBounds:
        return WindowBounds(max(self.back, other.back), max(self.ahead, other.ahead))

    @property
    def span(self) -> int:
        return self.back + self.ahead


@dataclass(frozen=True)
class PartitionedBlocks:
    """Lineups or player rows partitioned by block.

    `rows` has the extra columns `block`, `borrowed` (an overlap row from a neighbouring block) and
    `part`, which windows must also partition by. `cells` holds the block keys taken directly from the input,
    including duplicates. If `partitions` is set, `part` is the partition id and `cells` lists each partition's matches.
    """

    rows: DataFrame
    cells: DataFrame | None = None
    partitions: int | None = None

    @property
    def player_rows(self) -> DataFrame:
        return player_rows(self.rows) if is_packed(self.rows) else self.rows


@dataclass(frozen=True)
class PartitionRanges:
    """Partition lower bounds as SQL, in warehouse sort order, and the min and max skewed match id, if any.

    `blocks` lists the blocks of each team, and `lineups` is their total lineup count.
    """

    starts: list[str]
    flooded: tuple[int, int] | None
    blocks: DataFrame
    lineups: float


def stretch(frame_id: str = "frame_id") -> str:
    """Return a SQL frame bucket expression for salting a join otherwise keyed only by match."""
    return frame_bucket(BLOCK_FRAMES, frame_id)


def track_order(df: DataFrame) -> list[str]:
    """Return the sort columns within a track. Versions of a frame from a feed are ordered by line number."""
    return [name for name in ("frame_id", "slot", "line_no") if name in df.columns]


def choose_block_size(bounds: WindowBounds, preferred: int = BLOCK_FRAMES) -> int:
    """Return `preferred`, or a fallback size if blocks would be too large or overlap too much."""
    min_size = 4 * bounds.span
    return (
        preferred
        if min_size <= preferred <= MAX_BLOCK_FRAMES
        else max(BLOCK_FRAMES, min_size)
    )


def partition_by_block(
    lineups: DataFrame, bounds: WindowBounds, block_size: int | None = None
) -> PartitionedBlocks:
    """Repartition lineups or player rows by block.

    `part` is a salt that is 0 except for excess duplicates moved out of a skewed block. Only rows in
    skewed blocks go through the extra salting step; all other rows are shuffled as usual.
    """
    block_size = block_size or choose_block_size(bounds)
    block_keys = lineups.selectExpr(*PERIOD_KEY, f"{frame_bucket(block_size)} AS block")
    block_counts = _count_lineups_per_block(lineups, block_size)
    total_lineups, has_skew = block_counts.selectExpr(
        "coalesce(sum(lineups), 0)", "bool_or(is_flooded)"
    ).first()
    if not has_skew:
        # Spark drops constants from window partition keys, so repartitioning by `part` would add a shuffle.
        df = with_columns(lineups, part="0L")
        keys = BLOCK_KEY
    else:
        skewed_blocks = block_counts.filter("is_flooded").select(*_TEAM_BLOCK_KEY)
        lookup = Lookup.measure(skewed_blocks)
        bucketed_df = with_columns(lineups, block=frame_bucket(block_size))
        unskewed_df, skewed_df = (
            lookup.join_to(bucketed_df, _TEAM_BLOCK_KEY, how).drop("block")
            for how in ("left_anti", "left_semi")
        )
        df = with_columns(unskewed_df, part="0L").unionByName(
            _redistribute_skewed_rows(skewed_df, bounds)
        )
        keys = (*BLOCK_KEY, "part")
    spark = lineups.sparkSession
    # Using fewer partitions than other shuffles would make a later join on block reshuffle the rows.
    repartition_args = [
        max(count, get_shuffle_partitions(spark))
        for count in get_repartition_args(spark, total_lineups, LINEUPS_PER_TASK)
    ]
    return PartitionedBlocks(
        from_hundredths(
            _replicate_boundary_rows(to_hundredths(df), bounds, block_size).repartition(
                *repartition_args, *keys
            )
        ),
        block_keys,
    )


def plan_ranges(lineups: DataFrame, block_size: int) -> PartitionRanges:
    """Split blocks, in warehouse sort order, into ranges with similar lineup counts. Reads only key columns.

    Spark's range partitioning balances the number of blocks regardless of their size. Its ranges are
    therefore split by lineup count into subranges, which are then combined into the final ranges.
    """
    spark = lineups.sparkSession
    block_counts, total_lineups = materialize_with_metric(
        _count_lineups_per_block(lineups, block_size),
        F.expr("coalesce(sum(lineups), 0)"),
    )
    num_partitions = max(
        [
            get_shuffle_partitions(spark),
            *get_repartition_args(spark, total_lineups, LINEUPS_PER_TASK),
        ]
    )
    target_size = max(SMALLEST_RANGE_LINEUPS, total_lineups / num_partitions)
    segmented_df = with_columns(
        block_counts.repartitionByRange(num_partitions, *_TEAM_BLOCK_KEY),
        segment="spark_partition_id()",
    )
    offset_expr = f"sum(lineups) OVER (PARTITION BY segment ORDER BY {', '.join(_TEAM_BLOCK_KEY)}) - lineups"
    subrange_expr = f"floor(({offset_expr}) / {target_size / SUBRANGES_PER_RANGE}D)"
    subranges = aggregate(
        with_columns(
            segmented_df, sliver=subrange_expr, flooded=f"IF(is_flooded, {MATCH}, NULL)"
        ),
        ["segment", "sliver"],
        start=f"min(struct({', '.join(_TEAM_BLOCK_KEY)}))",
        lineups="sum(lineups)",
        flooded="array_compact(array(min(flooded), max(flooded)))",
    ).collect()

    key_types = [
        segmented_df.schema[name].dataType.simpleString() for name in _TEAM_BLOCK_KEY
    ]
    lower_bounds, offset = {}, 0
    for subrange in sorted(subranges):
        literals = [
            "NULL" if value is None else text_literal(str(value))
            for value in subrange.start
        ]
        key_fields = ", ".join(
            f"CAST({value} AS {dtype}) AS {name}"
            for value, dtype, name in zip(literals, key_types, _TEAM_BLOCK_KEY)
        )
        lower_bounds.setdefault(
            (offset + subrange.lineups / 2) // target_size, f"struct({key_fields})"
        )
        offset += subrange.lineups
    skewed_ids = [match_id for subrange in subranges for match_id in subrange.flooded]
    return PartitionRanges(
        list(lower_bounds.values()),
        (min(skewed_ids), max(skewed_ids)) if skewed_ids else None,
        block_counts,
        total_lineups,
    )


def partition_by_range(
    lineups: DataFrame, bounds: WindowBounds, block_size: int, ranges: PartitionRanges
) -> PartitionedBlocks:
    """Range-partition by match, period, team and block, storing the partition id in `part`.

    Spark's built-in range partitioning would need an extra scan to sample the rows. Instead, each row
    is assigned to its partition by a binary search over `ranges`.
    """
    num_partitions = max(len(ranges.starts), 1)
    df = _with_partition_id(
        _replicate_boundary_rows(to_hundredths(lineups), bounds, block_size),
        ranges.starts,
    )
    if is_packed(df) and ranges.lineups > MOST_LOOSE_LINEUPS:
        keys = (*PERIOD_KEY, "team", "part")
        df = from_bundles(
            to_bundles(df, keys).repartitionById(num_partitions, "part"), keys
        )
    else:
        df = df.repartitionById(num_partitions, "part")
    return PartitionedBlocks(
        from_hundredths(df),
        _with_partition_id(ranges.blocks, ranges.starts).select(MATCH, "part"),
        num_partitions,
    )


def _with_partition_id(df: DataFrame, lower_bounds: list[str]) -> DataFrame:
    """Add each row's range index as `part`. It is non-nullable so it can be used as a join key."""
    df = with_columns(
        df, starts=f"array({', '.join(lower_bounds)})", part="coalesce(block & 0, 0)"
    )
    for bit in reversed(range(len(lower_bounds[1:]).bit_length())):
        meets_lower_bound = (
            f"get(starts, part + {2**bit}) <= struct({', '.join(_TEAM_BLOCK_KEY)})"
        )
        df = with_columns(df, part=f"part + IF({meets_lower_bound}, {2**bit}, 0)")
    return df.drop("starts")


def _replicate_boundary_rows(
    df: DataFrame, bounds: WindowBounds, block_size: int
) -> DataFrame:
    """Replicate each row to every block whose window bounds include it."""
    source_block = frame_bucket(block_size)
    if not bounds.span:
        return df.selectExpr("*", f"{source_block} AS block", "false AS borrowed")
    first_block = frame_bucket(block_size, f"frame_id - {bounds.ahead}L")
    last_block = frame_bucket(block_size, f"frame_id + {bounds.back}L")
    replicated_df = df.selectExpr(
        "*", f"explode(sequence({first_block}, {last_block})) AS block"
    )
    return replicated_df.selectExpr("*", f"block <> {source_block} AS borrowed")


def _count_lineups_per_block(df: DataFrame, block_size: int) -> DataFrame:
    """Count lineups per team and block, flagging skewed blocks with `is_flooded`."""
    count_expr = "count(*)" if is_packed(df) else f"count(*) / {PLAYERS_PER_TEAM}"
    bucketed_df = with_columns(df, block=frame_bucket(block_size))
    return aggregate(
        bucketed_df,
        _TEAM_BLOCK_KEY,
        lineups=count_expr,
        is_flooded=f"{count_expr} > {block_size * FLOOD_COPIES}",
    )


def _redistribute_skewed_rows(df: DataFrame, bounds: WindowBounds) -> DataFrame:
    """Salt the duplicate frames that a stuck feed sent repeatedly.

    A row with more duplicates (same frame and players) on each side than any rule's window spans is
    independent of all other frames. Such rows get a separate `part` per frame and input partition.
    Only the leading and trailing duplicates stay with the block.
    """
    player_cols = "opta_ids, player_ids, numbers" if is_packed(df) else "player_key"
    window_spec = f"PARTITION BY {', '.join(LINEUP_KEY)}, origin, {player_cols} ORDER BY {', '.join(track_order(df))}"
    offset = bounds.span + 1
    is_interior_duplicate = f"lag(true, {offset}) OVER ({window_spec}) AND lead(true, {offset}) OVER ({window_spec})"
    return df.selectExpr("*", "spark_partition_id() AS origin").selectExpr(
        "* EXCEPT (origin)",
        f"IF({is_interior_duplicate}, shiftleft(origin + 1L, 33) + frame_id, 0) AS part",
    )
