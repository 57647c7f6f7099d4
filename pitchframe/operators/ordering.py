"""Running sums, ranks and lags over groups that are too large for a single window partition.

Each group is split into ordered *segments*. The main window runs within a segment, and a second,
small window over one summary row per segment supplies the state from preceding segments.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from pitchframe.functions.sql import aggregate, with_columns
from pitchframe.operators.lookup import Lookup
from pitchframe.session import materialize, get_repartition_args

# Target number of wide rows per sort task.
SORTED_ROWS_PER_TASK = 500_000


def window(keys: Sequence[str], order_by: Sequence[str]) -> str:
    """Build a SQL window specification."""
    return f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)}"


def sort_by_range(df: DataFrame, order_by: Sequence[str], row_count: int) -> DataFrame:
    """Sort `df` using enough range partitions to handle `row_count` rows without spilling."""
    repartition_args = get_repartition_args(
        df.sparkSession, row_count, SORTED_ROWS_PER_TASK
    )
    return df.repartitionByRange(*repartition_args, *order_by).sortWithinPartitions(
        *order_by
    )


def with_segments(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add a `segment` column that splits the rows into ordered ranges of roughly equal size.

    Range boundaries are sampled, so the result is materialized to ensure that downstream readers
    and retried tasks all see the same segments.
    """
    return materialize(
        df.repartitionByRange(*keys, *order_by).selectExpr(
            "*", "spark_partition_id() AS segment"
        )
    )


def with_preceding_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_expr: str,
    output_col: str,
) -> DataFrame:
    """Add the sum of the integer SQL expression `value_expr` over the preceding rows of each group.

    `df` must have a `segment` column that is non-decreasing along `order_by`, which must have no ties.
    If `keys` is empty, the segments must come from `with_segments`.
    """

    def build_prefix_sum(expr: str, window_spec: str) -> str:
        return f"coalesce(sum({expr}) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"

    segment_keys = [*keys, "segment"]
    subtotals = aggregate(df, segment_keys, subtotal=f"sum({value_expr})")
    if keys:
        offsets_df = subtotals.selectExpr(
            *segment_keys,
            f"{build_prefix_sum('subtotal', window(keys, ['segment']))} AS carried",
        )
        with_offsets_df = df.join(offsets_df.hint("shuffle_hash"), segment_keys)
    else:
        # There is only one subtotal per partition, so accumulate them on the driver and inline them in the plan.
        segment_totals = dict(subtotals.collect())
        offsets = accumulate(
            (
                segment_totals.get(segment, 0)
                for segment in range(max(segment_totals, default=0))
            ),
            initial=0,
        )
        with_offsets_df = with_columns(
            df,
            carried=f"array({', '.join(f'{offset}L' for offset in offsets)})[segment]",
        )
    return with_offsets_df.selectExpr(
        "* EXCEPT (carried)",
        f"carried + {build_prefix_sum(value_expr, window(segment_keys, order_by))} AS {output_col}",
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add a `previous` struct with the `order_by` and `value_cols` columns of the group's preceding row.

    `df` must have a `segment` column that is non-decreasing along `order_by`, which must have no ties.
    """
    segment_keys = [*keys, "segment"]
    row_struct = f"struct({', '.join([*order_by, *value_cols])})"
    boundary_df = aggregate(df, segment_keys, final=f"max({row_struct})").selectExpr(
        *segment_keys, f"lag(final) OVER ({window(keys, ['segment'])}) AS handed_over"
    )
    return df.join(boundary_df.hint("shuffle_hash"), segment_keys).selectExpr(
        "* EXCEPT (handed_over)",
        f"coalesce(lag({row_struct}) OVER ({window(segment_keys, order_by)}), handed_over) AS previous",
    )


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number within each group. The `order_by` columns must have no ties."""
    counted_df = with_preceding_sum(
        with_segments(df, keys, order_by), keys, order_by, "1", "earlier"
    )
    return counted_df.selectExpr(*df.columns, f"earlier + 1 AS {output_col}")


def rank_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add each row's rank within its group. As with SQL `rank()`, ties share a rank and leave gaps.

    `order_by` lists non-null SQL expressions to sort by, ascending. Tied rows are pre-aggregated before
    the shuffle, so a tie of any size is ranked as one row. Ranks are then attached with a salted join.
    """
    sort_cols = {f"sort_value_{index}": expr for index, expr in enumerate(order_by)}
    rank_keys = [*keys, *sort_cols]
    keyed_df = with_columns(df, **sort_cols)
    tie_counts = with_segments(
        aggregate(keyed_df, rank_keys, tied="count(*)"), keys, list(sort_cols)
    )
    ranks = with_preceding_sum(tie_counts, keys, list(sort_cols), "tied", "earlier")
    rank_lookup = Lookup.measure(
        ranks.selectExpr(*rank_keys, f"earlier + 1 AS {output_col}")
    )
    return rank_lookup.join_spread(
        keyed_df, rank_keys, f"hash({', '.join(df.columns)}) & 255"
    ).drop(*sort_cols)
