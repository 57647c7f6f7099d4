"""Query, measure and maintain the physical layout of the warehouse table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchframe.functions.measures import is_near_ball
from pitchframe.functions.sql import aggregate
from pitchframe.operators.ordering import (
    sort_by_range,
    with_preceding_sum,
    with_segments,
)
from pitchframe.plans.processed import ProcessedMatches
from pitchframe.schemas import CLUSTER_KEY, MATCH, WAREHOUSE_ORDER, quote_identifier
from pitchframe.session import materialize_with_metric
from pitchframe.settings import ParquetLayout

# HyperLogLog sketches with 2^14 registers have a standard error below one percent.
SKETCH_BITS = 14


def attackers_near_ball(df: DataFrame, distance_m: float = 5.0) -> DataFrame:
    """Return players near the ball in their attacking zones. Both predicates are pushed down to the Parquet scan."""
    frame_columns = (MATCH, "fixture", "period", "team", "frame_bucket", "frame_id")
    return df.filter(
        f"{is_near_ball(distance_m)} AND startswith(ball_zone, 'att_')"
    ).select(
        *frame_columns,
        "opta_player_id",
        "player_id",
        "player_name",
        "pitch_zone",
        "ball_zone",
        "player_ball_distance",
    )


def build_sort_index(
    df: DataFrame, layout: ParquetLayout = ParquetLayout()
) -> DataFrame:
    """Compute the row offset and row group range of each cluster key value in the sorted table.

    Offsets come from a running sum of the row counts per key; the rows themselves aren't sorted.
    """
    aggregations = {
        "row_count": "count(*)",
        "min_frame_id": "min(frame_id)",
        "max_frame_id": "max(frame_id)",
    }
    key_stats_df = with_segments(
        aggregate(df, CLUSTER_KEY, **aggregations), (), CLUSTER_KEY
    )
    return with_preceding_sum(
        key_stats_df, (), CLUSTER_KEY, "row_count", "first_position"
    ).selectExpr(
        MATCH,
        "INT(period) AS period",
        *CLUSTER_KEY[2:],
        *aggregations,
        "first_position",
        f"first_position div {layout.row_group_size} AS first_row_group",
        f"(first_position + row_count - 1) div {layout.row_group_size} AS last_row_group",
    )


def estimate_prefix_cardinalities(
    df: DataFrame, sort_key: Sequence[str] = WAREHOUSE_ORDER
) -> DataFrame:
    """Estimate the cardinality of each sort key prefix in one pass that shuffles only HyperLogLog sketches."""
    lengths = range(1, len(sort_key) + 1)
    hashes_df = df.selectExpr(
        *[
            f"xxhash64({', '.join(sort_key[:length])}) AS prefix_{length}"
            for length in lengths
        ]
    )
    estimates = {
        f"slices_{n}": f"hll_sketch_estimate(hll_sketch_agg(prefix_{n}, {SKETCH_BITS}))"
        for n in lengths
    }
    stack_args = ", ".join(
        f"{length}, '{sort_key[length - 1]}', total, slices_{length}"
        for length in lengths
    )
    return aggregate(hashes_df, (), total="count(*)", **estimates).selectExpr(
        f"stack({len(sort_key)}, {stack_args}) AS (prefix_length, last_column, total_rows, distinct_slices)"
    )


def measure_file_overlap(matches: ProcessedMatches) -> DataFrame:
    """Count each match's rows, files, and files that overlap an earlier file's key range.

    Reading one cluster key value requires opening every file whose min/max range contains it.
    """
    cluster_columns = [
        quote_identifier(name) for name in matches.settings.cluster_columns
    ]
    key_counts_df = aggregate(
        matches.table.read(with_file=True),
        ["file_path", *cluster_columns],
        held="count(*)",
    )
    key_struct = f"struct({', '.join(cluster_columns)})"
    file_stats_df = aggregate(
        key_counts_df,
        [MATCH, "file_path"],
        low=f"min({key_struct})",
        high=f"max({key_struct})",
        held="sum(held)",
    )
    preceding_window = f"PARTITION BY {MATCH} ORDER BY low, high ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    flagged_df = file_stats_df.selectExpr(
        "*", f"low < max(high) OVER ({preceding_window}) AS reaches_back"
    )
    return aggregate(
        flagged_df,
        [MATCH],
        row_count="sum(held)",
        files="count(*)",
        overlapping="count_if(reaches_back)",
    )


def recluster(matches: ProcessedMatches) -> DataFrame:
    """Rewrite only the matches with overlapping files in warehouse order. Return before/after stats per match."""
    overlap_df = measure_file_overlap(matches).toDF(
        MATCH, "rows_before", "files_before", "overlapping_before"
    )
    before_df, row_count = materialize_with_metric(
        overlap_df, F.expr("sum(IF(overlapping_before > 0, rows_before, 0))")
    )
    sort_columns = [quote_identifier(name) for name in matches.settings.sort_columns]
    to_rewrite_df = matches.table.read_partitions_of(
        before_df.filter("overlapping_before > 0")
    )
    matches.table.replace_partitions(
        sort_by_range(to_rewrite_df, sort_columns, row_count or 0)
    )

    after_df = measure_file_overlap(matches).toDF(
        MATCH, "rows_after", "files_after", "overlapping_after"
    )
    return before_df.join(after_df, MATCH).selectExpr(
        "*", "IF(overlapping_before > 0, 'reclustered', 'kept') AS action"
    )
