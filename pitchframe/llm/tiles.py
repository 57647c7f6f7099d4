"""Search a segmented index with a bounded amount of work per call."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from pitchframe.functions.sql import aggregate
from pitchframe.llm.steps import save_step
from pitchframe.session import get_shuffle_partitions


def search_in_tiles(
    members: DataFrame,
    queries: DataFrame,
    routes: DataFrame,
    budget: int,
    search: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Call `search` with each segment's members and batches of the queries routed to that segment.

    `members` is grouped by `segment`, each of bounded size, and `queries` has one row per `query_id`. `routes`
    maps each `query_id` to every `segment` it must search, with a `weight`. A segment whose total weight exceeds
    `budget` is salted: it is replicated into tiles, and its queries are hash-partitioned across them.
    """
    routes = save_step(routes, "routes")
    tile_counts = aggregate(routes, ["segment"], tiles=f"ceil(sum(weight) / {budget})")
    tiled_members = members.join(tile_counts, "segment").selectExpr(
        "*", "explode(sequence(0L, tiles - 1)) AS tile"
    )
    tiled_routes = routes.join(tile_counts, "segment").selectExpr(
        "*", "pmod(xxhash64(query_id), tiles) AS tile"
    )

    def group_by_tile(df: DataFrame) -> GroupedData:
        keyed = df.selectExpr(
            "* EXCEPT (segment, tiles, tile)",
            "shiftleft(BIGINT(segment), 32) + tile AS tile",
        )
        # Both sides may derive from the same table, so re-alias the columns to avoid ambiguity in the cogroup.
        return (
            keyed.toDF(*keyed.columns)
            .repartition(get_shuffle_partitions(df.sparkSession), "tile")
            .groupBy("tile")
        )

    return (
        group_by_tile(tiled_members)
        .cogroup(group_by_tile(tiled_routes.join(queries, "query_id")))
        .applyInArrow(search, schema)
    )
