"""Connected components using the large-star/small-star algorithm of Kiveris et al. (2014)."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame

from pitchframe.functions.sql import aggregate
from pitchframe.llm.steps import aggregate_by_key, save_step_observing


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in `edges` (`high` > `low`) to its `root`, the smallest node in its component.

    Roots themselves are omitted. Each step is a per-node minimum and a join, so no task collects a
    node's neighbours, and a chain of any length converges in a logarithmic number of steps.
    """
    unchanged_steps = 0
    for step in cycle((_small_star, _large_star)):
        next_edges = aggregate(step(edges), ["high", "low"], moved="bool_or(moved)")
        edges, num_changed = save_step_observing(next_edges, "edges", "count_if(moved)")
        unchanged_steps = 0 if num_changed else unchanged_steps + 1
        if unchanged_steps == 2:
            break
    return edges.selectExpr("high AS node", "low AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Link the smaller neighbours of each node to the smallest of them."""
    joined = edges.join(aggregate_by_key(edges, "high", smallest="min(low)"), "high")
    return joined.selectExpr(
        "IF(low = smallest, high, low) AS high",
        "smallest AS low",
        "low <> smallest AS moved",
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to its smallest neighbour."""
    parents = aggregate_by_key(edges, "high", smallest="min(low)").toDF(
        "low", "smallest"
    )
    joined = edges.join(parents, "low", "left")
    return joined.selectExpr(
        "high", "coalesce(smallest, low) AS low", "smallest IS NOT NULL AS moved"
    )
