"""Weighted PageRank over many independent graphs at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchframe.functions.sql import aggregate
from pitchframe.session import materialize, materialize_with_metric

ITERATIONS = 20
DAMPING = 0.85

# Graphs with up to this many nodes (so at most its square in edges) are packed into one row for iteration.
PACKED_NODES = 128


def pagerank(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Compute the PageRank `score` of every `node`, along with its `out_weight` and `in_weight`.

    `edges` has the `graph_keys` columns and one row per `source` and `target`, with a `weight`. Dangling
    nodes (no outgoing edges) distribute their score evenly across their graph, so scores sum to 1.

    Small graphs run all iterations within a single row, without a shuffle. Larger graphs get the same
    result using joins in each iteration.
    """
    graph_keys = list(graph_keys)
    edges = materialize(edges)
    endpoints = edges.selectExpr(
        *graph_keys,
        "stack(2, source, weight, 0L, target, 0L, weight) AS (node, sent, received)",
    )
    nodes = aggregate(
        endpoints,
        [*graph_keys, "node"],
        out_weight="sum(sent)",
        in_weight="sum(received)",
    )
    nodes, max_graph_size = materialize_with_metric(
        nodes.join(aggregate(nodes, graph_keys, size="count(*)"), graph_keys),
        F.max("size"),
    )
    links = edges.join(
        nodes.withColumnRenamed("node", "source"), [*graph_keys, "source"]
    ).selectExpr(
        *graph_keys, "size", "source", "target AS node", "weight / out_weight AS share"
    )

    is_small = F.col("size") <= PACKED_NODES
    scores = _iterate_with_arrays(
        nodes.filter(is_small), links.filter(is_small), graph_keys
    )
    if (max_graph_size or 0) <= PACKED_NODES:
        return scores
    return scores.unionByName(
        _iterate_with_joins(
            nodes.filter(~is_small), links.filter(~is_small), graph_keys
        )
    )


def _next_score(incoming_expr: str) -> str:
    """Build the SQL for one score update. `unclaimed` is the total score of the dangling nodes."""
    return (
        f"(1 - {DAMPING}D) / size + {DAMPING}D * ({incoming_expr} + unclaimed / size)"
    )


def _iterate_with_arrays(
    nodes: DataFrame, links: DataFrame, graph_keys: list[str]
) -> DataFrame:
    incoming_links = aggregate(
        links, [*graph_keys, "node"], inflow="sort_array(collect_list((source, share)))"
    )
    packed_graphs = aggregate(
        nodes.join(incoming_links, [*graph_keys, "node"], "left"),
        [*graph_keys, "size"],
        nodes="sort_array(collect_list((node, out_weight, in_weight, inflow)))",
    )
    indexed_link_expr = "struct(INT(array_position(nodes.node, e.source)) - 1 AS place, e.share AS share)"
    adjacency_expr = f"transform(nodes, n -> transform(coalesce(n.inflow, array()), e -> {indexed_link_expr})) AS inflows"

    incoming_expr = (
        "aggregate(inflow, 0D, (total, e) -> total + scores[e.place] * e.share)"
    )
    iteration_expr = f"""aggregate(zip_with(nodes, scores, (n, score) -> IF(n.out_weight = 0, score, 0D)), 0D, (a, b) -> a + b,
                         unclaimed -> transform(inflows, inflow -> {_next_score(incoming_expr)}))"""
    scores_expr = f"aggregate(sequence(1, {ITERATIONS}), array_repeat(1 / size, INT(size)), (scores, i) -> {iteration_expr})"
    return (
        packed_graphs.selectExpr("*", adjacency_expr)
        .selectExpr(
            *graph_keys, f"inline(arrays_zip(nodes, {scores_expr})) AS (n, score)"
        )
        .selectExpr(*graph_keys, "n.node", "n.out_weight", "n.in_weight", "score")
    )


def _iterate_with_joins(
    nodes: DataFrame, links: DataFrame, graph_keys: list[str]
) -> DataFrame:
    links = materialize(links)
    scores = nodes.selectExpr("*", "1 / size AS score")
    for _ in range(ITERATIONS):
        contributions = links.join(
            scores.selectExpr(*graph_keys, "node AS source", "score"),
            [*graph_keys, "source"],
        )
        incoming_scores = aggregate(
            contributions, [*graph_keys, "node"], received="sum(score * share)"
        )
        dangling_mass = aggregate(
            scores, graph_keys, unclaimed="sum(IF(out_weight = 0, score, 0))"
        )
        joined_df = nodes.join(incoming_scores, [*graph_keys, "node"], "left").join(
            dangling_mass, graph_keys
        )
        scores = materialize(
            joined_df.selectExpr(
                *nodes.columns, f"{_next_score('coalesce(received, 0)')} AS score"
            )
        )
    return scores.drop("size")
