"""Cluster large groups of near-duplicates in time linear in group size, avoiding pairwise comparison.

A *candidate group* (the `crowd` column) is a large number of shingle sets that share even their rarest shingles,
so a similarity search would compare every pair. Its *core* C is the shingles present in most of its sets. Part of
a group can be verified as a *cluster*, whose internal pairs the search can skip:

- A *clique*, used when edges must be counted. Two sets containing a and b core shingles share at least
  a + b - |C|, and sets of sizes m and n reach similarity t if they share (m + n) * t / (1 + t). So all sets
  with non-negative *slack*, 2 * held - |C| - 2 * size * t / (1 + t), are pairwise similar, where `held` is
  the set's overlap with the core.
- A *star*, used when only connected components matter: all sets similar to the one with the largest slack.
  It includes the clique, plus sets up to about twice as far from the core.

Both checks are correct for any group and core. A poor choice only leaves more pairs for the search.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import DataFrame

from pitchframe.functions.sql import aggregate
from pitchframe.llm.steps import aggregate_by_key, save_step, save_step_observing
from pitchframe.sources.parquet import empty_dataframe

# A shingle is a hot key if it appears in the prefixes (rarest shingles) of more than this many sets.
CROWDED_SETS = 1_000

ClusterVerifier = Callable[[DataFrame, Fraction], DataFrame]


def find_clusters(
    shingle_sets: DataFrame,
    prefixes: DataFrame,
    share: Fraction,
    verifier: ClusterVerifier,
) -> DataFrame:
    """Return the `cluster` id (its smallest node) and `partners` count for each `node` in a `clique` or `star`.

    `shingle_sets` has each node's `shingles` and number of `copies`, and `prefixes` has its `rarest` shingles.
    `share` is the Jaccard threshold. `partners` counts all copies of the other sets in the cluster.
    """
    postings = prefixes.selectExpr("node", "explode(rarest) AS shingle")
    hot_shingles = aggregate(postings, ["shingle"], holders="count(*)").filter(
        f"holders > {CROWDED_SETS}"
    )
    hot_shingles, num_hot_shingles = save_step_observing(
        hot_shingles, "crowded", "count(*)"
    )
    if not num_hot_shingles:
        return empty_dataframe(
            shingle_sets.sparkSession, "node bigint, cluster bigint, partners bigint"
        )

    members = shingle_sets.select("node", "copies", "shingles").join(
        _assign_candidate_groups(postings.join(hot_shingles, "shingle")), "node"
    )
    verified = save_step(
        verifier(members, share).select("crowd", "node", "copies"), "clusters"
    )
    totals = aggregate_by_key(
        verified, "crowd", cluster="min(node)", all_copies="sum(copies)"
    )
    return verified.join(totals, "crowd").selectExpr(
        "node", "cluster", "all_copies - copies AS partners"
    )


def clique(members: DataFrame, share: Fraction) -> DataFrame:
    """Return the members of each group whose overlap with its core guarantees pairwise similarity."""
    return _compute_overlaps(members, _find_majority_shingles(members)).filter(
        f"{_slack(share)} >= 0"
    )


def star(members: DataFrame, share: Fraction) -> DataFrame:
    """Return the members of each group that are similar to its centre, the member with the largest slack."""
    centres = aggregate_by_key(
        _compute_overlaps(members, _find_majority_shingles(members)),
        "crowd",
        node=f"max(struct({_slack(share)}, node)).node",
    )
    centre_shingles = members.join(centres, ["crowd", "node"]).selectExpr(
        "crowd", "explode(shingles) AS shingle"
    )
    is_similar = f"held * {share.denominator}L >= (size + model_size - held) * {share.numerator}L"
    return _compute_overlaps(members, centre_shingles).filter(is_similar)


def _slack(share: Fraction) -> str:
    """Build a SQL expression for the slack, scaled to an integer."""
    return f"(2 * held - model_size) * {share.numerator + share.denominator}L - size * {2 * share.numerator}L"


def _assign_candidate_groups(postings: DataFrame) -> DataFrame:
    """Assign each `node` a group key (`crowd`): the most frequent hot shingle of any set it shares one with.

    Propagating the key from neighbouring sets keeps a group together even if some members lack that shingle.
    """
    per_node = aggregate(
        postings,
        ["node"],
        busiest="max(struct(holders, shingle))",
        listed="collect_list(shingle)",
    )
    labelled_postings = save_step(per_node, "busiest").selectExpr(
        "node", "busiest", "explode(listed) AS shingle"
    )
    propagated = labelled_postings.drop("busiest").join(
        aggregate_by_key(labelled_postings, "shingle", busiest="max(busiest)"),
        "shingle",
    )
    return save_step(
        aggregate(propagated, ["node"], crowd="max(busiest).shingle"), "crowds"
    )


def _find_majority_shingles(members: DataFrame) -> DataFrame:
    """Return the shingles present in most members of each group. Their count is at most twice the mean set size."""
    postings = members.selectExpr("crowd", "explode(shingles) AS shingle")
    frequent_shingles = aggregate(
        postings, ["crowd", "shingle"], holders="count(*)"
    ).filter(f"2 * holders > {CROWDED_SETS}")
    with_group_size = frequent_shingles.join(
        aggregate(members, ["crowd"], members="count(*)"), "crowd"
    )
    return with_group_size.filter("2 * holders > members").select("crowd", "shingle")


def _compute_overlaps(members: DataFrame, reference_sets: DataFrame) -> DataFrame:
    """Return each member's `size`, the size of its group's reference set (`model_size`) and their overlap (`held`)."""
    reference_sets = save_step(
        reference_sets.selectExpr(
            "*", "count(*) OVER (PARTITION BY crowd) AS model_size"
        ),
        "models",
    )
    postings = members.selectExpr(
        "crowd",
        "node",
        "copies",
        "size(shingles) AS size",
        "explode(shingles) AS shingle",
    )
    group_cols = ["crowd", "node", "copies", "size", "model_size"]
    return aggregate(
        postings.join(reference_sets, ["crowd", "shingle"]), group_cols, held="count(*)"
    )
