"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles.

A set of n shingles can only be similar to a set that appears in at least T = ceil(threshold * n) of its
inverted lists, so the join runs one T-occurrence search per set:

1. Prefilter documents with more than n - T shingles that occur in no other document, as they cannot reach T.
2. Deduplicate the remaining sets, keeping a copy count for each.
3. Use `crowds` to find large clusters of near duplicates whose internal links need no search.
4. Sort the sets so that similar ones are close, clusters first, and split them into index segments of bounded size.
5. Route each set to every segment where an earlier set outside its cluster shares one of its n - T + 1 shortest lists.
6. Run DivideSkip there to find the sets that reach T. Count the links and reduce them to a spanning forest locally.

The cost of a cluster is therefore linear in its size. A set that is similar to m others without sharing a cluster
with them costs m / 64 page steps. This work is distributed across tiles, and the pairs are never shuffled.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchframe.functions.sql import aggregate
from pitchframe.llm.components import find_connected_components
from pitchframe.llm.crowds import ClusterVerifier, clique, find_clusters, star
from pitchframe.llm.divide_skip import InvertedLists
from pitchframe.llm.steps import (
    DOC_ID,
    ROW_KEY,
    deduplicate_by_key,
    apply_text_udf,
    aggregate_by_key,
    save_step,
    pack_rows,
)
from pitchframe.llm.tiles import search_in_tiles
from pitchframe.llm.words import (
    Words,
    to_fraction,
    keep,
    lists,
    ceil_fraction_of,
    count_values_by_group,
    unpack_list_array,
)
from pitchframe.operators.ordering import with_preceding_sum, with_segments

# Shingles per index segment. Each set counts as at least `MIN_WEIGHT`, which also bounds the sets per segment.
SEGMENT_SHINGLES = 250_000
MIN_WEIGHT = 256

# Step 1 only needs a lower bound on the shingles unique to a document, so it counts those whose
# fingerprints fall in this fraction of the hash range. Documents that pass are searched in full.
PREFILTER_FRACTION = 0.3

_ROW_HASH = "xxhash64(doc_id, text)"


def find_similarity_groups(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for each row.

    Text is split on whitespace and ASCII letters are lowercased. A document's shingle set holds its distinct
    runs of `width` words, or a single shingle of all its words if it has fewer. Two rows are linked if their
    Jaccard similarity is at least `threshold`, so duplicate rows are linked to each other. Null and blank
    texts have an empty set and no links. `component_id` is the smallest id in the row's connected component,
    including its own, and is null only if all of those ids are null.
    """
    grouped = _assign_groups(docs, width, to_fraction(threshold), clique)
    return grouped.select("doc_id", "n_shingles", "component_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each group from `find_similarity_groups`, with all its columns.

    Rows with the same id and text are deduplicated even if they have no words.
    """
    retained_keys = (
        _assign_groups(docs, width, to_fraction(threshold), star)
        .filter("is_keeper")
        .select("row_key")
    )
    deduplicated = deduplicate_by_key(
        pack_rows(docs, f"{ROW_KEY} AS row_key"), "row_key"
    )
    return deduplicated.join(retained_keys, "row_key", "left_semi").select("whole.*")


def _assign_groups(
    docs: DataFrame, width: int, share: Fraction, verifier: ClusterVerifier
) -> DataFrame:
    """Assign each row its group and `is_keeper` flag. `n_links` treats all rows in a cluster as linked."""
    shingled = save_step(_prefilter_documents(docs, width, share), "shingled")
    representative_expr = "min(struct(doc_id IS NULL AS lacks_id, doc_id, row_key))"
    distinct_sets = aggregate(
        shingled.filter("shingles IS NOT NULL"),
        ["digest"],
        shingles="first(shingles)",
        copies="count(*)",
        keeper=representative_expr,
    )
    sets = save_step(
        distinct_sets.selectExpr("*", "monotonically_increasing_id() AS node"), "sets"
    )

    prefixes = _build_prefixes(sets, share)
    clusters = find_clusters(sets, prefixes, share, verifier)
    segment_links = _search_segments(sets, _assign_segments(prefixes, clusters), share)
    links = save_step(
        segment_links.unionByName(clusters.withColumnRenamed("cluster", "tied")),
        "links",
    )
    roots = find_connected_components(
        links.filter("node <> tied").selectExpr(
            "greatest(node, tied) AS high", "least(node, tied) AS low"
        )
    )
    sets_with_root = (
        sets.drop("shingles")
        .join(roots, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    groups = (
        sets_with_root.drop("keeper")
        .join(aggregate(links, ["node"], partners="sum(partners)"), "node", "left")
        .join(aggregate_by_key(sets_with_root, "root", keeper="min(keeper)"), "root")
    )
    return shingled.join(groups, "digest", "left").selectExpr(
        "doc_id",
        "row_key",
        "n_shingles",
        "coalesce(keeper.doc_id, doc_id) AS component_id",
        "coalesce(copies - 1, 0) + coalesce(partners, 0) AS n_links",
        "coalesce(keeper.row_key = row_key, true) AS is_keeper",
    )


def _shingle_set(width: int, part: float = 1) -> Column:
    """Return each text's sorted, distinct shingle fingerprints that fall in the lowest `part` of the hash range."""
    max_fingerprint = int(part * 2**64) - 2**63 - 1

    def compute_shingles(texts: pa.Array) -> pa.Array:
        offsets, shingles = Words.of(pc.ascii_lower(texts)).shingles(
            width, whole_if_short=True
        )
        offsets, shingles, _ = count_values_by_group(
            *keep(offsets, shingles, shingles <= max_fingerprint)
        )
        return lists(offsets, shingles)

    return apply_text_udf(compute_shingles, "array<bigint>")


def _min_overlap(size: str, share: Fraction) -> str:
    """Return a SQL expression for T, the minimum overlap a set of this size needs to be similar to another."""
    return f"(({size} * {share.numerator}L + {share.denominator - 1}) div {share.denominator})"


def _prefilter_documents(docs: DataFrame, width: int, share: Fraction) -> DataFrame:
    """Return every row with its set's size and digest. `shingles` is null for rows that cannot have a link."""
    hashed = docs.selectExpr("doc_id", "text", f"{_ROW_HASH} AS owner")
    postings = hashed.select(
        "owner", F.explode(_shingle_set(width, PREFILTER_FRACTION)).alias("shingle")
    )
    singletons = aggregate(
        postings, ["shingle"], holders="count(*)", owner="max(owner)"
    ).filter("holders = 1")
    singleton_counts = save_step(
        aggregate(singletons, ["owner"], alone="count(*)"), "screen"
    )

    shingled = hashed.join(
        singleton_counts.hint("shuffle_hash"), "owner", "left"
    ).withColumn("shingles", _shingle_set(width))
    return shingled.selectExpr(
        DOC_ID,
        f"{ROW_KEY} AS row_key",
        "BIGINT(size(shingles)) AS n_shingles",
        "unhex(lpad(hex(xxhash64(shingles)), 16, '0') || lpad(hex(xxhash64(1, shingles)), 16, '0')) AS digest",
        f"IF(n_shingles > 0 AND n_shingles - coalesce(alone, 0) >= {_min_overlap('n_shingles', share)}, shingles, NULL)"
        " AS shingles",
    )


def _build_prefixes(sets: DataFrame, share: Fraction) -> DataFrame:
    """Return the `rarest`, `commonest` and `smallest` shared shingles of each set that shares at least T with others.

    Shingles are ordered by inverted list length. For prefix filtering, two similar sets must have a common
    shingle among the first n - T + 1 of each.
    """
    postings = sets.selectExpr(
        "node", "size(shingles) AS n_shingles", "explode(shingles) AS shingle"
    )
    shared_postings = postings.join(
        aggregate_by_key(postings, "shingle", having="holders > 1", holders="count(*)"),
        "shingle",
    )
    ordered = aggregate(
        shared_postings,
        ["node", "n_shingles"],
        listed="sort_array(collect_list(struct(holders, shingle)))",
    )
    slack_expr = f"size(listed) - {_min_overlap('n_shingles', share)}"
    candidates = ordered.filter(f"{slack_expr} >= 0").selectExpr(
        "node",
        f"greatest(n_shingles, {MIN_WEIGHT}) AS weight",
        f"slice(listed.shingle, 1, INT({slack_expr} + 1)) AS rarest",
        "element_at(listed, -1).shingle AS commonest",
        "array_min(listed.shingle) AS smallest",
    )
    return save_step(candidates, "prefixes")


def _assign_segments(prefixes: DataFrame, clusters: DataFrame) -> DataFrame:
    """Assign each set its index `position`, its `segment` and its `horizon`, the exclusive upper bound of its search.

    `horizon` is the start position of the set's cluster, or its own position if it is unclustered.
    """
    flagged = prefixes.join(clusters.drop("partners"), "node", "left").selectExpr(
        "*", "cluster IS NULL AS is_loose"
    )
    order_cols = ["is_loose", "cluster", "commonest", "smallest", "node"]
    positioned = with_preceding_sum(
        with_segments(flagged, [], order_cols), [], order_cols, "weight", "position"
    )
    segment_expr = f"position div {SEGMENT_SHINGLES} AS segment"
    positioned = save_step(
        positioned.selectExpr(
            "node", "cluster", "weight", "rarest", "position", segment_expr
        ),
        "segments",
    )

    unclustered = positioned.filter("cluster IS NULL")
    clustered = positioned.filter("cluster IS NOT NULL")
    clustered = clustered.join(
        aggregate_by_key(clustered, "cluster", horizon="min(position)"), "cluster"
    )
    return unclustered.selectExpr("*", "position AS horizon").unionByName(clustered)


def _route_to_segments(segmented: DataFrame) -> DataFrame:
    """Return the segments each set must search. Routes are computed once for all horizons in a `home` segment."""
    postings = segmented.selectExpr(
        "*", f"horizon div {SEGMENT_SHINGLES} AS home", "explode(rarest) AS shingle"
    )
    shingle_segments = aggregate(
        postings, ["shingle", "segment"], earliest="min(position)"
    )
    candidate_routes = (
        postings.select("shingle", "home")
        .distinct()
        .join(shingle_segments, "shingle")
        .filter("segment <= home")
    )
    routes = (
        postings.drop("segment")
        .join(candidate_routes, ["shingle", "home"])
        .filter("earliest < horizon")
    )
    return routes.selectExpr("node AS query_id", "segment", "weight").distinct()


def _search_segments(
    sets: DataFrame, segmented: DataFrame, share: Fraction
) -> DataFrame:
    """Return, per tile, each linked set's `node`, its link count (`partners`) and its local component root (`tied`)."""

    def search_tile(members: pa.Table, queries: pa.Table) -> pa.Table:
        return _link_similar_sets(members.sort_by("position"), queries, share)

    positions = segmented.select("node", "position", "horizon", "segment")
    members = sets.select("node", "copies", "shingles").join(positions, "node")
    queries = members.selectExpr("node AS query_id", "copies", "shingles", "horizon")
    schema = "node bigint, partners bigint, tied bigint"
    return search_in_tiles(
        members,
        queries,
        _route_to_segments(segmented),
        2 * SEGMENT_SHINGLES,
        search_tile,
        schema,
    )


def _link_similar_sets(
    members: pa.Table, queries: pa.Table, share: Fraction
) -> pa.Table:
    """Link each query to the similar members positioned before its `horizon`, so each pair is counted once."""
    offsets, shingles = unpack_list_array(members["shingles"])
    index = InvertedLists(offsets, shingles)
    sizes = np.diff(offsets)
    query_offsets, query_shingles = unpack_list_array(queries["shingles"])
    search_limits = np.searchsorted(
        members["position"].to_numpy(), queries["horizon"].to_numpy()
    )

    nodes = np.concatenate([members["node"].to_numpy(), queries["query_id"].to_numpy()])
    copies = np.concatenate(
        [members["copies"].to_numpy(), queries["copies"].to_numpy()]
    )
    link_counts = np.zeros_like(nodes)
    roots = nodes.copy()
    for query_idx, limit in enumerate(search_limits.tolist()):
        query_set = query_shingles[
            query_offsets[query_idx] : query_offsets[query_idx + 1]
        ]
        candidates, overlaps = index.search(
            query_set, ceil_fraction_of(len(query_set), share), limit
        )
        matches = candidates[
            overlaps
            >= ceil_fraction_of(len(query_set) + sizes[candidates] - overlaps, share)
        ]
        if len(matches):
            node_idx = len(sizes) + query_idx
            link_counts[node_idx] += copies[matches].sum()
            link_counts[matches] += copies[node_idx]
            merged_roots = np.union1d(roots[matches], roots[node_idx])
            roots[np.isin(roots, merged_roots)] = merged_roots[0]
    return pa.table({"node": nodes, "partners": link_counts, "tied": roots}).filter(
        link_counts > 0
    )
