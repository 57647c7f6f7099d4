"""Approximate nearest neighbour search by inner product, using an inverted file (IVF) index with early abandoning.

Each vector is assigned to the list of its nearest centroid. The lists are concatenated and split into segments
of bounded size, so an oversized list spans several. A query is routed to the segments of the lists it
probes, where `dimension_scan` prunes most candidates after a few dimensions. The rest are scored exactly.

The number of lists to probe depends on how clustered the data is, so it is calibrated on a sample of queries
answered by brute force. One half of the sample tunes the number of probes, and the other validates the recall.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchframe.functions.sql import aggregate
from pitchframe.llm.dimension_scan import (
    STEP_VECTORS,
    TopK,
    SequentialTest,
    normalize_vectors,
    inner_products,
)
from pitchframe.llm.steps import bounded_sample, save_step, save_step_observing
from pitchframe.llm.tiles import search_in_tiles
from pitchframe.llm.words import (
    lists,
    counts_to_offsets,
    concat_ranges,
    count_values_by_group,
    unpack_list_array,
)

logger = logging.getLogger("pitchframe")

# Total vector components per segment, and the number of queries scanned against a segment at once.
SEGMENT_VALUES = 1_000_000
QUERIES_PER_TILE = 1_000

KMEANS_STEPS = 8
_ROWS_PER_PRODUCT = 1_024
_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class SearchSettings:
    """Settings for building and searching the index.

    The number of lists is about the square root of the vector count, capped at `max_lists`. Centroids
    are fitted on at most `sample_rows` vectors, but every vector is indexed. At most `sample_queries` queries are
    answered by brute force. Enough lists are probed to contain a `coverage` fraction of their true neighbours. If the
    measured recall is below `min_recall`, the search is rerun over all lists with more conservative pruning.
    """

    max_lists: int = 4_096
    sample_rows: int = 32_768
    sample_queries: int = 400
    coverage: float = 0.98
    min_recall: float = 0.9
    block_columns: int = 16
    significance: float = 0.005
    seed: int = 0


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Find the top k rows of `vectors` by inner product for each query, or all rows if there are fewer.

    Both inputs have an integer `vec_id` and an `embedding`. Returns `query_id`, a 1-based `rank`, `vec_id`, the exact
    `score` in double precision, and the measured `recall` of the search. Ties go to the smaller id, and
    rows with the query's own id are excluded.

    Rows are ignored if their id is null, or if their vector is null, zero, not of the most common length, or contains
    a null or non-finite component. Duplicate rows are separate candidates. Queries are deduplicated by id,
    keeping the smallest vector.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    valid_vectors = _filter_valid_vectors(vectors)
    (dimensions,) = valid_vectors.selectExpr(
        "mode() WITHIN GROUP (ORDER BY size(vector))"
    ).first()
    dimension_filter = f"size(vector) = {dimensions or 0}"

    # A query can return at most k copies of a row, so there is no need to index more.
    copy_counts = aggregate(
        valid_vectors.filter(dimension_filter),
        ["vec_id", "vector"],
        copies=f"INT(least(count(*), {k}))",
    )
    rows = copy_counts.selectExpr(
        "vec_id", "explode(array_repeat(vector, copies)) AS vector"
    )
    rows, row_count = save_step_observing(rows, "vectors", "count(*)")
    valid_queries = aggregate(
        _filter_valid_vectors(queries).filter(dimension_filter),
        ["vec_id"],
        vector="min(vector)",
    ).toDF("query_id", "vector")
    valid_queries, query_count = save_step_observing(
        valid_queries, "queries", "count(*)"
    )
    if not query_count:
        return _rank_top_k(
            valid_queries.selectExpr("query_id", "0L AS vec_id", "0D AS score"), k
        ).withColumn("recall", F.lit(1.0))

    vector_sample = (
        bounded_sample(rows, "vec_id, vector", row_count, settings.sample_rows)
        .toArrow()
        .sort_by("vec_id")
    )
    centroids = _fit_centroids(
        _to_matrix(vector_sample["vector"]),
        min(settings.max_lists, isqrt(row_count)),
        settings.seed,
    )
    index = _IvfIndex(rows, centroids)

    query_sample = (
        bounded_sample(valid_queries, "query_id", query_count, settings.sample_queries)
        .toArrow()
        .sort_by("query_id")
    )
    ground_truth = _brute_force_search(index.members, query_sample, k)
    num_probes = index.probes_covering(
        query_sample[::2], ground_truth, settings.coverage
    )
    neighbours = index.search(valid_queries, k, num_probes, settings)
    if (
        recall := _compute_recall(
            neighbours, ground_truth, query_sample[1::2] or query_sample
        )
    ) < settings.min_recall:
        num_probes = len(centroids)
        neighbours = index.search(
            valid_queries, k, num_probes, replace(settings, significance=0)
        )
        recall = _compute_recall(neighbours, ground_truth, query_sample)
    logger.info(
        "Probed %d of %d lists, with a recall of %.3f.",
        num_probes,
        len(centroids),
        recall,
    )
    return neighbours.withColumn("recall", F.lit(recall))


class _IvfIndex:
    """Inverted file index that assigns every vector a `list_no` and a `segment`."""

    def __init__(self, rows: DataFrame, centroids: np.ndarray) -> None:
        self._context = rows.sparkSession.sparkContext
        self._centroids = self._context.broadcast(centroids)
        assigned = save_step(
            rows.withColumn("list_no", _nearest_list(self._centroids)), "lists"
        )

        list_counts = aggregate(assigned, ["list_no"], size="count(*)").toArrow()
        sizes = np.bincount(
            list_counts["list_no"].to_numpy(),
            list_counts["size"].to_numpy(),
            len(centroids),
        ).astype(np.int64)
        starts = counts_to_offsets(sizes)[:-1]
        segment_size = max(1, SEGMENT_VALUES // centroids.shape[1])
        self._sizes = sizes
        self._first_segments = starts // segment_size
        self._segment_counts = np.where(
            sizes > 0,
            (starts + sizes - 1) // segment_size - self._first_segments + 1,
            0,
        )

        start_expr, size_expr = (
            f"array({', '.join(f'{value}L' for value in values)})[list_no]"
            for values in (starts, sizes)
        )
        position_expr = f"{start_expr} + pmod(xxhash64(vec_id, vector), {size_expr})"
        self.members = assigned.selectExpr(
            "*", f"({position_expr}) div {segment_size} AS segment"
        )

    def probes_covering(
        self, queries: pa.Table, ground_truth: pa.Table, coverage: float
    ) -> int:
        """Return the number of probes that covers this fraction of the true neighbours. `queries` must be sorted by id."""
        ground_truth = ground_truth.join(
            queries.select(["query_id"]), "query_id", join_type="left semi"
        )
        if not len(ground_truth):
            return len(self._centroids.value)
        list_ranks = np.argsort(
            np.argsort(
                -_cosine_similarity(
                    _to_matrix(queries["vector"]), self._centroids.value
                )
            )
        )
        query_idx = np.searchsorted(
            queries["query_id"].to_numpy(), ground_truth["query_id"].to_numpy()
        )
        return (
            int(
                np.quantile(
                    list_ranks[query_idx, ground_truth["list_no"].to_numpy()],
                    coverage,
                    method="higher",
                )
            )
            + 1
        )

    def search(
        self, queries: DataFrame, k: int, num_probes: int, settings: SearchSettings
    ) -> DataFrame:
        centroids = self._centroids
        sizes = self._sizes
        first_segments = self._first_segments
        segment_counts = self._segment_counts
        dimensions = centroids.value.shape[1]
        pruning_test = SequentialTest.design(
            dimensions, settings.block_columns, settings.significance, settings.seed
        )
        broadcast_test = self._context.broadcast(vars(pruning_test))

        def compute_probe_mask(vectors: np.ndarray) -> np.ndarray:
            """Mark the lists each query probes: the nearest `num_probes`, plus more until they hold over k rows."""
            order = np.argsort(-_cosine_similarity(vectors, centroids.value))
            is_probed = (np.arange(len(sizes)) < num_probes) | (
                np.cumsum(sizes[order], axis=1) - sizes[order] <= k
            )
            return np.take_along_axis(is_probed, np.argsort(order), axis=1)

        def get_probed_segments(vectors: np.ndarray) -> pa.Array:
            is_probed = compute_probe_mask(vectors)
            _, probed = np.nonzero(is_probed)
            return lists(
                *count_values_by_group(
                    counts_to_offsets(is_probed @ segment_counts),
                    concat_ranges(first_segments[probed], segment_counts[probed]),
                )[:2]
            )

        def search_tile(members: pa.Table, tile_queries: pa.Table) -> pa.Table:
            return _scan_segment(
                members.sort_by("vec_id"),
                tile_queries,
                compute_probe_mask,
                SequentialTest(**broadcast_test.value),
                k,
            )

        segment_col = F.explode(
            _apply_vector_udf(get_probed_segments, "array<bigint>")
        ).alias("segment")
        routes = queries.select("query_id", F.lit(1).alias("weight"), segment_col)
        candidates = search_in_tiles(
            self.members, queries, routes, QUERIES_PER_TILE, search_tile, _RESULT_SCHEMA
        )
        return save_step(_rank_top_k(candidates, k), "neighbours")


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    is_finite = (
        "forall(vector, value -> coalesce(abs(value) < DOUBLE('Infinity'), false))"
    )
    typed = rows.selectExpr(
        "BIGINT(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS vector"
    )
    return typed.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(vector, value -> value <> 0)"
    )


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return candidates.selectExpr("query_id", rank_expr, "* EXCEPT (query_id)").filter(
        f"rank <= {k}"
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return unpack_list_array(vectors)[1].reshape(len(vectors), -1)


def _apply_vector_udf(
    func: Callable[[np.ndarray], pa.Array], return_type: str
) -> Column:
    """Apply `func` to the `vector` column as an Arrow UDF, passing it matrices with a bounded number of rows."""

    def apply(vectors: pa.Array) -> pa.Array:
        matrix = _to_matrix(pa.chunked_array([vectors]))
        starts = range(0, len(matrix), _ROWS_PER_PRODUCT)
        return pa.concat_arrays(
            [func(matrix[start : start + _ROWS_PER_PRODUCT]) for start in starts]
        )

    return F.arrow_udf(apply, return_type)("vector")


def _cosine_similarity(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return normalize_vectors(vectors)[0] @ centroids.T


def _nearest_list(centroids: Broadcast) -> Column:
    return _apply_vector_udf(
        lambda chunk: pa.array(
            _cosine_similarity(chunk, centroids.value).argmax(axis=1), pa.int32()
        ),
        "int",
    )


def _fit_centroids(sample: np.ndarray, num_centroids: int, seed: int) -> np.ndarray:
    """Fit centroids with spherical k-means on the distinct unit vectors of a sample."""
    unit_vectors = np.unique(normalize_vectors(sample)[0], axis=0)
    centroids = np.random.default_rng(seed).permutation(unit_vectors)[:num_centroids]
    chunks = np.array_split(unit_vectors, -(-len(unit_vectors) // _ROWS_PER_PRODUCT))
    for _ in range(KMEANS_STEPS):
        assignments = np.concatenate(
            [(chunk @ centroids.T).argmax(axis=1) for chunk in chunks]
        )
        sums = np.stack(
            [
                np.bincount(assignments, column, len(centroids))
                for column in unit_vectors.T
            ],
            axis=1,
        )
        centroids, _ = normalize_vectors(
            np.where(sums.any(axis=1, keepdims=True), sums, centroids)
        )
    return centroids


def _scan_segment(
    members: pa.Table,
    tile_queries: pa.Table,
    compute_probe_mask: Callable,
    pruning_test: SequentialTest,
    k: int,
) -> pa.Table:
    """Return the top k vectors in a segment for each query, considering only the lists it probes."""
    ids = members["vec_id"].to_numpy()
    list_numbers = members["list_no"].to_numpy()
    query_ids = tile_queries["query_id"].to_numpy()
    top_k = TopK(len(query_ids), k)
    if members and tile_queries:
        vectors = _to_matrix(members["vector"])
        query_vectors = _to_matrix(tile_queries["vector"])
        blocks = (pruning_test.blocks(query_vectors), pruning_test.blocks(vectors))
        is_probed = compute_probe_mask(query_vectors)
        for list_no in np.unique(list_numbers):
            list_queries = np.flatnonzero(is_probed[:, list_no])
            list_rows = np.flatnonzero(list_numbers == list_no)
            for start in range(0, len(list_rows), STEP_VECTORS):
                query_idx, row_idx = pruning_test.survivors(
                    *blocks,
                    list_queries,
                    list_rows[start : start + STEP_VECTORS],
                    top_k.bars,
                )
                is_not_self = query_ids[query_idx] != ids[row_idx]
                query_idx = query_idx[is_not_self]
                row_idx = row_idx[is_not_self]
                top_k.offer(
                    query_idx,
                    row_idx,
                    inner_products(query_vectors, vectors, query_idx, row_idx),
                )
    query_idx, row_idx, scores = top_k.settle()
    return pa.table(
        {"query_id": query_ids[query_idx], "vec_id": ids[row_idx], "score": scores}
    )


def _brute_force_search(members: DataFrame, queries: pa.Table, k: int) -> pa.Table:
    """Find the exact neighbours and their list numbers for a bounded set of queries, in one pass over all vectors."""
    broadcast_queries = members.sparkSession.sparkContext.broadcast(
        (queries["query_id"].to_numpy(), _to_matrix(queries["vector"]))
    )

    def find_top_k_per_batch(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        query_ids, query_vectors = broadcast_queries.value
        for batch in batches:
            table = pa.table(batch).sort_by("vec_id")
            ids = table["vec_id"].to_numpy()
            vectors = _to_matrix(table["vector"])
            top_k = TopK(len(query_vectors), k)
            for start in range(0, len(ids), STEP_VECTORS):
                scores = query_vectors @ vectors[start : start + STEP_VECTORS].T
                is_not_self = query_ids[:, None] != ids[start : start + STEP_VECTORS]
                query_idx, row_idx = np.nonzero(
                    is_not_self & (scores >= top_k.bars[:, None])
                )
                top_k.offer(query_idx, start + row_idx, scores[query_idx, row_idx])
            query_idx, row_idx, _ = top_k.settle()
            scores = inner_products(query_vectors, vectors, query_idx, row_idx)
            columns = [
                query_ids[query_idx],
                ids[row_idx],
                scores,
                table["list_no"].to_numpy()[row_idx],
            ]
            yield pa.record_batch(columns, ["query_id", "vec_id", "score", "list_no"])

    return _rank_top_k(
        members.mapInArrow(find_top_k_per_batch, f"{_RESULT_SCHEMA}, list_no int"), k
    ).toArrow()


def _compute_recall(
    neighbours: DataFrame, ground_truth: pa.Table, queries: pa.Table
) -> float:
    """Return the fraction of the queries' true neighbours that were retrieved. A row with a tied score also counts."""
    ground_truth = ground_truth.join(
        queries.select(["query_id"]), "query_id", join_type="left semi"
    )
    retrieved = neighbours.filter(
        F.col("query_id").isin(queries["query_id"].to_pylist())
    ).toArrow()
    with_cutoff = retrieved.join(
        ground_truth.group_by("query_id").aggregate([("score", "min")]),
        "query_id",
        join_type="inner",
    )
    return (
        np.count_nonzero(
            with_cutoff["score"].to_numpy() >= with_cutoff["score_min"].to_numpy()
        )
        / len(ground_truth)
        if ground_truth
        else 1.0
    )
