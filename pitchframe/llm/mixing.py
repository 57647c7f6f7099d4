"""Mix sources to target weights by systematic sampling, using only DataFrame operations.

All documents in a source have the same expected sample count. The running sum of these counts is shifted by one
random offset, and a document is sampled once for each integer its interval crosses. Its sample count is therefore
the expected count, rounded up or down. Documents are sorted by size, so the number of words sampled from a source
differs from its target by less than the size of its largest document.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from pitchframe.functions.sql import aggregate, text_literal, with_columns
from pitchframe.llm.steps import (
    DOC_ID,
    ROW_KEY,
    deduplicate_by_key,
    save_step,
    save_step_observing,
    pack_rows,
)
from pitchframe.operators.lookup import Lookup
from pitchframe.operators.ordering import number_rows, with_preceding_sum, with_segments
from pitchframe.session import get_shuffle_partitions

# Heavily duplicated input rows are emitted in batches of this size, spread across tasks to avoid skew.
COPIES_PER_BATCH = 1_000

_WORD_COUNT = r"BIGINT(coalesce(regexp_count(text, r'[^\x20\x09-\x0D]+'), 0))"
_SOURCE_KEY = "IF(source IS NULL, '1', '0' || source)"
_ROW_KEY = f"{ROW_KEY} || BINARY({_SOURCE_KEY})"


@dataclass(frozen=True)
class MixSettings:
    """Source weights and sampling limits for a mix.

    `weights` is either a mapping from source (including None) to weight, where unlisted sources get 0, or a sequence
    assigned round-robin to the sources in code-point order, nulls last. The total budget is `budget` times the corpus
    word count. Each source is capped at `max_repeats` times its own word count; the excess is redistributed by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_repeats: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_repeats) < 0:
            raise ValueError(
                "A recipe needs weights, and none of its numbers may be negative."
            )

    @property
    def weight(self) -> str:
        """SQL expression for a source's weight, based on its `source` or `source_no` column."""
        if not isinstance(self.weights, Mapping):
            literals = ", ".join(f"{float(weight)}D" for weight in self.weights)
            return f"array({literals})[INT((source_no - 1) % {len(self.weights)})]"
        cases = [
            f"WHEN source <=> {'NULL' if name is None else text_literal(name)} THEN {float(weight)}D"
            for name, weight in self.weights.items()
        ]
        return f"CASE {' '.join(cases)} ELSE 0D END"


def plan_mix(docs: DataFrame, settings: MixSettings) -> DataFrame:
    """Return `doc_id`, `size`, `source_size`, `target`, `taken` (words sampled), `copies` and `source` for each row.

    Sizes are in words. Null is treated as its own source. Null texts and texts without words have size 0 and
    are never sampled. Duplicate rows are counted separately. The plan is deterministic for given rows and seed.
    """
    return _compute_copies(docs, settings).select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def mix_sources(docs: DataFrame, settings: MixSettings) -> DataFrame:
    """Emit each row, with all its columns, the number of times given by `plan_mix`.

    Rows with the same id, text and source are emitted as copies of one representative row.
    """
    copy_counts = aggregate(
        _compute_copies(docs, settings).filter("copies > 0"),
        ["row_key"],
        copies="sum(copies)",
    )
    copy_counts, max_copies = save_step_observing(
        copy_counts, "taken", "coalesce(max(copies), 0)"
    )
    deduplicated = deduplicate_by_key(
        pack_rows(docs, f"{_ROW_KEY} AS row_key"), "row_key"
    )
    sampled = deduplicated.join(copy_counts.hint("shuffle_hash"), "row_key")
    if max_copies > COPIES_PER_BATCH:
        batches = sampled.selectExpr(
            "*", f"explode(sequence(0L, copies - 1, {COPIES_PER_BATCH}L)) AS done"
        )
        repartitioned = batches.repartition(
            get_shuffle_partitions(docs.sparkSession), "row_key", "done"
        )
        sampled = with_columns(
            repartitioned, copies=f"least(copies - done, {COPIES_PER_BATCH})"
        )
    return sampled.selectExpr("whole", "explode(sequence(1L, copies))").select(
        "whole.*"
    )


def _compute_copies(docs: DataFrame, settings: MixSettings) -> DataFrame:
    columns = (
        DOC_ID,
        f"{_SOURCE_KEY} AS source_key",
        f"{_WORD_COUNT} AS size",
        f"{_ROW_KEY} AS row_key",
    )
    sizes = save_step(docs.selectExpr(*columns), "sizes")
    with_targets = Lookup.measure(_compute_source_targets(sizes, settings)).join_spread(
        sizes, ["source_key"], "hash(row_key) & 255"
    )

    # Decimal addition is exact, so the sums don't depend on how the rows are partitioned.
    with_expected = with_columns(
        with_targets.drop("source_key"),
        expected="CAST(IF(size = 0, 0, target / source_size) AS DECIMAL(24, 12))",
        draw=f"xxhash64({settings.seed}L, row_key)",
        origin="spark_partition_id()",
    )
    # Only duplicate rows tie on the other sort keys; `origin` (the input partition id) spreads them across segments.
    partition_cols = ["source_no"]
    order_cols = ["size", "draw", "row_key", "origin"]
    cumulative = with_preceding_sum(
        with_segments(with_expected, partition_cols, order_cols),
        partition_cols,
        order_cols,
        "expected",
        "earlier",
    )
    offset_expr = (
        f"pmod(xxhash64({settings.seed}L, source), 1000000000000) * 0.000000000001BD"
    )
    copies_expr = f"BIGINT(floor(earlier + {offset_expr} + expected) - floor(earlier + {offset_expr}))"
    return cumulative.selectExpr(
        "*", f"{copies_expr} AS copies", "copies * size AS taken"
    )


def _compute_source_targets(sizes: DataFrame, settings: MixSettings) -> DataFrame:
    """Compute each source's size and target. The number of sources is unbounded, so they stay in a DataFrame."""
    totals = save_step(
        aggregate(sizes, ["source_key"], source_size="sum(size)"), "source-sizes"
    )
    decoded = with_columns(
        totals, source="IF(source_key = '1', NULL, substring(source_key, 2))"
    )
    weighted = with_columns(
        number_rows(decoded, ["source_key"], "source_no"),
        weight=settings.weight,
        cap=f"{settings.max_repeats} * source_size",
    )
    sources, total_words = save_step_observing(
        weighted, "sources", "coalesce(sum(source_size), 0)"
    )
    scale = _words_per_weight(sources, settings.budget * total_words)
    return with_columns(sources, target=f"least(weight * {scale}D, DOUBLE(cap))").drop(
        "weight", "cap"
    )


def _words_per_weight(sources: DataFrame, budget: float) -> float:
    """Return the word budget per unit of weight, redistributing capped sources' excess until no more hit their cap."""
    scale = 0.0
    while True:
        is_capped = f"cap < weight * {scale}D"
        capped_words, uncapped_weight = sources.selectExpr(
            f"sum(IF({is_capped}, cap, 0))",
            f"DOUBLE(sum(CAST(IF({is_capped}, 0, weight) AS DECIMAL(28, 14))))",
        ).first()
        if (
            not uncapped_weight
            or (new_scale := (budget - capped_words) / uncapped_weight) <= scale
        ):
            return scale
        scale = new_scale
