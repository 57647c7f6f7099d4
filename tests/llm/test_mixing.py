from collections import Counter, defaultdict
from math import ceil, floor
from random import Random

import pytest

from pitchframe.llm.mixing import MixSettings, mix_sources, plan_mix
from tests.llm.corpus import row_multiset, documents, edge_case_rows, text, words_of


def corpus():
    rng = Random(7)
    sources = rng.choices(
        ["hot", "B", "a", "é", "", None, "tiny"], [60, 10, 10, 10, 5, 10, 1], k=600
    )
    rows = [
        (doc_id, text(doc_id, int(rng.lognormvariate(3, 1))), None, name)
        for doc_id, name in enumerate(sources)
    ]
    return [
        *rows,
        *((*row, None, "hot") for row in edge_case_rows()),
        (1, None, None, "wordless"),
    ]


def expected_targets(sizes, weights, max_repeats):
    targets, uncapped_sources = {}, set(sizes)
    while uncapped_sources:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights[name] for name in uncapped_sources
        )
        capped_sources = {
            name
            for name in uncapped_sources
            if weights[name] * scale > max_repeats * sizes[name]
        }
        if not capped_sources:
            return targets | {name: weights[name] * scale for name in uncapped_sources}
        targets |= {name: max_repeats * sizes[name] for name in capped_sources}
        uncapped_sources -= capped_sources
    return targets


@pytest.fixture(scope="module")
def plan(spark):
    return plan_mix(documents(spark, corpus()), MixSettings((1, 2, 3))).collect()


def test_each_source_meets_its_target_within_one_document(plan):
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for _, content, _, source in corpus():
        sizes[source] += len(words_of(content))
    sorted_sources = sorted(sizes, key=lambda name: (name is None, name))
    targets = expected_targets(
        sizes, {name: 1 + i % 3 for i, name in enumerate(sorted_sources)}, 3
    )
    assert len(plan) == len(corpus()) and targets["tiny"] == 3 * sizes["tiny"]

    for row in plan:
        rows_by_source[row.source].append(row)
        sampling_rate = row.size and targets[row.source] / sizes[row.source]
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            floor(sampling_rate) <= row.copies <= ceil(sampling_rate) <= 3
            and row.taken == row.copies * row.size
        )
    for source, rows in rows_by_source.items():
        assert abs(sum(row.taken for row in rows) - targets[source]) <= max(
            row.size for row in rows
        )


def test_plan_depends_on_seed_but_not_on_partitioning(spark, plan, as_if_large):
    assert Counter(
        plan_mix(documents(spark, corpus()[::-1], 7), MixSettings((1, 2, 3))).collect()
    ) == Counter(plan)
    assert Counter(
        plan_mix(documents(spark, corpus()), MixSettings((1, 2, 3), seed=1)).collect()
    ) != Counter(plan)


def test_mix_replicates_rows_as_planned_and_preserves_schema(spark, plan):
    docs_df = documents(spark, corpus())
    mixed_df = mix_sources(docs_df, MixSettings((1, 2, 3)))
    assert mixed_df.dtypes == docs_df.dtypes
    expected = Counter(
        (row.doc_id, row.source) for row in plan for _ in range(row.copies)
    )
    assert row_multiset(mixed_df, "doc_id", "source") == expected


def test_all_copies_of_heavily_duplicated_row_are_emitted_across_partitions(spark):
    mixed_df = mix_sources(
        documents(spark, [(1, "same", None, "web")] * 3_100),
        MixSettings((1,), budget=2),
    )
    partition_sizes = row_multiset(
        mixed_df.selectExpr("spark_partition_id() AS task"), "task"
    )
    assert partition_sizes.total() == 6_200 and len(partition_sizes) > 1


def test_named_weights_with_budget_exceeding_all_caps(spark):
    docs_df = documents(
        spark,
        [(1, "a b", None, "it's"), (2, "c d e", None, None), (3, "f", None, "unnamed")],
    )
    plan_df = plan_mix(
        docs_df, MixSettings({"it's": 0.7, None: 0.3}, budget=100, max_repeats=2)
    )
    assert sorted(plan_df.select("doc_id", "target", "taken").collect()) == [
        (1, 4, 4),
        (2, 6, 6),
        (3, 0, 0),
    ]


def test_empty_input_returns_empty_mix(spark):
    assert mix_sources(documents(spark, []), MixSettings((1,))).collect() == []
