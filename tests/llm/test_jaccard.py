from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from pitchframe.llm import crowds, jaccard
from pitchframe.llm.components import find_connected_components
from pitchframe.llm.divide_skip import InvertedLists
from pitchframe.llm.words import counts_to_offsets
from tests.llm.corpus import (
    row_multiset,
    documents,
    edge_case_rows,
    generate_words,
    text,
    words_of,
)


def shingle_set(content, width):
    words = [word.encode().lower() for word in words_of(content)]
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force(rows, width, percent):
    shingle_sets = [shingle_set(content, width) for _, content in rows]
    components = [{i} for i in range(len(rows))]
    link_counts = Counter()
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            link_counts.update([left, right])
            for member in (merged := components[left] | components[right]):
                components[member] = merged
    component_ids = [
        min({rows[member][0] for member in component} - {None}, default=None)
        for component in components
    ]
    return Counter(
        (rows[i][0], len(shingle_sets[i]), component_ids[i], link_counts[i])
        for i in range(len(rows))
    )


def corpus():
    rng = Random(1)
    base = generate_words("base", 120)
    chain_words = generate_words("drift", 400)
    footer = text("footer", 70)
    edited = [
        [rng.choice(base) if rng.random() < 0.012 else word for word in base]
        for _ in range(170)
    ]
    texts = [
        *map(" ".join, edited),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 200, 6)),
        *(f"{text(seed, seed)} {footer}" for seed in range(1, 30)),
        *[text("copy", 40)] * 25,
        *(" ".join(generate_words("edge", 23)[:length]) for length in (19, 20, 23)),
        *["two words", "Two\tWORDS", "two", "É", "é", text("no id", 60)],
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *edge_case_rows()]


@pytest.mark.parametrize(
    ("segment_shingles", "crowded", "width", "percent"),
    [(250_000, 1_000, 4, 85), (5_000, 10, 5, 80), (900, 1, 4, 85)],
)
def test_groups_and_links_match_brute_force(
    spark, monkeypatch, segment_shingles, crowded, width, percent
):
    monkeypatch.setattr(jaccard, "SEGMENT_SHINGLES", segment_shingles)
    monkeypatch.setattr(crowds, "CROWDED_SETS", crowded)
    groups_df = jaccard.find_similarity_groups(
        documents(spark, corpus()), width, percent / 100
    )
    assert row_multiset(
        groups_df, "doc_id", "n_shingles", "component_id", "n_links"
    ) == brute_force(corpus(), width, percent)


def test_deduplication_of_dense_clusters_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "SEGMENT_SHINGLES", 3_000)
    monkeypatch.setattr(crowds, "CROWDED_SETS", 2)
    rows = [(doc_id, content) for doc_id, (_, content) in enumerate(corpus())]
    deduplicated_df = jaccard.drop_near_duplicates(documents(spark, rows), 4, 0.85)
    assert row_multiset(deduplicated_df, "doc_id") == Counter(
        {(component,) for _, _, component, _ in brute_force(rows, 4, 85)}
    )


@pytest.fixture
def routes(monkeypatch):
    """Capture the routes DataFrame passed to each search_in_tiles call."""
    captured = []
    original_search = jaccard.search_in_tiles
    monkeypatch.setattr(
        jaccard,
        "search_in_tiles",
        lambda *args: captured.append(args[2]) or original_search(*args),
    )
    return captured


def flood(words, edits):
    """Generate 3,000 distinct near-duplicate texts, each with `edits` words replaced."""
    edit_positions = [
        {(doc_id + 41 * edit) % len(words) for edit in range(edits)}
        for doc_id in range(3_000)
    ]
    return [
        " ".join(
            f"edit{doc_id}" if i in positions else word for i, word in enumerate(words)
        )
        for doc_id, positions in enumerate(edit_positions)
    ]


def test_counts_links_in_dense_cluster_and_searches_only_the_outlier(spark, routes):
    base = generate_words("flood", 200)
    near_duplicates = flood(base, edits=1)
    texts = [
        *near_duplicates,
        near_duplicates[0],
        " ".join(base[22:]),
        " ".join(base[60:]),
    ]
    groups_df = jaccard.find_similarity_groups(documents(spark, enumerate(texts)))
    assert row_multiset(groups_df, "component_id", "n_links") == {
        (0, 3_001): 3_002,
        (3_002, 0): 1,
    }
    assert len(row_multiset(routes[0], "query_id")) == 1


def test_deduplicates_cluster_connected_only_by_its_original_without_searching(
    spark, routes
):
    base = generate_words("flood", 200)
    deduplicated_df = jaccard.drop_near_duplicates(
        documents(spark, enumerate([*flood(base, edits=4), " ".join(base)]))
    )
    assert row_multiset(deduplicated_df, "doc_id") == {(0,): 1}
    assert routes[0].isEmpty()


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    words = generate_words("kept", 200)
    rows = [
        (5, " ".join(words)),
        (3, " ".join(words[2:])),
        (None, " ".join(words[1:])),
        *edge_case_rows(),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = jaccard.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert row_multiset(deduplicated_df, "doc_id", "text") == Counter(
        {rows[1], *edge_case_rows()}
    )


def test_empty_input_returns_no_groups(spark):
    assert jaccard.find_similarity_groups(documents(spark, [])).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_divide_skip_finds_exactly_the_sets_meeting_min_overlap(seed):
    rng = Random(seed)
    sets = [
        sorted(rng.sample(range(i // 9, i // 9 + 30), rng.randint(1, 28)))
        for i in range(400)
    ]
    index = InvertedLists(
        counts_to_offsets([len(members) for members in sets]), np.concatenate(sets)
    )
    for query in rng.sample(sets, 40):
        min_overlap, id_limit = rng.randint(1, len(query)), rng.randint(0, len(sets))
        overlaps = {
            set_id: len({*query} & {*candidate})
            for set_id, candidate in enumerate(sets[:id_limit])
        }
        actual = dict(zip(*index.search(np.array([-1, *query]), min_overlap, id_limit)))
        assert actual == {
            set_id: overlap
            for set_id, overlap in overlaps.items()
            if overlap >= min_overlap
        }


def test_connected_components_converge_on_long_shuffled_chain(spark):
    chain = Random(2).sample(range(60), 60)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        (101, 100),
        (101, 100),
    ]
    roots = dict(
        find_connected_components(
            spark.createDataFrame(edges, "high bigint, low bigint")
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 60), 0) | {101: 100}
