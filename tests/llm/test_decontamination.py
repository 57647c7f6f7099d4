import re
from collections import Counter
from random import Random

import pytest

from pitchframe.llm import decontamination
from tests.llm.corpus import (
    row_multiset,
    documents,
    edge_case_rows,
    generate_words,
    text,
    with_conflicting_columns,
)

ITEMS = [
    *(
        (item_id, text(("item", item_id), num_words))
        for item_id, num_words in enumerate([5, 6, 9, 14, 24, 37, 59, 130, 400])
    ),
    (20, "too short"),
    (21, None),
    (22, ""),
    (3, text(("item", 3), 14)),
    (23, text(("item", 4), 24)),
]


def benchmark(spark, items=ITEMS):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id bigint, text string")
    )


def shingle_set(content):
    words = re.findall(r"[^\W_]+", (content or "").lower())
    return set(zip(*(words[offset:] for offset in range(5))))


def corpus():
    rng, texts = Random(3), []
    for _, item in ITEMS[:9]:
        words = item.split()
        for fraction in (1, 0.9, 0.85, 0.8, 0.7, 0.3):
            texts.append(
                " ".join(
                    [
                        *generate_words(len(texts), 300),
                        *words[: round(fraction * len(words))],
                        *generate_words(fraction, 50),
                    ]
                )
            )
        texts.append(
            " ".join(word if rng.random() > 0.03 else "other" for word in words)
        )
    texts.append("“" + ",\u00a0".join(ITEMS[5][1].upper().split()) + "”")
    texts.append(f"{text('long', 30_000)} {ITEMS[2][1]} {ITEMS[6][1]}")
    return [*enumerate(texts), (None, ITEMS[1][1]), (0, texts[0]), *edge_case_rows()]


def brute_force():
    docs = [(doc_id, shingle_set(content)) for doc_id, content in corpus()]
    items = [
        (item_id, shingles)
        for item_id, content in ITEMS
        if (shingles := shingle_set(content))
    ]
    scored_pairs = {
        (doc_id, item_id, len(item_shingles & doc_shingles) / len(item_shingles))
        for doc_id, doc_shingles in docs
        for item_id, item_shingles in items
    }
    return {pair for pair in scored_pairs if pair[2] >= 0.8}


@pytest.mark.parametrize("block_shingles", [5_000_000, 250])
def test_contained_items_match_brute_force(spark, monkeypatch, block_shingles):
    monkeypatch.setattr(decontamination, "BLOCK_SHINGLES", block_shingles)
    result_df = decontamination.find_contained_items(
        documents(spark, corpus()), benchmark(spark)
    )
    assert row_multiset(result_df, "doc_id", "item_id", "containment") == Counter(
        brute_force()
    )


def test_flags_and_drops_contaminated_rows_regardless_of_doc_id(spark):
    rows = [
        (1, ITEMS[4][1]),
        (1, "a clean text under the same id"),
        (None, ITEMS[0][1]),
        *edge_case_rows(),
    ]
    docs_df = documents(spark, rows)
    flagged_rows = decontamination.flag_contamination(
        docs_df, benchmark(spark)
    ).collect()
    assert len(flagged_rows) == len(rows)
    assert {
        row.doc_id: (row.item_ids, row.containment)
        for row in flagged_rows
        if row.contaminated
    } == {
        1: ([4, 23], 1),
        None: ([0], 1),
    }
    clean_df = decontamination.drop_contaminated(docs_df, benchmark(spark))
    assert clean_df.dtypes == docs_df.dtypes
    assert row_multiset(clean_df, "doc_id", "text") == Counter(
        [rows[1], *edge_case_rows()]
    )


def test_empty_inputs_return_no_matches(spark):
    assert (
        decontamination.find_contained_items(
            documents(spark, edge_case_rows()), benchmark(spark, [])
        ).count()
        == 0
    )
    assert (
        decontamination.flag_contamination(
            documents(spark, []), benchmark(spark)
        ).count()
        == 0
    )
