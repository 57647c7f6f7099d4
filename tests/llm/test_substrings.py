from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from pitchframe.llm import substrings
from pitchframe.llm.lempel_ziv import ReferenceBlock
from tests.llm.corpus import (
    row_multiset,
    documents,
    edge_case_rows,
    generate_words,
    text,
    words_of,
)


def brute_force(rows, window):
    words_by_doc = [words_of(content) for _, content in rows]
    ngrams_by_doc = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in words_by_doc
    ]
    ngram_counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    expected = Counter()
    for (doc_id, _), words, ngrams in zip(rows, words_by_doc, ngrams_by_doc):
        removed = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(window)
        }
        cleaned_text = " ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        expected[doc_id, len(words), len(removed), cleaned_text] += 1
    return expected


def corpus(window):
    rng = Random(window)
    source = generate_words("source", 300)
    excerpts = [
        source[start : start + window + extra]
        for start in range(0, 200, 23)
        for extra in (-1, 0, 1, 30)
    ]
    texts = [
        *(
            f"{text(i, i)}\n{' '.join(excerpt)}\t{text(-i, 20)}"
            for i, excerpt in enumerate(excerpts)
        ),
        *(
            f"{text(('a', i), 40)} {text('line', window // 2)} {text(('b', i), 40)}"
            for i in range(20)
        ),
        *(" ".join(rng.choices(["a", "b"], [9, 1], k=150)) for _ in range(10)),
        *[text("copy", 90)] * 4,
        text("copy", 90).upper(),
        f"{text('self', window)} {text('between', 9)} {text('self', window)}",
        " ".join(["same"] * window),
        " ".join(["again"] * (window + 1)),
        " ".join(["tick", "tock"] * 500),
    ]
    return [*enumerate(texts), *edge_case_rows()]


@pytest.mark.parametrize(
    ("window", "crowded", "block_words"),
    [(35, 2_000, 500_000), (35, 2, 900), (7, 5, 4_000)],
)
def test_removed_words_match_brute_force(
    spark, monkeypatch, window, crowded, block_words
):
    monkeypatch.setattr(substrings, "CROWDED_PASSAGES", crowded)
    monkeypatch.setattr(substrings, "BLOCK_WORDS", block_words)
    cleaned_df = substrings.remove_repeated_passages(
        documents(spark, corpus(window)), window
    )
    assert row_multiset(
        cleaned_df, "doc_id", "n_words", "n_removed", "kept_words"
    ) == brute_force(corpus(window), window)


def test_removes_repeated_spans_and_preserves_remaining_text(spark):
    rows = [
        (1, "é  one\na b c d\ttwo a b c"),
        (2, "b c\nd"),
        (3, " untouched \n text "),
        (4, None),
    ]
    cleaned_df = substrings.remove_repeated_passages(documents(spark, rows), 3)
    assert {row.doc_id: (row.text, row.spans) for row in cleaned_df.collect()} == {
        1: ("é  one\n\ttwo ", [(2, 4), (7, 3)]),
        2: ("", [(0, 3)]),
        3: (" untouched \n text ", []),
        4: (None, []),
    }


def test_finds_window_spanning_factor_boundary():
    block = ReferenceBlock(
        pa.array(["a b c d e x", "a b c d", "c d e"]), np.ones(3), window=3
    )
    assert set(zip(*block.long_factors())) == {
        (0, 0, 4),
        (0, 2, 3),
        (1, 0, 4),
        (2, 0, 3),
    }


def test_empty_input_returns_no_rows(spark):
    assert substrings.remove_repeated_passages(documents(spark, [])).count() == 0
