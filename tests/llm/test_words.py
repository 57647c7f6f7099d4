import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitchframe.llm.steps import slice_by_bytes
from pitchframe.llm.words import (
    Words,
    to_fraction,
    ceil_fraction_of,
    count_values_by_group,
)
from tests.llm.corpus import words_of

TEXTS = st.lists(
    st.lists(
        st.sampled_from(["a", "b", "é", "\x00", " ", "\n", "\u00a0", "c" * 15])
    ).map("".join)
)
HYPOTHESIS_SETTINGS = settings(deadline=None, database=None)


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_words_and_hashes_match_reference_split(texts):
    words = Words.of(pa.array(["before", *texts], pa.string())[1:])
    expected = [word for text in texts for word in words_of(text)]
    assert words.strings().to_pylist() == expected
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )


@HYPOTHESIS_SETTINGS
@given(TEXTS, st.integers(1, 5), st.booleans())
def test_shingle_hashes_are_equal_iff_words_are_equal(texts, width, whole_if_short):
    offsets, hashes = Words.of(pa.array(texts, pa.string())).shingles(
        width, whole_if_short
    )
    expected = [
        [
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, whole_if_short and bool(words)))
        ]
        for words in map(words_of, texts)
    ]
    all_shingles = [shingle for shingles in expected for shingle in shingles]
    assert np.diff(offsets).tolist() == list(map(len, expected))
    assert (
        len(set(zip(all_shingles, hashes)))
        == len(set(all_shingles))
        == len(set(hashes))
    )
    assert np.diff(count_values_by_group(offsets, hashes)[0]).tolist() == [
        len(set(shingles)) for shingles in expected
    ]


def test_slices_cover_all_texts_without_splitting_any():
    assert slice_by_bytes(pa.array(["aaa", "b" * 20, "", "cc", "d"]), 4) == [
        slice(0, 2),
        slice(2, 4),
        slice(4, 5),
    ]
    assert slice_by_bytes(pa.array([], pa.string())) == [slice(0, 0)]


def test_thresholds_use_exact_arithmetic():
    assert [ceil_fraction_of(size, to_fraction(0.55)) for size in (20, 100, 101)] == [
        11,
        55,
        56,
    ]
    with pytest.raises(ValueError):
        to_fraction(0)
