"""A weakly supervised document quality classifier.

Heuristic labelling functions vote on every document. A label model estimates their accuracies from their
overlaps, and its posteriors are the soft labels for a logistic regression over hashed words and word shapes.
The regression also scores documents on which the labelling functions abstain or disagree.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchframe.functions.sql import aggregate
from pitchframe.llm.steps import (
    DOC_ID,
    bounded_sample,
    apply_text_udf,
    save_step,
    save_step_observing,
)
from pitchframe.llm.weak_labels import LabellingFunction, LabelModel
from pitchframe.llm.words import (
    Words,
    lists,
    mix64,
    counts_to_offsets,
    dictionary_encode_words,
    to_struct_array,
    count_values_by_group,
)

LABELLERS = (
    LabellingFunction("few_plain_words", "plain < 0.7", "n_words >= 5"),
    LabellingFunction("words_without_letters", "letterless > 0.3", "n_words >= 10"),
    LabellingFunction("symbols", "with_symbols > 0.2", "n_words >= 5"),
    LabellingFunction("shouting", "shouted > 0.4", "n_words >= 5"),
    LabellingFunction("exclamations", "exclaimed > 0.3", "n_words >= 5"),
    LabellingFunction("few_function_words", "short_plain < 0.08", "n_words >= 40"),
    LabellingFunction("stuttering", "stuttered > 0.2", "n_words >= 10"),
    LabellingFunction("repeated_phrases", "distinct_pairs < 0.4", "n_words >= 10"),
    LabellingFunction(
        "small_vocabulary", "distinct_words * sqrt(n_words) < 2.5", "n_words >= 20"
    ),
)

# Common English insults. Toxicity is measured separately from quality, since abusive text can be well written.
INSULTS = (
    "bastard",
    "cretin",
    "dimwit",
    "dumb",
    "fool",
    "idiot",
    "imbecile",
    "jerk",
    "loser",
    "moron",
    "pathetic",
    "scum",
    "scumbag",
    "stupid",
    "worthless",
)

NUM_FEATURES = 2**18

# Character class bit flags. A word's shape is the bitwise OR of the flags of its characters.
LOWER, UPPER, DIGIT, PUNCTUATION, EXCLAMATION, SYMBOL, BEYOND_ASCII = (
    1 << bit for bit in range(7)
)
_CHAR_CLASSES = {
    0: whitespace,
    LOWER: ascii_lowercase,
    UPPER: ascii_uppercase,
    DIGIT: digits,
    PUNCTUATION: ".,;:?'\"()-",
    EXCLAMATION: "!",
}
_BYTE_TO_CLASS = np.array(
    [
        next(
            (flag for flag, chars in _CHAR_CLASSES.items() if chr(byte) in chars),
            SYMBOL,
        )
        for byte in range(128)
    ]
    + [BEYOND_ASCII] * 128,
    np.uint8,
)

_RATIO_SIGNALS = (
    "plain",
    "short_plain",
    "letterless",
    "with_symbols",
    "shouted",
    "exclaimed",
    "stuttered",
    "distinct_words",
    "distinct_pairs",
)


@dataclass(frozen=True)
class QualityScorer:
    """A linear model over hashed features, and the label model that produced its training labels."""

    label_model: LabelModel
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labellers: Sequence[LabellingFunction] = LABELLERS,
        max_training_docs: int = 30_000,
    ) -> QualityScorer:
        """Fit the label model on all documents, and the scorer on at most `max_training_docs` of them.

        Labellers are SQL expressions over `n_words` and the ratios from `text_signals`. Texts without words are
        excluded from training; if none remain, the scorer predicts the label model's prior for every text.
        """
        label_model = LabelModel.fit(
            docs.select(text_signals().alias("signals")).select("signals.*"), labellers
        )
        sample = bounded_sample(
            docs.select("doc_id", "text"),
            "doc_id, text",
            docs.count(),
            max_training_docs,
        )
        examples = (
            sample.repartition(docs.sparkSession.sparkContext.defaultParallelism)
            .select(
                text_signals().alias("signals"),
                apply_text_udf(_feature_vectors, VectorUDT()).alias("features"),
            )
            .select("signals.*", "features")
            .selectExpr("features", "n_words", f"{label_model.posterior} AS good")
        )
        examples, n_nonempty = save_step_observing(
            examples, "examples", "count_if(n_words > 0)"
        )
        if not n_nonempty:
            prior = label_model.good_share
            return cls(
                label_model, np.zeros(NUM_FEATURES), float(np.log(prior / (1 - prior)))
            )

        # Represent each soft label as one positive and one negative example, weighted by the posterior.
        soft_label_expr = (
            "stack(2, 1D, good + 1e-3, 0D, 1 - good + 1e-3) AS (label, weight)"
        )
        estimator = LogisticRegression(
            weightCol="weight", regParam=1e-5, standardization=False, maxIter=60
        )
        model = estimator.fit(
            examples.filter("n_words > 0").selectExpr("features", soft_label_expr)
        )
        return cls(label_model, model.coefficients.toArray(), model.intercept)

    def score(
        self,
        docs: DataFrame,
        threshold: float = 0.5,
        insults: Sequence[str] = INSULTS,
        max_insult_ratio: float = 0.002,
    ) -> DataFrame:
        """Return `doc_id`, `quality_score` (0 to 1), `is_quality`, `n_insults`, `is_toxic` and `keep` for each row.

        A text without words scores 0. A text is toxic if more than `max_insult_ratio` of its words are `insults`
        or their plurals (case-insensitive). `keep` is true if the score reaches `threshold` and the text is not toxic.
        """
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(self.weights)
        intercept = self.intercept
        insult_terms = pa.array(
            [word.lower() + suffix for word in insults for suffix in ("", "s")],
            pa.string(),
        )

        def score_batch(texts: pa.Array) -> pa.Array:
            offsets, buckets, values = _hash_features(Words.of(texts))
            text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
            margins = (
                np.bincount(
                    text_indices, broadcast_weights.value[buckets] * values, len(texts)
                )
                + intercept
            )
            scores = np.where(
                np.diff(offsets) > 0, np.exp(-np.logaddexp(0, -margins)), 0
            )

            offsets, word_ids, vocabulary = dictionary_encode_words(texts)
            is_insult = pc.is_in(vocabulary, insult_terms).to_numpy(
                zero_copy_only=False
            )[word_ids]
            insult_counts = np.diff(counts_to_offsets(is_insult)[offsets])
            is_toxic = insult_counts > max_insult_ratio * np.diff(offsets)
            return to_struct_array(
                quality_score=scores,
                is_quality=scores >= threshold,
                n_insults=insult_counts,
                is_toxic=is_toxic,
            )

        score_col = apply_text_udf(
            score_batch,
            "quality_score double, is_quality boolean, n_insults bigint, is_toxic boolean",
        )
        scored = docs.select(F.expr(DOC_ID), score_col.alias("verdict")).select(
            "doc_id", "verdict.*"
        )
        return scored.selectExpr("*", "is_quality AND NOT is_toxic AS keep")


def learn_insults(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled_docs: int = 10_000,
    min_count: int = 6,
    max_words: int = 5_000,
) -> list[str]:
    """Return the words, in any language, that occur almost exclusively in documents marked `toxic` in `labels`.

    At most `max_labelled_docs` documents are read; null labels are ignored. Occurrences are deduplicated by label
    and preceding word, so duplicate texts do not inflate the counts. Returns the top `max_words` by toxic count.
    """
    doc_labels = aggregate(
        labels.filter("toxic IS NOT NULL"), ["doc_id"], toxic="bool_or(BOOLEAN(toxic))"
    )
    sample = save_step(
        bounded_sample(doc_labels, "doc_id", doc_labels.count(), max_labelled_docs),
        "labels",
    )
    words_expr = r"regexp_extract_all(lower(text), r'\p{L}+', 0)"
    tokenized = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .selectExpr("toxic", f"{words_expr} AS word")
    )
    bigrams = tokenized.selectExpr(
        "toxic", "inline(arrays_zip(word, array_prepend(word, '')))"
    ).filter("word IS NOT NULL")
    word_counts = aggregate(
        bigrams.distinct(),
        ["word"],
        toxic="count_if(toxic)",
        clean="count_if(NOT toxic)",
    )
    toxic_words = word_counts.filter(
        f"toxic >= {min_count} AND toxic >= 20 * clean"
    ).orderBy(F.desc("toxic"), "word")
    return [row.word for row in toxic_words.limit(max_words).collect()]


def text_signals() -> Column:
    """Return a struct column of the `text` signals available to labellers: `n_words` and these word ratios.

    `plain` (letters and ordinary punctuation, not all capitals), `short_plain` (plain and up to three bytes),
    `letterless`, `with_symbols`, `shouted`, `exclaimed`, `stuttered` (equal to the previous word),
    `distinct_words` and `distinct_pairs`. All are language-independent, and 0 for a text without words.
    """
    return apply_text_udf(
        _compute_signals,
        ", ".join(["n_words bigint", *(f"{name} double" for name in _RATIO_SIGNALS)]),
    )


def _described(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and shape bitmask of each word."""
    return words.hashes(), np.bitwise_or.reduceat(
        _BYTE_TO_CLASS.take(words.data), words.begins
    )


def _lag_values(words: Words, values: np.ndarray) -> np.ndarray:
    """Return the previous word's value for each word, or 0 at the start of a text."""
    shifted = np.roll(values, 1)
    shifted[words.offsets[:-1][words.counts > 0]] = 0
    return shifted


def _compute_signals(texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    hashes, shapes = _described(words)
    prev_hashes = _lag_values(words, hashes)
    is_all_caps = (shapes & (UPPER | LOWER) == UPPER) & (words.lengths > 1)
    has_letter = shapes & (LOWER | UPPER | BEYOND_ASCII) > 0
    is_plain = has_letter & ~is_all_caps & (shapes & (DIGIT | SYMBOL) == 0)
    counts = {
        "plain": words.total(is_plain),
        "short_plain": words.total(is_plain & (words.lengths <= 3)),
        "letterless": words.total(~has_letter),
        "with_symbols": words.total(shapes & SYMBOL > 0),
        "shouted": words.total(is_all_caps),
        "exclaimed": words.total(shapes & EXCLAMATION > 0),
        "stuttered": words.total(hashes == prev_hashes),
        "distinct_words": np.diff(count_values_by_group(words.offsets, hashes)[0]),
        "distinct_pairs": np.diff(
            count_values_by_group(words.offsets, mix64(prev_hashes) ^ hashes)[0]
        ),
    }
    return to_struct_array(
        n_words=words.counts,
        **{name: counts[name] / np.maximum(words.counts, 1) for name in _RATIO_SIGNALS},
    )


def _hash_features(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return unit-norm sparse feature vectors in CSR layout: text offsets, sorted bucket indices and values.

    Each value is the square root of the bucket's relative frequency. Each word contributes two features: its hash,
    and a combination of its shape, its length, the previous word's shape and whether it repeats that word.
    """
    hashes, shapes = _described(words)
    context_parts = [
        shapes,
        _lag_values(words, shapes),
        np.minimum(words.lengths // 4, 3),
        hashes == _lag_values(words, hashes),
    ]
    contexts = (
        np.stack(context_parts, axis=1, dtype=np.uint8, casting="unsafe")
        .view("<u4")
        .ravel()
    )
    buckets = np.stack([hashes, mix64(contexts.astype(np.uint64))], axis=1).ravel() & (
        NUM_FEATURES - 1
    )
    offsets, buckets, counts = count_values_by_group(
        2 * words.offsets, buckets.astype(np.int32)
    )
    return (
        offsets,
        buckets,
        np.sqrt(counts / np.repeat(2 * words.counts, np.diff(offsets))),
    )


def _feature_vectors(texts: pa.Array) -> pa.Array:
    """Return the hashed features in Spark ML's sparse vector layout."""
    offsets, buckets, values = _hash_features(Words.of(texts))
    vector_type = np.zeros(len(texts), np.int8)
    size = np.full(len(texts), NUM_FEATURES, np.int32)
    return to_struct_array(
        type=vector_type,
        size=size,
        indices=lists(offsets, buckets),
        values=lists(offsets, values),
    )
