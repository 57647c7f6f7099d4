"""Language identification for documents that may mix languages.

Each language is modelled as a distribution over hashed byte n-grams, which gives every word a likelihood in
every language. A document is a mixture that draws each word from one language. Expectation-maximisation estimates
the proportions, and a language is selected only if it improves the log-likelihood by more than a penalty.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchframe.functions.sql import aggregate
from pitchframe.llm.steps import (
    DOC_ID,
    SLICE_BYTES,
    TEXT,
    apply_text_udf,
    slice_by_bytes,
)
from pitchframe.llm.words import (
    Words,
    lists,
    counts_to_offsets,
    dictionary_encode_words,
    to_struct_array,
)

UNDETERMINED = "und"

# A model takes 1 MB per language, so this bounds the broadcast size.
MAX_LANGUAGES = 256
BUCKET_BITS = 18
MAX_NGRAM_LENGTH = 4

EM_STEPS = 12

# Weight of the pooled distribution mixed into each language's own, to handle unseen n-grams.
SMOOTHING = 0.01

# Floor on relative word likelihoods, so no single word, such as a name, penalises a language by more than this factor.
MIN_LIKELIHOOD = 1e-6

_NUM_BUCKETS = 2**BUCKET_BITS
_PREDICTION_SCHEMA = "lang_pred string, score double, mixture array<struct<lang:string,proportion:double>>"


@dataclass(frozen=True)
class SelectionSettings:
    """The log-likelihood gain required to add a language to a document's mixture, and the maximum number to try."""

    penalty: float = 12.0
    penalty_per_word: float = 0.05
    max_languages: int = 5


@dataclass(frozen=True)
class LanguageModel:
    """The log-probability of each n-gram bucket (rows) in each of the `languages` (columns)."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    @classmethod
    def fit(cls, labelled: DataFrame) -> LanguageModel:
        """Fit a model on the n-grams of every `text` with a `lang`. Languages whose texts have no letters are skipped."""
        labelled = labelled.filter("lang IS NOT NULL").selectExpr(
            "STRING(lang) AS lang", f"{TEXT} AS text"
        )
        if labelled.select("lang").distinct().count() > MAX_LANGUAGES:
            raise ValueError(f"A model holds at most {MAX_LANGUAGES} languages.")
        partial_counts = labelled.mapInArrow(
            _count_ngrams, "lang string, bucket bigint, seen bigint"
        )
        totals = aggregate(
            partial_counts, ["lang", "bucket"], seen="sum(seen)"
        ).toArrow()

        languages = pc.unique(totals["lang"]).sort()
        counts = np.zeros((_NUM_BUCKETS, len(languages)), np.float32)
        counts[
            totals["bucket"].to_numpy(),
            pc.index_in(totals["lang"], languages).to_numpy(),
        ] = totals["seen"].to_numpy()
        frequencies = counts / counts.sum(axis=0, dtype=np.float64).astype(np.float32)
        pooled = (frequencies.sum(axis=1, keepdims=True) + 1 / _NUM_BUCKETS) / (
            len(languages) + 1
        )
        return cls(
            tuple(languages.to_pylist()),
            np.log((1 - SMOOTHING) * frequencies + SMOOTHING * pooled),
        )

    def identify(
        self, docs: DataFrame, selection: SelectionSettings = SelectionSettings()
    ) -> DataFrame:
        """Return `doc_id`, `lang_pred`, `score` and the language `mixture` of the full text for each row.

        `mixture` lists the selected languages in name order, with proportions that sum to 1. `lang_pred` is the
        one with the largest proportion, with ties broken by name. `score` is its proportion in a mixture of all
        languages, so it is low for mixed or ambiguous texts. Texts without letters, and all texts if the
        model has no languages, get 'und' with score 0 and an empty mixture.
        """
        predictions = docs.select(
            F.expr(DOC_ID), self._prediction(docs, selection).alias("prediction")
        )
        return predictions.select("doc_id", "prediction.*")

    def keep_identified(
        self,
        docs: DataFrame,
        languages: Collection[str] | None = None,
        min_score: float = 0.5,
        selection: SelectionSettings = SelectionSettings(),
    ) -> DataFrame:
        """Filter to rows identified as one of `languages` (default: any) with at least `min_score`, keeping all columns."""
        prediction = self._prediction(docs, selection)
        allowed_languages = self.languages if languages is None else languages
        return docs.filter(
            prediction["lang_pred"].isin(list(allowed_languages))
            & (prediction["score"] >= min_score)
        )

    def _prediction(self, docs: DataFrame, selection: SelectionSettings) -> Column:
        languages = self.languages
        if not languages:
            return F.expr(f"struct('{UNDETERMINED}', 0D, array())").cast(
                f"struct<{_PREDICTION_SCHEMA}>"
            )
        # Each letter appears in n-grams of every length, so average over lengths. The extra row is the padding bucket.
        log_probs = np.pad(self.log_probabilities / MAX_NGRAM_LENGTH, ((0, 1), (0, 0)))
        broadcast_log_probs = docs.sparkSession.sparkContext.broadcast(log_probs)
        slice_size = SLICE_BYTES * 8 // max(8, len(languages))
        return apply_text_udf(
            lambda texts: _predict(
                texts, languages, broadcast_log_probs.value, selection
            ),
            _PREDICTION_SCHEMA,
            size=slice_size,
        )


def _ngram_buckets(vocabulary: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the byte offsets of the space-padded words and, for each n-gram length, the hash bucket at each byte.

    An n-gram that would run past the end of its word gets the padding bucket, `_NUM_BUCKETS`.
    """
    padded = Words.of(pc.binary_join_element_wise("", vocabulary, "", " "))
    data = np.pad(padded.data, (0, MAX_NGRAM_LENGTH)).astype(np.uint32)
    codes = np.zeros(len(padded.data), np.uint32)
    is_truncated = np.zeros(len(padded.data), bool)
    buckets = []
    for offset in range(MAX_NGRAM_LENGTH):
        codes = codes << 8 | data[offset : offset + len(codes)]
        buckets.append(
            np.where(
                is_truncated,
                _NUM_BUCKETS,
                codes * np.uint32(2654435761) >> (32 - BUCKET_BITS),
            )
        )
        is_truncated[np.maximum(padded.text_bounds[1:] - offset - 1, 0)] = True
    return padded.text_bounds, buckets


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate n-gram counts over a partition, so only one table per task and language is shuffled."""
    counts = defaultdict(lambda: np.zeros(_NUM_BUCKETS + 1))
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in slice_by_bytes(texts, 2 * SLICE_BYTES):
                _, word_ids, vocabulary = dictionary_encode_words(texts[chunk])
                bounds, buckets_by_length = _ngram_buckets(vocabulary)
                occurrences = np.repeat(
                    np.bincount(word_ids).astype(float), np.diff(bounds)
                )
                for buckets in buckets_by_length:
                    counts[language.as_py()] += np.bincount(
                        buckets, occurrences, _NUM_BUCKETS + 1
                    )
    for language, bucket_counts in counts.items():
        nonzero = np.flatnonzero(bucket_counts[:_NUM_BUCKETS])
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(nonzero)),
                "bucket": nonzero,
                "seen": bucket_counts[nonzero].astype(int),
            }
        )


def _predict(
    texts: pa.Array,
    languages: tuple[str, ...],
    log_probs: np.ndarray,
    selection: SelectionSettings,
) -> pa.Array:
    offsets, word_ids, vocabulary = dictionary_encode_words(texts)
    counts = np.diff(offsets)
    mixtures, full_mixtures = np.zeros((2, len(languages), len(texts)))
    if len(word_ids):
        bounds, buckets_by_length = _ngram_buckets(vocabulary)
        scores = np.add.reduceat(
            sum(log_probs.take(buckets, axis=0) for buckets in buckets_by_length),
            bounds[:-1],
        ).T.copy()
        likelihoods = np.maximum(
            np.exp(scores - scores.max(axis=0)), MIN_LIKELIHOOD
        ).take(word_ids, axis=1)
        mixtures[:, counts > 0], full_mixtures[:, counts > 0] = _select_languages(
            likelihoods, counts[counts > 0], selection
        )

    labels = pa.array([*languages, UNDETERMINED])
    best_idx = mixtures.argmax(axis=0)
    text_idx, lang_idx = np.nonzero(mixtures.T)
    selected = to_struct_array(
        lang=labels.take(lang_idx),
        proportion=mixtures[lang_idx, text_idx] / mixtures.sum(axis=0)[text_idx],
    )
    return to_struct_array(
        lang_pred=labels.take(np.where(counts > 0, best_idx, len(languages))),
        score=np.clip(full_mixtures[best_idx, np.arange(len(texts))], 0, 1),
        mixture=lists(counts_to_offsets(np.count_nonzero(mixtures, axis=0)), selected),
    )


def _select_languages(
    likelihoods: np.ndarray, counts: np.ndarray, selection: SelectionSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return mixture proportions over the selected languages and over all languages, indexed by language and text.

    Greedy forward selection starts from the best single language. The others are tried in descending order of
    their proportion in the full mixture, as long as its log-likelihood leaves room for a gain above the penalty.
    """
    monolingual_loglik = np.add.reduceat(
        np.log(likelihoods), counts_to_offsets(counts)[:-1], axis=1
    )
    full_mixtures, full_loglik = _run_em(
        likelihoods, counts, np.ones(monolingual_loglik.shape, bool)
    )
    mixtures = np.eye(len(monolingual_loglik))[:, monolingual_loglik.argmax(axis=0)]
    best_loglik = monolingual_loglik.max(axis=0)
    penalty = selection.penalty + selection.penalty_per_word * counts

    candidates = np.argsort(
        np.where(mixtures > 0, np.inf, -full_mixtures), axis=0, kind="stable"
    )[:-1]
    for candidate in candidates[: selection.max_languages - 1]:
        can_improve = full_loglik - best_loglik > penalty
        if not can_improve.any():
            break
        active = np.flatnonzero(can_improve)
        allowed = mixtures[:, active] > 0
        allowed[candidate[active], np.arange(len(active))] = True
        proportions, loglik = _run_em(
            likelihoods.compress(np.repeat(can_improve, counts), axis=1),
            counts[active],
            allowed,
        )
        accepted = loglik - best_loglik[active] > penalty[active]
        mixtures[:, active[accepted]], best_loglik[active[accepted]] = (
            proportions[:, accepted],
            loglik[accepted],
        )
    return mixtures, full_mixtures


def _run_em(
    likelihoods: np.ndarray, counts: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run expectation-maximisation on a batch of texts and return each one's proportions and log-likelihood."""
    starts = counts_to_offsets(counts)[:-1]
    proportions = allowed / allowed.sum(axis=0)
    for _ in range(EM_STEPS):
        posterior = np.repeat(proportions.astype(np.float32, order="C"), counts, axis=1)
        posterior *= likelihoods
        marginals = posterior.sum(axis=0)
        posterior /= marginals
        proportions = np.add.reduceat(posterior, starts, axis=1) / counts
    return proportions, np.add.reduceat(np.log(marginals), starts)
