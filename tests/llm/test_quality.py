import numpy as np
import pyarrow as pa
import pytest

from pitchframe.llm.quality import QualityScorer, learn_insults, text_signals
from pitchframe.llm.weak_labels import LabellingFunction, LabelModel
from tests.llm.corpus import documents, edge_case_rows, generate_words, text

# Synthetic corruptions used to generate low-quality text.
TEXT_CORRUPTORS = (
    lambda words: " ".join(f"{word}$$#" for word in words),
    lambda words: " ".join(f"{word.upper()}!!" for word in words),
    lambda words: " | ".join(words),
    lambda words: " ".join(words[:1] * len(words)),
)


def test_label_model_recovers_accuracies_without_ground_truth(spark):
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.95, 0.9, 0.8, 0.5, 0.99])
    accuracy_on_bad = np.array([0.9, 0.7, 0.85, 0.5, 0.4])
    is_good = rng.random(30_000) < 0.7
    is_correct = rng.random((30_000, 5)) < np.where(
        is_good[:, None], accuracy_on_good, accuracy_on_bad
    )
    negative_votes = {f"objects_{i}": is_correct[:, i] != is_good for i in range(5)}
    votes_df = spark.createDataFrame(
        pa.table({"is_good": is_good, "draw": rng.random(30_000), **negative_votes})
    )

    model = LabelModel.fit(
        votes_df,
        [
            LabellingFunction(name, name, f"draw > {i / 10}")
            for i, name in enumerate(negative_votes)
        ],
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.03)
    assert (
        votes_df.filter(f"({model.posterior} > 0.5) = is_good").count() > 0.94 * 30_000
    )


@pytest.fixture(scope="module")
def scorer(spark):
    good = [text(seed, 40 + seed) for seed in range(160)]
    bad = [
        corrupt(generate_words(seed, 60 + seed))
        for corrupt in TEXT_CORRUPTORS
        for seed in range(12)
    ]
    return QualityScorer.fit(
        documents(spark, [*enumerate(good + bad), *edge_case_rows()]),
        max_training_docs=200,
    )


def test_scorer_classifies_unseen_texts_even_when_all_labelling_functions_abstain(
    spark, scorer
):
    good = [text("unseen", length) for length in (4, 80, 20_000)]
    bad = [corrupt(generate_words("unseen", 80)) for corrupt in TEXT_CORRUPTORS] + [
        corrupt(generate_words("unseen", 4)) for corrupt in TEXT_CORRUPTORS[:2]
    ]
    predictions = dict(
        scorer.score(documents(spark, enumerate(good + bad)))
        .select("doc_id", "keep")
        .collect()
    )
    assert predictions == {
        doc_id: doc_id < len(good) for doc_id in range(len(good + bad))
    }


def test_toxicity_is_scored_independently_of_quality(spark, scorer):
    # The insults are synthetic test data.
    rows = [
        (1, f"{text(1, 60)} IDIOTS, {text(2, 20)} moron."),
        (2, f"{text(3, 600)} foolproof oxymoron jerk"),
    ]
    scored_df = scorer.score(documents(spark, rows)).select(
        "doc_id", "is_quality", "n_insults", "is_toxic", "keep"
    )
    assert sorted(scored_df.collect()) == [
        (1, True, 2, True, False),
        (2, True, 1, False, True),
    ]


def test_learns_frequent_insults_ignoring_duplicate_texts(spark):
    toxic_texts = [
        f"{text(seed, 30)} Grrzt! {text(-seed, 5)}" for seed in range(20)
    ] + [f"{text(0, 9)} innocent"] * 20
    docs_df = documents(spark, [*enumerate(toxic_texts), *edge_case_rows()])
    labels = [
        *((doc_id, 1) for doc_id in range(40)),
        (0, 1),
        (9005, 0),
        (9001, 1),
        (9006, None),
        (None, 1),
    ]
    assert learn_insults(
        docs_df, spark.createDataFrame(labels, "doc_id bigint, toxic int")
    ) == ["grrzt"]


def test_scores_every_edge_case_row(spark, scorer):
    scored = scorer.score(documents(spark, edge_case_rows())).collect()
    assert len(scored) == len(edge_case_rows()) and all(
        0 <= row.quality_score <= 1 for row in scored
    )
    assert {row.doc_id for row in scored if row.quality_score == 0} == {
        9001,
        9002,
        9003,
        None,
    }


def test_text_signals_match_hand_computed_values(spark):
    (signals,) = (
        documents(spark, [(1, "The cat cat | WOW! a#b 42 élan")])
        .select(text_signals())
        .first()
    )
    counts = {
        "plain": 4,
        "short_plain": 3,
        "letterless": 2,
        "with_symbols": 2,
        "shouted": 1,
        "exclaimed": 1,
    }
    counts |= {"stuttered": 1, "distinct_words": 7, "distinct_pairs": 8}
    assert signals.asDict() == {"n_words": 8} | {
        name: count / 8 for name, count in counts.items()
    }


def test_scorer_fitted_on_empty_input_returns_prior(spark):
    untrained = QualityScorer.fit(documents(spark, []))
    assert untrained.score(documents(spark, [])).collect() == []
    assert untrained.score(
        documents(spark, [(1, "text")])
    ).first().quality_score == pytest.approx(0.75)
