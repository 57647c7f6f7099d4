import pytest

from pitchframe.llm.language import LanguageModel, SelectionSettings
from tests.llm.corpus import SYLLABLES, row_multiset, documents, edge_case_rows, text


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, text(doc_id, 200, language), language)
        for language in SYLLABLES
        for doc_id in range(10)
    ]
    return LanguageModel.fit(
        documents(
            spark, [*rows, (1, "123", "digits"), (2, None, "north"), *edge_case_rows()]
        )
    )


def identify_texts(spark, model, texts, **options):
    rows = model.identify(documents(spark, enumerate(texts)), **options).collect()
    return sorted(rows, key=lambda row: row.doc_id)


def test_identifies_language_of_unseen_texts_of_any_length(spark, model):
    assert model.languages == ("east", "north", "south")
    cases = [
        (name, text("unseen", length, name).title())
        for name in SYLLABLES
        for length in (2, 50, 40_000)
    ]
    for (language, _), row in zip(
        cases, identify_texts(spark, model, [content for _, content in cases])
    ):
        assert (row.lang_pred, row.mixture) == (language, [(language, 1)])
        assert 0.99 < row.score <= 1


def test_estimates_language_proportions_over_full_text(spark, model):
    bilingual = f"{text(1, 3_000, 'south')} {text(2, 7_000)}"
    trilingual = f"{text(3, 50, 'east')} {text(4, 30, 'south')} {text(5, 20)}"
    bilingual_row, trilingual_row = identify_texts(
        spark, model, [bilingual, trilingual]
    )
    assert dict(bilingual_row.mixture) == pytest.approx(
        {"north": 0.7, "south": 0.3}, abs=0.01
    )
    assert (bilingual_row.lang_pred, bilingual_row.score) == (
        "north",
        pytest.approx(0.7, abs=0.01),
    )
    assert dict(trilingual_row.mixture) == pytest.approx(
        {"east": 0.5, "south": 0.3, "north": 0.2}, abs=0.02
    )


def test_penalty_excludes_language_with_few_words_from_mixture(spark, model):
    texts = [f"{text(6, 1_000)} {text(7, 3, 'east')}"]
    assert list(dict(identify_texts(spark, model, texts)[0].mixture)) == ["north"]
    assert list(
        dict(
            identify_texts(spark, model, texts, selection=SelectionSettings(1, 0))[
                0
            ].mixture
        )
    ) == ["east", "north"]


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = [*edge_case_rows(), (1, "12 + 3 = 15 😀"), (2, "語")]
    predictions = model.identify(documents(spark, rows)).collect()
    assert len(predictions) == len(rows)
    undetermined = [row for row in predictions if row.lang_pred not in model.languages]
    assert {row.doc_id for row in undetermined} == {1, 9001, 9002, 9003, None}
    assert all(row[1:] == ("und", 0, []) for row in undetermined)


def test_filter_rejects_unwanted_undetermined_and_evenly_mixed_languages(spark, model):
    mixed_text = " ".join(text(8, 100, language) for language in SYLLABLES)
    docs_df = documents(
        spark, enumerate([text(9, 30), text(9, 30, "south"), mixed_text, "404", None])
    )
    assert model.keep_identified(docs_df).dtypes == docs_df.dtypes
    assert set(row_multiset(model.keep_identified(docs_df), "doc_id")) == {(0,), (1,)}
    assert set(row_multiset(model.keep_identified(docs_df, ["south"]), "doc_id")) == {
        (1,)
    }


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert model.identify(documents(spark, [])).collect() == []
    [row] = identify_texts(
        spark, LanguageModel.fit(documents(spark, [])), ["some text"]
    )
    assert row[1:] == ("und", 0, [])
