"""Tests for language identification, using held-out accuracy and exact kernel ridge regression."""

import zlib

import numpy as np
import pytest

from tests.llm.corpus import collect_sorted, create_documents_df, read_sample_table
from tests.support.session import get_sample_folder
from tiffin.llm import language, queries

LABELLED_TEXTS = [
    (
        "en",
        "the weather was fine and the children walked through the woods with their dog",
    ),
    ("en", "she thought that the house would look better with another window"),
    ("de", "das Wetter war schön und die Kinder gingen mit ihrem Hund durch den Wald"),
    ("de", "sie dachte, dass das Haus mit einem weiteren Fenster schöner wäre"),
    ("ru", "погода была хорошая и дети гуляли по лесу со своей собакой"),
    ("ru", "она думала, что дом выглядел бы лучше с ещё одним окном"),
]


def create_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string")


@pytest.fixture(scope="module")
def model(spark):
    ignored_rows = [
        (None, "nobody labelled this"),
        ("xx", None),
        ("yy", "123"),
        *LABELLED_TEXTS[:1] * 20,
    ]
    return language.fit_language_model(
        create_labelled_df(spark, LABELLED_TEXTS + ignored_rows)
    )


def test_held_out_accuracy(spark):
    docs = collect_sorted(read_sample_table(spark, "documents", "sf0.01"))
    rows = collect_sorted(
        queries.predicted_languages(spark, get_sample_folder("sf0.01"))
    )
    held_out = [zlib.crc32(str(doc.doc_id).encode()) % 4 == 2 for doc in docs]
    assert [row.held_out for row in rows] == held_out
    correct = [
        row.lang_pred == doc.lang
        for row, doc in zip(rows, docs, strict=True)
        if row.held_out
    ]
    assert np.mean(correct) >= 0.98 and all(0 <= row.score <= 1 for row in rows)


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(model):
    (features,) = language._iter_ngram_features([text for _, text in LABELLED_TEXTS])
    normalized = features / np.sqrt(features.sum(axis=1, keepdims=True))
    labels = np.array(
        [[lang == label for label in model.languages] for lang, _ in LABELLED_TEXTS],
        float,
    )
    kernel = normalized @ normalized.T
    expected = kernel @ np.linalg.solve(kernel + 0.1 * np.eye(len(normalized)), labels)
    assert model.languages == ("de", "en", "ru")
    assert normalized @ model.weights.T == pytest.approx(expected, abs=1e-4)


def test_handles_edge_case_texts_and_column_name_collisions(spark, model):
    long_prefix_text = "1 " * 700_000 + "дети гуляли"
    texts = [None, "", "12 ?!", "the children thought", "die Kinder", long_prefix_text]
    docs = create_documents_df(spark, texts).selectExpr(
        "*", "'fr' AS lang", "'old' AS score"
    )
    rows = collect_sorted(language.identify_languages(docs, model))
    assert [row.lang_pred for row in rows] == ["und", "und", "und", "en", "de", "ru"]
    assert [row.score for row in rows[:3]] == [0, 0, 0]
    assert (
        collect_sorted(language.filter_by_language_score(docs, model))
        == collect_sorted(docs)[3:]
    )


def test_untrained_model_predicts_und_and_only_drops_texts_without_letters(spark):
    untrained_model = language.fit_language_model(
        create_labelled_df(spark, [(None, "some words")])
    )
    docs = create_documents_df(spark, ["words", "42"])
    predictions = language.identify_languages(docs, untrained_model).collect()
    assert {row.lang_pred for row in predictions} == {"und"}
    assert [
        row.text
        for row in language.filter_by_language_score(docs, untrained_model).collect()
    ] == ["words"]


def test_rejects_more_languages_than_landmarks(spark):
    with pytest.raises(ValueError, match="landmarks"):
        language.fit_language_model(
            create_labelled_df(spark, LABELLED_TEXTS), landmarks=2
        )
