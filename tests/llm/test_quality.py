"""Tests for quality metrics against a naive implementation, and for filtering against labels."""

import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    collect_sorted,
    create_documents_df,
    read_sample_table,
    load_sample_texts,
)
from tests.support.session import get_sample_folder
from tiffin.llm import quality, queries

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_counts(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_counts_match_naive_implementation(spark):
    texts = load_sample_texts(spark)
    docs = create_documents_df(spark, texts).selectExpr(
        "*", "'en' AS lang", "'old' AS kept"
    )
    rows = collect_sorted(quality.evaluate_quality(docs, {}))
    expected = [compute_expected_counts(text or "") for text in texts]
    assert [tuple(row[name] for name in COUNT_COLUMNS) for row in rows] == expected
    assert all(
        row.kept != row.base_failed and row.word_distance is None for row in rows
    )


def test_jensen_shannon_distance():
    counts = np.array([[2, 2, 0], [0, 0, 5], [1, 0, 0]])
    distances = quality.jensen_shannon_distance(counts, np.array([1, 1, 0]))
    assert distances == pytest.approx([0, 1, 0.557923], abs=1e-6)


def test_language_profiles_aggregate_all_documents(spark):
    rows = [
        ("en", "The cat, the dog."),
        ("en", "A dog; 12"),
        (None, "x y z"),
        ("de", "zu"),
    ]
    docs = spark.createDataFrame([*rows, ("en", None)], "lang string, text string")
    profiles = quality.fit_language_profiles(docs, common_words=3, min_words=3)
    assert set(profiles) == {"", "en"}
    assert profiles["en"].words == ["a", "dog", "the"]
    assert profiles["en"].word_counts.tolist() == [1, 2, 2, 2]
    assert profiles["en"].class_counts.sum() == 26
    with pytest.raises(ValueError, match="languages"):
        quality.fit_language_profiles(docs, min_words=1, max_languages=2)


def test_distance_filters_reject_low_quality_text_and_handle_edge_cases(spark):
    corpus_df = read_sample_table(spark, "documents", "sf0.01")
    high_quality_df = corpus_df.join(
        read_sample_table(spark, "labels", "sf0.01").filter("quality = 1"), "doc_id"
    )
    prose = collect_sorted(high_quality_df.filter("lang = 'en' AND n_chars > 4000"))[
        0
    ].text
    keywords = " ".join(word for word in prose.split() if len(word) > 5)
    rows = [
        ("en", prose),
        (None, prose),
        ("zz", prose),
        ("en", prose.upper()),
        ("en", keywords),
    ]
    rows = [
        (n, *row) for n, row in enumerate([*rows, ("fr", prose), ("en", "TOO SHORT!")])
    ]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    results = collect_sorted(
        quality.evaluate_quality(docs, quality.fit_language_profiles(corpus_df))
    )
    assert [row.kept for row in results] == [
        True,
        True,
        True,
        False,
        False,
        False,
        False,
    ]
    assert [row.base_failed for row in results] == [False] * 6 + [True]
    assert (
        results[0].word_distance == results[1].word_distance == results[3].word_distance
    )
    assert (results[6].char_distance, results[6].word_distance) == (None, None)


def test_quality_filter_agrees_with_labels(spark):
    predictions_df = queries.quality_verdicts(
        spark, get_sample_folder("sf0.01")
    ).filter("NOT base_failed")
    labelled_rows = predictions_df.join(
        read_sample_table(spark, "labels", "sf0.01"), "doc_id"
    ).collect()
    assert np.mean([row.kept for row in labelled_rows if row.quality]) >= 0.99
    assert np.mean([row.kept for row in labelled_rows if not row.quality]) <= 0.15
