"""Tests for repeated-passage removal against a naive sliding-window implementation."""

import random
import re

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    create_documents_df,
    load_sample_texts,
    words,
)
from tiffin.llm.repeats import remove_repeats


def naive_remove_repeats(texts, size):
    seen, results = set(), []
    for text in texts:
        matches = list(re.finditer(r"[^ \t-\r]+", text or ""))
        tokens = [match[0] for match in matches]
        repeat_mask = bytearray(len(matches))
        for start in range(len(matches) - size + 1):
            window = " ".join(tokens[start : start + size])
            if window in seen:
                repeat_mask[start : start + size] = b"\1" * size
            seen.add(window)
        runs = re.finditer(b"\1+", repeat_mask)
        spans = [
            (matches[run.start()].start(), matches[run.end() - 1].end()) for run in runs
        ]
        for start, end in reversed(spans):
            text = text[:start] + text[end:]
        results.append((text, sum(repeat_mask), spans))
    return results


def run_remove_repeats(docs, *sizes):
    rows = collect_sorted(remove_repeats(docs, *sizes))
    return [
        (row.text, row.removed_words, [tuple(span) for span in row.removed])
        for row in rows
    ]


def test_removes_only_later_occurrences_of_passages(spark):
    rng = random.Random(1)
    passages = [words(rng, size) for size in (49, 50, 51, 60, 200)]
    texts_with_repeats = [
        " ".join(
            words(rng, rng.randrange(40)) + passage + words(rng, rng.randrange(40))
        )
        for passage in passages * 8
    ]
    texts = texts_with_repeats + load_sample_texts(spark) + EDGE_CASE_TEXTS
    results = run_remove_repeats(create_documents_df(spark, texts))
    assert results == naive_remove_repeats(texts, 50)
    assert [removed for _, removed, _ in results[:10]] == [0] * 5 + [0, 50, 51, 60, 200]


@pytest.mark.parametrize(
    ("size", "gram", "vocabulary"), [(12, 2, 2), (7, 1, 4), (5, 5, 6)]
)
def test_finds_all_matches_between_neighbours_and_at_slice_boundaries(
    spark, settings, size, gram, vocabulary
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(size)
    tokens = ["a", "a\x01", "é", "ab", "b", "!"][:vocabulary]
    texts = [" ".join(rng.choices(tokens, k=rng.randrange(40))) for _ in range(150)]
    assert run_remove_repeats(
        create_documents_df(spark, texts), size, gram
    ) == naive_remove_repeats(texts, size)


def test_handles_duplicate_and_null_ids_and_column_name_collisions(spark):
    rows = [
        (1, "a b c d"),
        (1, "a b c d"),
        (2, "x\ta  b\nc y"),
        (2, "q r s t"),
        (None, "a b c"),
    ]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    docs = docs.selectExpr(
        "*", "'mine' AS spans", "'mine' AS edition", "'old' AS removed"
    )
    result_df = remove_repeats(docs, min_words=3, gram_words=2)
    assert result_df.columns == [*docs.columns, "removed_words"]
    actual = sorted(
        (row.text, row.removed_words, row.spans) for row in result_df.collect()
    )
    expected = [
        ("a b c", 0),
        ("a b c d", 0),
        ("a b c d", 0),
        ("q r s t", 0),
        ("x\t y", 3),
    ]
    assert actual == [(*row, "mine") for row in expected]
