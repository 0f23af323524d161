"""Tests for ProbMinHash and near-duplicate clustering against brute-force implementations."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted, create_documents_df, words
from tiffin.llm.near_copies import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tiffin.llm.shingles import Shingles


def count_shingles(text, size=5):
    tokens = [word.decode().lower() for word in (text or "").encode().split()]
    starts = range(max(len(tokens) - size + 1, 1) if tokens else 0)
    return Counter(tuple(tokens[start : start + size]) for start in starts)


def probability_jaccard(x, y):
    weights = Counter((x[shingle], y[shingle]) for shingle in x | y)
    return sum(
        count / sum(n * max(c / a, d / b) for (c, d), n in weights.items())
        for (a, b), count in weights.items()
        if a and b
    )


def brute_force_clusters(texts):
    counts, cluster_ids = [count_shingles(text) for text in texts], list(
        range(len(texts))
    )
    for i, j in combinations(range(len(texts)), 2):
        if cluster_ids[i] == cluster_ids[j] or texts[i] is None:
            continue
        if texts[i] == texts[j] or probability_jaccard(counts[i], counts[j]) >= 0.8:
            low, high = sorted((cluster_ids[i], cluster_ids[j]))
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return cluster_ids


def apply_random_edits(rng, base, num_edits):
    edited = list(base)
    for position in rng.sample(range(len(edited)), num_edits):
        edited[position] = f"x{rng.randrange(10**9)}"
    return edited


def test_signatures_approximate_probability_jaccard():
    rng = random.Random(1)
    texts = [
        " ".join(words(rng, size, vocabulary=12))
        for size in (1, 3, 8, 30, 30, 200, 2000)
    ]
    shingles = Shingles(pa.array(texts), 1)
    counts = [count_shingles(text, 1) for text in texts]
    signatures = shingles.signatures(4096)
    for i, j in combinations(range(len(texts)), 2):
        expected = probability_jaccard(counts[i], counts[j])
        assert shingles.similarity(i, j) == pytest.approx(expected)
        assert (signatures[i] == signatures[j]).mean() == pytest.approx(
            expected, abs=0.03
        )
        assert list(shingles.possibly_similar(i, np.array([j]), expected)) == [j]


def test_signature_is_independent_of_batch_and_weight_scale():
    single = Shingles(pa.array(["a b b c"]), 1).signatures(64)
    batched = Shingles(pa.array(["z", "", "A b b c " * 4]), 1).signatures(64)
    assert (single[0] == batched[2]).all()


@pytest.mark.parametrize(
    "nearness",
    [SimilarityConfig(), SimilarityConfig(bands=12, band_slots=1, block_bytes=9000)],
    ids=["defaults", "crowded buckets and small tiles"],
)
def test_clusters_match_brute_force(spark, nearness):
    rng = random.Random(2)
    base = words(rng, 150)
    passage = words(rng, 100)
    chain = [words(rng, 150)]
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    near_misses = [passage + words(rng, 25) for _ in range(25)]
    word_lists = (
        [apply_random_edits(rng, base, rng.randrange(6)) for _ in range(90)]
        + chain
        + near_misses
    )
    word_lists += [[*tokens, "more"] for tokens in near_misses[10:]] + [
        words(rng, n) for n in range(1, 30)
    ]
    texts = (
        [" ".join(tokens) for tokens in word_lists]
        + EDGE_CASE_TEXTS * 2
        + ["\n".join(base).upper()]
    )
    rng.shuffle(texts)
    docs = create_documents_df(spark, texts).selectExpr(
        "*", "1 AS node", "2 AS class_id", "3 AS digest"
    )
    actual = [
        row.class_id for row in collect_sorted(cluster_near_duplicates(docs, nearness))
    ]
    assert actual == brute_force_clusters(texts)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    rng = random.Random(3)
    short, long = words(rng, 104), words(rng, 200_000)
    other_short = words(rng, 104)
    different_suffix = long[:140_000] + words(rng, 60_000)
    word_lists = [
        short,
        short[:84],
        other_short,
        other_short[:83],
        long,
        long[5:],
        different_suffix,
    ]
    clusters_df = cluster_near_duplicates(
        create_documents_df(spark, [" ".join(tokens) for tokens in word_lists])
    )
    assert [row.class_id for row in collect_sorted(clusters_df)] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
    ]


def test_keeps_one_row_per_cluster(spark):
    rows = [("a", 2, "x y"), ("b", 1, "X  y"), ("b", 1, "X  y"), ("c", None, "x y")]
    rows += [("d", 3, None), ("e", 4, None)]
    docs = spark.createDataFrame(rows, "goes string, doc_id long, text string")
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(row.goes for row in deduped_df.collect()) == ["b", "c", "d", "e"]


def test_rows_with_duplicate_ids_are_clustered_by_text(spark):
    rng = random.Random(11)
    text_a, text_b, text_c, text_d = (" ".join(words(rng, 200)) for _ in range(4))
    originals = [(1, text_a), (2, text_b), (7, text_c)]
    same_id_rows = [(9, text_d), (9, f"{text_d} more")]
    rows = [
        *originals,
        (7, f"{text_a} more"),
        (7, f"{text_b} more"),
        (7, text_c),
        *same_id_rows,
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "*", "0 AS edition"
    )
    clusters = sorted(map(tuple, cluster_near_duplicates(docs).collect()))
    assert clusters == [(1, 1), (2, 2), (7, 1), (7, 2), (7, 7), (7, 7), (9, 9), (9, 9)]
    *deduped_rows, last_row = collect_sorted(drop_near_duplicates(docs))
    assert [tuple(row) for row in deduped_rows] == [(*row, 0) for row in originals]
    assert last_row[:2] in same_id_rows
