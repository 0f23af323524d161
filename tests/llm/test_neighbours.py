"""Tests for graph-based approximate nearest neighbour search against brute-force search."""

import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from tests.llm.corpus import collect_sorted, read_sample_table
from tests.support.session import get_sample_folder
from tiffin.llm import pruned_graph, queries
from tiffin.llm.neighbours import SEARCH_BEAM_WIDTH, build_index, search_index


def make_clustered_vectors(count, seed):
    """Generate random vectors, with a third in tight clusters and a sixth exact duplicates."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(count, 64))
    vectors[::3] = vectors[rng.integers(8, size=len(vectors[::3]))] + vectors[::3] / 20
    vectors[1::6] = vectors[1]
    return vectors


def compute_recall(results, vectors):
    results_by_query, hits = defaultdict(list), 0
    for row in sorted(results):
        results_by_query[row.query_id].append(row)
    for query_id, rows in results_by_query.items():
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        assert [row["rank"] for row in rows] == list(range(1, 11))
        assert [row.score for row in rows] == pytest.approx(
            [distances[row.vec_id] for row in rows]
        )
        assert rows == sorted(rows, key=lambda row: (row.score, row.vec_id))
        hits += len(
            {row.vec_id for row in rows}
            & set(np.argsort(distances, kind="stable")[:10])
        )
    return hits / (10 * len(results_by_query))


def test_prunes_candidate_only_when_selected_neighbour_is_much_closer():
    vectors = np.array([[0.0], [1], [2], [-3], [30]])
    candidates = np.array([[4, 3, pruned_graph.NO_NODE, 2, 1]])
    assert pruned_graph.prune_candidates(
        vectors, np.array([0]), candidates, 3, 1.0
    ).tolist() == [[1, 3, -1]]
    assert pruned_graph.prune_candidates(
        vectors, np.array([0]), candidates, 3, 1.2
    ).tolist() == [[1, 3, 4]]


def test_recall_on_full_shard():
    vectors = np.unique(make_clustered_vectors(9800, seed=1), axis=0)
    graph = pruned_graph.build_graph(vectors, degree=32, beam=64, relaxation=1.2)
    query_vectors = np.vstack(
        [vectors[::80] + 0.01, np.random.default_rng(2).normal(size=(100, 64))]
    )
    actual = pruned_graph.beam_search(graph, query_vectors, SEARCH_BEAM_WIDTH)[:, :10]
    expected = [
        np.argsort(np.linalg.norm(vectors - query, axis=1))[:10]
        for query in query_vectors
    ]
    assert (
        np.mean([np.isin(a, b).mean() for a, b in zip(expected, actual, strict=True)])
        >= 0.95
    )


def test_recall_across_shards_and_query_blocks(spark):
    vectors = make_clustered_vectors(3000, seed=3)
    embeddings_pdf = pd.DataFrame(
        {"vec_id": range(3000), "embedding": vectors.tolist()}
    )
    embeddings_df = spark.createDataFrame(embeddings_pdf)
    index = build_index(
        embeddings_df.selectExpr("*", "5 AS shard", "6 AS size"), shard_rows=700
    )
    assert index.nodes.selectExpr("sum(size(vec_ids))").first()[0] == 3000
    query_df = embeddings_df.where("vec_id % 25 = 0")
    results = search_index(index, query_df, skip_own=True, block_rows=50).collect()
    assert len(results) == 1200 and compute_recall(results, vectors) >= 0.97


def test_recall_on_sample_embeddings(spark):
    rows = collect_sorted(read_sample_table(spark, "embeddings", "sf0.1"), "vec_id")
    results = queries.nearest_neighbours(spark, get_sample_folder("sf0.1")).collect()
    assert compute_recall(results, np.array([row.embedding for row in rows])) >= 0.95


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [1.0, 2.0]),
        (2, [1.0, -2.0]),
        (9, [1.0, 0.0]),
    ]
    rows += [(None, [1.0, 0.0]), (4, [1.0, 0.0, 0.0]), *enumerate(invalid_vectors, 10)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    result_df = search_index(
        build_index(df), df.where("vec_id NOT IN (2, 3, 9)"), skip_own=True
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (0, 1, 9, 0.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, 2.0),
    ]
