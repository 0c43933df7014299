"""Tests for nearest-neighbor search against brute-force inner products."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelwright.llm import queries
from reelwright.llm.search import posting_lists
from reelwright.llm.search.centroids import CentroidGraph, nearest
from tests.llm.support import with_conflicting_columns
from tests.support import make_df, collect_rows, run_sql

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force(
    vectors: dict[int, list[float]], query_modulus: int, k: int
) -> list[tuple]:
    ids = np.array(sorted(vectors))
    matrix = np.array([vectors[vec_id] for vec_id in ids], np.float32).astype(
        np.float64
    )
    neighbors = []
    for query_index in np.flatnonzero(ids % query_modulus == 0):
        scores = (matrix * matrix[query_index]).cumsum(axis=1)[:, -1]
        top_indices = [
            i for i in np.argsort(-scores, kind="stable")[: k + 1] if i != query_index
        ][:k]
        neighbors += [
            (ids[query_index], rank, ids[i], scores[i])
            for rank, i in enumerate(top_indices, 1)
        ]
    return neighbors


def recall(result, expected: list[tuple]) -> float:
    actual = sorted(collect_rows(result.select("query_id", "rank", "vec_id", "score")))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    retrieved, relevant = (
        {(row[0], *row[2:]) for row in rows} for rows in (actual, expected)
    )
    assert len(retrieved) == len(actual)
    return len(retrieved & relevant) / len(relevant)


def make_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(12)
    centers = rng.standard_normal((40, 16))
    return centers[rng.integers(40, size=count)] + 0.3 * rng.standard_normal(
        (count, 16)
    )


def test_clusters_are_balanced_and_graph_search_finds_nearest_centroid():
    vectors = np.random.default_rng(13).standard_normal((12_000, 8))
    graph = CentroidGraph.fit(vectors, 200)
    exact_assignments = nearest(vectors, graph.points, 1)[0][:, 0]
    assert np.bincount(exact_assignments).max() < 2 * len(vectors) / 200
    assert (
        np.mean(graph.search(vectors[:1000], 8)[0][:, 0] == exact_assignments[:1000])
        > 0.98
    )
    assert sorted(graph.search(vectors[:1], 500)[0][0]) == list(
        range(len(graph.points))
    )


def test_search_probes_few_lists_for_clustered_vectors_with_varying_norms(spark):
    scales = np.random.default_rng(14).uniform(0.5, 2, (6000, 1))
    vectors = dict(enumerate((make_clustered_vectors(6000) * scales).tolist()))
    index = posting_lists.build_index(
        make_df(spark, vectors.items(), EMBEDDINGS_SCHEMA)
    )
    query_vectors = index.vectors.where("vec_id % 10 = 0").drop("lists")
    pruning = posting_lists.calibrate_pruning(index, query_vectors, 10, 0.96)
    replica_counts = [
        len(lists) for (lists,) in collect_rows(index.vectors.select("lists"))
    ]
    assert len(replica_counts) == 6000 and min(replica_counts) == 1 < max(
        replica_counts
    )
    assert pruning.width < len(index.residents) / 4
    result = posting_lists.search(index, query_vectors, 10, pruning)
    assert recall(result, brute_force(vectors, 10, 10)) >= 0.9


def test_recall_with_many_duplicate_vectors(spark, monkeypatch):
    monkeypatch.setattr(posting_lists, "BLOCK_ROWS", 64)
    matrix = make_clustered_vectors(900)
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    embeddings = make_df(spark, vectors.items(), EMBEDDINGS_SCHEMA)
    result = posting_lists.find_nearest_neighbors(
        embeddings, F.col("vec_id") % 2 == 0, k=5
    )
    assert recall(result, brute_force(vectors, 2, 5)) >= 0.9


def test_handles_invalid_rows_ties_and_fewer_than_k_candidates(spark):
    valid_vectors = {
        0: [1, 0],
        1: [1, 0],
        2: [1, 0],
        3: [-1, 2],
        4: [0, 3e30],
        -2: [1e-30, 0],
    }
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [math.nan, 1],
        [math.inf, 1],
        [1, 2, 3],
    ]
    rows = [
        *valid_vectors.items(),
        *enumerate(invalid_vectors, 10),
        (3, [-1, 2]),
        (None, [5, 5]),
    ]
    embeddings = with_conflicting_columns(make_df(spark, rows, EMBEDDINGS_SCHEMA))
    result = posting_lists.find_nearest_neighbors(embeddings, F.col("vec_id") % 2 == 0)
    assert recall(result, brute_force(valid_vectors, 2, 20)) == 1


@pytest.mark.parametrize(
    "rows", [[], [(0, None)], [(0, [1.0])], [(1, [1.0]), (3, [2.0])]]
)
def test_returns_empty_result_without_queries_or_candidates(spark, rows):
    result = posting_lists.find_nearest_neighbors(
        make_df(spark, rows, EMBEDDINGS_SCHEMA), F.col("vec_id") == 0
    )
    assert (
        result.columns[:4] == ["query_id", "rank", "vec_id", "score"]
        and not result.collect()
    )


def test_recall_on_sample(spark, sample):
    vectors = dict(
        collect_rows(run_sql("SELECT vec_id, embedding FROM embeddings", sample))
    )
    assert (
        recall(queries.embedding_neighbors(spark, sample), brute_force(vectors, 20, 20))
        >= 0.9
    )
