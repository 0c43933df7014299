"""Test both sparse similarity search strategies against a brute-force pairwise comparison."""

import math
from collections import Counter
from itertools import groupby, product
from random import Random

import pytest
from pyspark.sql import functions as F

from reelwright.operators.similarity import sparse
from reelwright.sources.workspace import materialize
from tests.support import (
    assert_same_rows,
    assert_symmetric,
    make_df,
    collect_rows,
    rank_top_k,
)


def make_sparse_vectors() -> list[tuple[int, dict]]:
    """Generate vectors with skewed terms, one heavily repeated ID, and one-third duplicates."""
    rng = Random(3)

    def make_vector() -> dict:
        terms = rng.choices(
            range(90), [1 / (n + 1) for n in range(90)], k=rng.randint(1, 8)
        )
        return {
            f"t{term}": tf * math.log(term + 2) for term, tf in Counter(terms).items()
        }

    rows = [(key, make_vector()) for key in range(100)] + [
        (7, make_vector()) for _ in range(20)
    ]
    return rows + [(key, {"t0": 1.0, "t1": 1.0, "t9": 2.0}) for key in range(90, 150)]


VECTORS = make_sparse_vectors()


def brute_force(left=VECTORS, right=VECTORS) -> list[tuple]:
    def cosine(a: dict, b: dict) -> float:
        dot_product = sum(weight * b.get(term, 0) for term, weight in a.items())
        return dot_product / math.hypot(*a.values()) / math.hypot(*b.values())

    pairs = (
        (id_a, id_b, cosine(a, b)) for (id_a, a), (id_b, b) in product(left, right)
    )
    return [
        (id_a, id_b, score) for id_a, id_b, score in pairs if id_a != id_b and score > 0
    ]


@pytest.fixture
def vectors(stored):
    """Rewrap the stored vectors so their statistics are recomputed under each test's limits."""
    return sparse.SparseVectors(stored.rows)


@pytest.fixture(scope="module")
def stored(spark):
    doc_freqs = Counter(term for _, weights in VECTORS for term in weights)
    rows = [
        (key, row_no, term, weight, doc_freqs[term])
        for row_no, (key, weights) in enumerate([*VECTORS, (999, {"t0": 0.0})])
        for term, weight in weights.items()
    ]
    schema = "id bigint, row_no int, term string, weight double, doc_freq bigint"
    return sparse.SparseVectors.of(make_df(spark, rows, schema))


def test_all_cosines_are_symmetric_and_grouped_by_id(vectors):
    actual = collect_rows(sparse.cosines(vectors, vectors, together=True))
    assert_same_rows(actual, brute_force())
    assert_symmetric(actual)
    group_keys = [key for key, _ in groupby(pair[0] for pair in actual)]
    assert len(group_keys) == len(set(group_keys))


def test_pairs_are_grouped_by_id_regardless_of_input_partitioning(vectors):
    repartitioned = sparse.SparseVectors(
        materialize(vectors.rows.repartition(3, "row_no"))
    )
    actual = collect_rows(sparse.cosines(repartitioned, repartitioned, together=True))
    group_keys = [key for key, _ in groupby(pair[0] for pair in actual)]
    assert sorted(group_keys) == sorted({pair[0] for pair in brute_force()})


def test_mirrored_cosines_match_unmirrored_exactly(vectors):
    actual = collect_rows(sparse.cosines(vectors, vectors, mirrored=True))
    assert sorted(actual) == sorted(collect_rows(sparse.cosines(vectors, vectors)))
    with pytest.raises(ValueError, match="one set of vectors"):
        sparse.cosines(vectors.where(F.col("id") < 9), vectors, mirrored=True)


def test_tasks_emit_only_top_k_pairs_per_vector(vectors):
    actual = collect_rows(sparse.cosines(vectors, vectors, wanted=4))
    assert len(actual) <= 4 * len(VECTORS) < len(brute_force()) / 10
    assert_same_rows(rank_top_k(actual, 3), rank_top_k(brute_force(), 3))


def test_pairs_are_merged_without_shuffle_for_ids_with_few_vectors(vectors):
    unskewed = [vector for vector in VECTORS if vector[0] != 7]
    repartitioned_df = materialize(
        vectors.rows.where(F.col("id") != 7).repartition(3, "row_no")
    )
    actual = collect_rows(
        sparse.max_cosine_per_pair(sparse.SparseVectors(repartitioned_df))
    )
    assert_same_rows(
        actual,
        [
            pair[:3]
            for pair in rank_top_k(brute_force(unskewed, unskewed), len(unskewed))
        ],
    )
    assert_symmetric(actual)
    runs = [list(run) for _, run in groupby(actual, lambda pair: pair[0])]
    assert len(runs) == len({pair[0] for pair in actual}) and all(
        run == sorted(run) for run in runs
    )


def test_max_cosine_per_pair_keeps_highest_score(vectors):
    expected = [pair[:3] for pair in rank_top_k(brute_force(), len(VECTORS))]
    assert_same_rows(collect_rows(sparse.max_cosine_per_pair(vectors)), expected)


@pytest.mark.parametrize("threshold", [0.2, 0.7, 1.0])
def test_threshold_search_returns_distinct_id_pairs(vectors, threshold):
    ranked_pairs = rank_top_k(brute_force(), len(VECTORS))
    expected = [pair[:3] for pair in ranked_pairs if round(pair[2], 9) >= threshold]
    assert_same_rows(
        collect_rows(sparse.find_distinct_similar_pairs(vectors, vectors, threshold)),
        expected,
    )


@pytest.mark.parametrize("k", [1, 10])
def test_nearest(vectors, k):
    assert_same_rows(
        collect_rows(sparse.nearest(vectors, vectors, k)), rank_top_k(brute_force(), k)
    )


def test_long_vector_search_assigns_one_tile_block_per_partition(vectors, monkeypatch):
    monkeypatch.setattr(sparse, "CELLS_PER_ROUTED_TERM", 400)
    monkeypatch.setattr(sparse, "TILE_POSTINGS", 40)
    original_search, layouts = sparse.search, []

    def spy_search(tiles, *args, **kwargs):
        layouts.append(
            set(collect_rows(tiles.left.select(F.spark_partition_id(), "tile")))
        )
        return original_search(tiles, *args, **kwargs)

    monkeypatch.setattr(sparse, "search", spy_search)
    assert_same_rows(
        collect_rows(sparse.nearest(vectors, vectors, 3)), rank_top_k(brute_force(), 3)
    )
    (tile_assignments,) = layouts
    assert len(dict(tile_assignments)) == len(tile_assignments) > 1


@pytest.mark.parametrize("step", [1, 3])
def test_long_vectors_with_many_matches_are_scored_in_tiles(vectors, monkeypatch, step):
    monkeypatch.setattr(sparse, "_tiles_pay", lambda *args: False)
    monkeypatch.setattr(sparse, "CELLS_PER_MATCH", 100)
    monkeypatch.setattr(sparse, "MAX_ROUTED_TERMS", 6)
    monkeypatch.setattr(
        sparse, "_summed_lists", lambda *_: pytest.fail("postings were joined")
    )
    neighbors_df = sparse.nearest(vectors, vectors.where(F.col("id") % step == 0), 4)
    candidates = [row for row in VECTORS if row[0] % step == 0]
    assert_same_rows(
        collect_rows(neighbors_df), rank_top_k(brute_force(right=candidates), 4)
    )


def test_nearest_with_filtered_candidates(vectors):
    neighbors_df = sparse.nearest(vectors, vectors.where(F.col("id") % 3 == 1), 4)
    candidates = [row for row in VECTORS if row[0] % 3 == 1]
    assert_same_rows(
        collect_rows(neighbors_df), rank_top_k(brute_force(right=candidates), 4)
    )


def test_partition_count_is_based_on_smaller_side_matches(vectors, monkeypatch):
    monkeypatch.setattr(sparse, "MATCHES_PER_TASK", 1000)
    pairs_df = sparse.cosines(vectors, vectors.where(F.col("id") == 3))
    assert pairs_df.rdd.getNumPartitions() == sparse.task_count(pairs_df.sparkSession)
    assert_same_rows(collect_rows(pairs_df), brute_force(right=[VECTORS[3]]))
