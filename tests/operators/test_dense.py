"""Tests for dense vector search, with and without cell partitioning, against brute force."""

import math
from itertools import product

import numpy as np
import pytest

from reelwright.operators.similarity import metrics
from tests.support import make_arrow_table

SCHEMA = "id bigint, vector array<double>"


def make_clustered_vectors(count: int, dim: int) -> list[list[float]]:
    rng = np.random.default_rng(5)
    centers = rng.normal(size=(12, dim))[rng.integers(12, size=count)]
    return (centers + 0.4 * rng.normal(size=(count, dim))).tolist()


# About a third of the vectors are duplicates. Also includes zero vectors and two rare dimensionalities.
ROWS = list(
    enumerate(
        make_clustered_vectors(200, 5)
        + [[0.5, 1, -1, 2, 0]] * 100
        + [[0.0] * 5] * 2
        + [[1, 2], [1, 2.5], [7]]
    )
)


def cosine(a, b):
    return float(np.dot(a, b)) / (math.hypot(*a) * math.hypot(*b) or math.inf)


def brute_force(metric, left=ROWS, right=None, include_self=False):
    return [
        (left_id, right_id, float(metric(a, b)))
        for (left_id, a), (right_id, b) in product(left, right or left)
        if len(a) == len(b) and (include_self or left_id != right_id)
    ]


@pytest.mark.parametrize("spread, precision", [(1, np.float32), (1e-4, np.float64)])
def test_cosine_estimates_use_float32_unless_nearly_equal(spark, spread, precision):
    vectors = 1 + spread * np.random.default_rng(4).normal(size=(200, 300))
    rows = [(vec_id, vector, 0.0, 4) for vec_id, vector in enumerate(vectors.tolist())]
    table = make_arrow_table(rows, f"{SCHEMA}, floor double, wanted int")
    (score_block,) = metrics.cosines(table, table)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert score_block.estimates.dtype == precision
    assert (
        np.abs(score_block.estimates - unit_vectors @ unit_vectors.T).max()
        <= score_block.error
    )
