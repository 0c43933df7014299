"""Tests for the dense vector and score column functions."""

import math

import pytest
from pyspark.sql import functions as F

from reelwright.functions import scores, vectors
from tests.support import evaluate, make_df

VECTOR_PAIR_SCHEMA = "a array<float>, b array<float>"


def test_is_finite_rejects_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf],
        [1.0, -math.inf],
    ]
    actual = evaluate(
        spark,
        vectors.is_finite(F.col("a")),
        "a array<float>",
        [[0.0, -1.0], *invalid_vectors],
    )
    assert actual[0] and not any(actual[1:])


def test_dot_norm_distance_and_l2_normalize(spark):
    a, b = F.col("a"), F.col("b")
    measures = F.struct(
        vectors.dot(a, b),
        vectors.norm(a),
        vectors.euclidean_distance(a, b),
        vectors.l2_normalize(a),
    )
    actual = evaluate(spark, measures, VECTOR_PAIR_SCHEMA, [([3.0, 4.0], [3.0, 2.0])])
    assert actual == [(17.0, 5.0, 2.0, [0.6, 0.8])]


def test_cosine_similarity_sql_function(spark):
    vectors.register_cosine(spark)
    pairs = [([3.0, 4.0], [4.0, 3.0]), ([0.0, 0.0], [1.0, 1.0]), ([1.0], [1.0, 1.0])]
    actual = evaluate(spark, F.expr("cos_sim(a, b)"), VECTOR_PAIR_SCHEMA, pairs)
    assert actual == [pytest.approx(0.96), None, None]


def test_scores_are_quantized_to_nine_decimals(spark):
    values = [0.1 + 0.2, 0.3, 0.3 + 2e-9]
    first, second, third = evaluate(
        spark, scores.quantize_score(F.col("s")), "s double", values
    )
    assert first == second < third


def test_rmse_ignores_null_predictions(spark):
    df = make_df(
        spark, [(2, 3.0), (4, 11.0), (9, None)], "score int, prediction double"
    )
    assert df.agg(scores.rmse(F.col("score"), F.col("prediction"))).first()[0] == 5.0
