"""Test the matrix factorization jobs against values computed from factors with the same seed."""

import math
from itertools import product

import numpy as np
import pytest
from pyspark.sql import Row
from reelwright.plans.ratings import evaluation, sql
from tests.support import (
    assert_same_rows,
    collect_rows,
    run_sql,
    rank_top_k,
)


def select(query: str, folder: str) -> list[tuple]:
    return collect_rows(run_sql(f"WITH {sql.RATINGS} {query}", folder))


def root_mean_square(errors) -> float:
    return math.sqrt(np.mean(np.square(list(errors))))


def assert_top_ten(ranked_rows: list[Row], pairs: list[tuple]) -> None:
    reordered = [(id_a, id_b, score, rank) for id_a, rank, id_b, score in ranked_rows]
    assert_same_rows(reordered, rank_top_k(pairs, 10, decimals=13))


def test_als_tuning_marks_lowest_test_rmse_as_best(spark, sample):
    rows = evaluation.als_tuning(spark, sample).collect()
    seen_in_train = (
        "mid IN (SELECT mid FROM train) AND media_id IN (SELECT media_id FROM train)"
    )
    [(test_count,)] = select(f"SELECT count(*) FROM test WHERE {seen_in_train}", sample)
    assert [row.test_count for row in rows] == [test_count] * 6
    assert [row for row in rows if row.best] == [
        min(rows, key=lambda row: row.test_rmse)
    ]
    rows_by_params = {(row.factor_count, row.reg_percent): row for row in rows}
    for factor_count in (5, 10):
        low_reg = rows_by_params[factor_count, 1]
        high_reg = rows_by_params[factor_count, 100]
        assert low_reg.train_rmse < min(high_reg.train_rmse, low_reg.test_rmse)
