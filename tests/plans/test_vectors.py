"""Test the dense vector jobs."""

import math

import numpy as np
import pytest

from reelwright.plans.vectors import approximate, sql
from tests.support import assert_same_rows, assert_symmetric, collect_rows, run_sql


def test_approximate_pairs_have_high_recall_and_no_false_positives(spark, folder):
    exact = {row[:2]: row[2] for row in collect_rows(run_sql(sql.CLOSE_PAIRS, folder))}
    actual = collect_rows(approximate.vector_distance_pairs_approx(spark, folder))
    assert_same_rows(actual, {(a, b, exact[a, b]) for a, b, _ in actual})
    assert_symmetric(actual)
    missed = exact.keys() - {row[:2] for row in actual}
    assert len(missed) <= 0.05 * len(exact) and all(exact[pair] > 0 for pair in missed)
