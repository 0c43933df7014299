"""Tests for shuffle and broadcast behavior in inverted index search."""

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from reelwright.operators.similarity import sparse
from tests.support import make_df, collect_rows

VECTOR_COUNT = 200


@pytest.fixture
def vectors(spark):
    """Return sparse vectors that each have one term shared by all and one unique term."""
    rows = [
        (vec_id, term, 1.0, doc_freq)
        for vec_id in range(VECTOR_COUNT)
        for term, doc_freq in (("shared", VECTOR_COUNT), (f"own{vec_id}", 1))
    ]
    schema = "id bigint, term string, weight double, doc_freq bigint"
    return sparse.SparseVectors.of(make_df(spark, rows, schema))


def test_posting_list_is_sent_at_most_once_per_task(spark, vectors, monkeypatch):
    monkeypatch.setattr(sparse, "MAX_BROADCAST_POSTINGS", 0)
    original_map_in_arrow = DataFrame.mapInArrow
    posting_counts = []

    def spy_map_in_arrow(df, *args):
        posting_counts.append(df.selectExpr("sum(size(other_id))").first()[0])
        return original_map_in_arrow(df, *args)

    monkeypatch.setattr(DataFrame, "mapInArrow", spy_map_in_arrow)
    assert sparse.cosines(vectors, vectors).count() == VECTOR_COUNT * (VECTOR_COUNT - 1)
    assert 0 < sum(posting_counts) <= VECTOR_COUNT * (sparse.task_count(spark) + 1)


def test_long_vectors_are_searched_without_broadcasting_the_index(vectors, monkeypatch):
    monkeypatch.setattr(sparse, "CELLS_PER_MATCH", 0)
    monkeypatch.setattr(sparse, "MAX_ROUTED_TERMS", 1)
    pairs = sparse.find_similar_pairs(vectors, vectors, 0.5)
    assert "strategy=broadcast" not in pairs._jdf.queryExecution().analyzed().toString()
    assert len(collect_rows(pairs)) == VECTOR_COUNT * (VECTOR_COUNT - 1)
