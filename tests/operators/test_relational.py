"""Tests for the ranking, join and term-counting operators."""

import math
from collections import Counter
from itertools import product

import pytest
from pyspark.ml.feature import IDF, CountVectorizer, HashingTF
from pyspark.sql import functions as F

from reelwright.operators import combine, ranking, terms
from tests.support import assert_same_rows, make_df, get_physical_plan, collect_rows


def test_top_k_limits_groups_before_the_shuffle(spark):
    df = spark.range(1000).withColumn("group", F.col("id") % 2)
    top_rows = ranking.top_k(df, "group", [F.desc("id")], 2)
    assert "row_number(), 2, Partial" in get_physical_plan(top_rows)
    assert_same_rows(
        collect_rows(top_rows), [(998, 0, 1), (996, 0, 2), (999, 1, 1), (997, 1, 2)]
    )


@pytest.mark.parametrize("count", [0, 5000])
def test_global_top_k_numbers_rows_across_range_partitions(spark, count):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    top_rows = ranking.global_top_k(
        session.range(count), [F.col("id") % 7, F.desc("id")], 3000
    )
    expected_ids = sorted(range(count), key=lambda value: (value % 7, -value))[:3000]
    assert_same_rows(
        collect_rows(top_rows.select("position", "id")), enumerate(expected_ids)
    )


def test_id_selected_in_one_group_is_kept_in_all_groups(spark):
    rows = [("a", 1), ("a", 2), ("b", 2), ("b", 3), (None, 4), (None, 5), ("c", None)]
    filtered = ranking.filter_by_selected_ids(
        make_df(spark, rows, "title string, id int"), "title", "id", F.min
    )
    assert_same_rows(
        collect_rows(filtered.select("title", "id")),
        [("a", 1), ("a", 2), ("b", 2), (None, 4)],
    )


def test_star_join_fans_out_duplicate_keys_and_merges_null_keys(spark):
    sources = {
        "one": make_df(spark, [("a", 1), ("a", 2), (None, 3)], "key string, x int"),
        "two": make_df(
            spark, [("a", 7), ("a", 7), ("b", 8), (None, 9)], "key string, y int"
        ),
    }
    expected = [("a", 1, 7), ("a", 2, 7)] * 2 + [("b", None, 8), (None, None, None)]
    assert_same_rows(collect_rows(combine.star_join(sources, "key")), expected)


def test_star_join_distributes_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(combine, "COMBINATIONS_PER_CELL", 100)
    values_by_column = {"x": range(40), "y": [7] * 30, "z": range(9), "none": []}
    sources = {
        f"{name}_source": make_df(
            spark, [("hot", n) for n in values], f"key string, {name} int"
        )
        for name, values in values_by_column.items()
    }
    actual = collect_rows(
        combine.star_join(sources, "key").select(
            *values_by_column, F.spark_partition_id()
        )
    )
    expected = product(*(values or [None] for values in values_by_column.values()))
    assert sorted(row[:-1] for row in actual) == sorted(expected)
    assert (
        max(Counter(partition_id for *_, partition_id in actual).values())
        < len(actual) / 3
    )


def test_term_counts_and_idf_weights_match_spark_ml(spark):
    docs = make_df(
        spark,
        [(["a", "b", "a"],), (["a", ""],), (["a", "格斗"],)],
        "terms array<string>",
    )
    vectorizer = CountVectorizer(inputCol="terms", outputCol="counts").fit(docs)
    weights = IDF(inputCol="counts").fit(vectorizer.transform(docs)).idf
    expected = [
        (term, 4 if term == "a" else 1, HashingTF().indexOf(term), float(weight))
        for term, weight in zip(vectorizer.vocabulary, weights)
    ]
    term_counts = terms.with_feature_index(terms.count_terms(docs))
    actual = term_counts.select(
        "term", "occurrences", "feature_index", terms.idf(F.col("doc_freq"), 3)
    )
    assert_same_rows(collect_rows(actual), expected)


def test_colliding_terms_share_a_feature_index(spark):
    docs = make_df(spark, [(["a", "b", "a"],), ([],)], "terms array<string>")
    assert collect_rows(terms.hash_terms(docs, features=1)) == [([0, 0, 0],), ([],)]
