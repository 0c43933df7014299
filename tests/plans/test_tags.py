"""Test the tag list jobs."""

import pyarrow.parquet as pq
import pytest
from reelwright.plans.tags import features, sql
from tests.support import collect_rows, make_source


def test_capped_vocabulary_keeps_most_frequent_tags_and_breaks_ties_alphabetically(
    spark,
):
    source = make_source(spark, item_tags=[(1, "z,z,z,c,b"), (2, "c,b,a"), (3, None)])
    vocabulary, doc_count = features.build_vocabulary(
        features.read_tag_lists(spark, source), size=2
    )
    assert (sorted(collect_rows(vocabulary.select("term"))), doc_count) == (
        [("b",), ("z",)],
        2,
    )
