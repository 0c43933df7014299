"""Tests for deduplicating rows by key."""

from reelwright.llm.tables import deduplicate_by_key, checkpoint_rows
from tests.support import make_df, collect_rows


def test_deduplication_does_not_shuffle_rows_with_unique_keys(spark):
    rows = [("b", 1), ("c", 1), (None, 1), ("a", 2), ("d", None)]
    deduped = deduplicate_by_key(
        checkpoint_rows(make_df(spark, rows, "text string, doc_id bigint")), "doc_id"
    )
    assert sorted(collect_rows(deduped)) == [("a", 2), ("c", 1)]
    unique_keys_plan = (
        deduped._jdf.queryExecution().sparkPlan().children().head().toString()
    )
    assert (
        "BroadcastHashJoin" in unique_keys_plan and "Aggregate" not in unique_keys_plan
    )
