"""Tests that streaming output matches batch results, including after failures and restarts."""

import uuid
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from reelwright.operators.text.segmentation import Lexicon
from reelwright.plans.ratings.sql import MEDIA_SCORES
from reelwright.plans.text.sql import LONG_REVIEW_WORD_CLOUDS
from reelwright.sources.schemas import SCHEMAS
from reelwright.sources.warehouse import KeyedTable, PartitionedTable, SnapshotTable
from reelwright.streaming import loads, replay, sql, summaries
from reelwright.streaming.inbox import Inbox
from tests.awkward import LEXICON, YESTERDAY_START
from tests.support import make_arrow_table, reopen_warehouse, collect_rows, make_source

EXPECTED = {
    replay.stream_ingest_short_reviews: sql.DATED_SHORT_REVIEWS,
    replay.stream_ingest_long_reviews: sql.SUMMARIZED_LONG_REVIEWS,
    replay.stream_word_cloud: LONG_REVIEW_WORD_CLOUDS,
    replay.stream_daily_review_counts: sql.DAILY_REVIEW_COUNTS,
    replay.stream_rating_summary: MEDIA_SCORES,
    replay.stream_catalog_upsert: sql.PORTAL_STATE,
}


@pytest.mark.parametrize("job", EXPECTED)
def test_replay_matches_reference_sql(check_job, job):
    check_job(job)


@pytest.fixture
def deliver(tmp_path: Path, warehouse):
    """Write rows to the landing zone, then start a streaming query and run it to completion."""

    def write_and_process(start_query, **tables):
        for name, rows in tables.items():
            (tmp_path / name).mkdir(exist_ok=True)
            pq.write_table(
                make_arrow_table(rows, SCHEMAS[name]),
                tmp_path / name / uuid.uuid4().hex,
            )
        landing_zone = Inbox(str(tmp_path), reopen_warehouse(warehouse))
        start_query(landing_zone).awaitTermination()
        return landing_zone.warehouse

    return write_and_process


def fail_next_write(
    monkeypatch, table_cls: type, method_name: str, after_writing: bool
):
    """Make the next write to a table of the given class fail, before or after it commits."""
    original_write = getattr(table_cls, method_name)

    def failing_write(*args):
        monkeypatch.undo()
        if after_writing:
            original_write(*args)
        raise RuntimeError("made-up crash")

    monkeypatch.setattr(table_cls, method_name, failing_write)
    return pytest.raises(StreamingQueryException, match="made-up crash")


@pytest.mark.parametrize("after_writing", [False, True])
def test_short_reviews_are_loaded_exactly_once_after_failure(
    spark, deliver, monkeypatch, after_writing
):
    start_query = loads.start_short_review_load
    deliver(start_query, short_reviews=[("71", 1, "a", YESTERDAY_START)])
    with fail_next_write(
        monkeypatch, PartitionedTable, "replace_partitions", after_writing
    ):
        deliver(
            start_query,
            short_reviews=[("72", 2, "b", YESTERDAY_START), ("73", 3, "c", None)],
        )
    table = deliver(start_query, short_reviews=[("74", 4, "d", 0)]).qualified(
        loads.SHORT_REVIEWS.name
    )
    expected_days = [date(2018, 12, 17), date(2018, 12, 17), None, date(1970, 1, 1)]
    assert collect_rows(
        spark.sql(f"SELECT review_id, day FROM {table} ORDER BY 1")
    ) == [*enumerate(expected_days, 1)]
    assert (
        spark.sql(f"SHOW PARTITIONS {table} PARTITION (day = '2018-12-17')").count()
        == 2
    )


@pytest.mark.parametrize("after_writing", [False, True])
def test_summaries_and_details_join_in_any_arrival_order_after_failure(
    spark, deliver, warehouse, monkeypatch, after_writing
):
    start_query = loads.start_long_review_load
    deliver(
        start_query,
        review_summaries=[("1", 5)],
        review_details=[("2",), ("3",), ("x",)],
    )
    assert loads.read_sink_table(warehouse, loads.LONG_REVIEWS).isEmpty()
    with fail_next_write(monkeypatch, SnapshotTable, "replace", after_writing):
        deliver(
            start_query,
            review_summaries=[("02", 5), ("3", None)],
            review_details=[("01",)],
        )
    table = deliver(start_query, review_summaries=[("2", 6)]).qualified(
        loads.LONG_REVIEWS.name
    )
    assert collect_rows(spark.sql(f"SELECT _id FROM {table} ORDER BY 1")) == [
        ("01",),
        ("2",),
    ]
    assert collect_rows(
        warehouse.read(loads.PENDING_LONG_REVIEWS.name).select("_id")
    ) == [("3",)]


def test_word_cloud_counts_retried_batch_once_and_evicts_words_outside_top_k(
    spark, deliver, warehouse, monkeypatch
):
    lexicon = Lexicon(make_source(spark, lexicon=LEXICON)["lexicon"])

    def start_query(landing_zone):
        return summaries.start_word_cloud(landing_zone, lexicon=lexicon, k=1)

    deliver(start_query, review_details=[("1", 1, "7", "剧情剧情好看")])
    with fail_next_write(monkeypatch, KeyedTable, "merge", after_writing=True):
        deliver(start_query, review_details=[("2", 2, "7", "好看好看")])
    deliver(start_query)
    assert collect_rows(warehouse.read(summaries.WORD_CLOUD.name)) == [
        (7, "好看", 3, 1)
    ]
