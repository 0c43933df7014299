"""Test review ingestion and its data quality checks."""

from datetime import date, datetime

import pytest

from reelwright.plans.ingest import catch_up, quality, sql
from reelwright.sources.inputs import read_table
from reelwright.sources.ledger import CommitLog
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    reopen_warehouse,
    collect_rows,
)


def test_retry_after_crash_between_write_and_commit_is_idempotent(
    spark, awkward, warehouse
):
    def load(day: int):
        options = {
            "run_time": datetime(2018, 12, day, 3),
            "warehouse": reopen_warehouse(warehouse),
        }
        return catch_up.load_arrived_reviews(spark, awkward, **options)

    def fail_commit(*args):
        raise InterruptedError

    load(16)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CommitLog, "record", fail_commit)
        load(17)
    load(17)
    assert_matches_sql(load(18), sql.LOADS_BY_ARRIVAL, awkward)


def test_uncommitted_run_without_retry_creates_no_duplicates(spark, awkward, warehouse):
    def load(day: int):
        options = {"run_time": datetime(2018, 12, day, 3), "warehouse": warehouse}
        return catch_up.load_arrived_reviews(spark, awkward, **options)

    load(16)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(CommitLog, "record", lambda *args: None)
        load(17)
    assert_matches_sql(load(18), sql.LOADS_BY_ARRIVAL, awkward)


def test_every_document_is_either_accepted_or_rejected(spark, awkward, warehouse):
    violations = collect_rows(
        quality.validate_review_documents(spark, awkward, warehouse=warehouse)
    )
    rejected = {(collection, key) for collection, key, _ in violations}
    for name in quality.COLLECTIONS:
        documents = collect_rows(read_table(spark, awkward, name))
        valid_docs = [
            document for document in documents if (name, document[0]) not in rejected
        ]
        assert_same_rows(collect_rows(warehouse.read(f"accepted_{name}")), valid_docs)
