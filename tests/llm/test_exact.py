"""Tests for exact deduplication against a naive group-by reference."""

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelwright.llm import queries, sql
from reelwright.llm.dedup import exact
from reelwright.llm.dedup.perfect_hash import PerfectHash
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_documents_with_ids,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, collect_rows


def reference_duplicate_groups(texts: list[str | None]) -> list[tuple]:
    def build_expected_row(doc_id: int, text: str | None) -> tuple:
        matching_ids = [
            other_id
            for other_id, other_text in enumerate(texts)
            if (other_text or "") == (text or "")
        ]
        return doc_id, max(matching_ids), len(matching_ids), doc_id == max(matching_ids)

    return [build_expected_row(*row) for row in enumerate(texts)]


@pytest.mark.parametrize("count", [0, 1, 2, 20_000])
def test_hash_is_minimal_and_perfect(count):
    keys = np.zeros((count, 4), np.uint64)
    keys[:, 3] = np.arange(count)
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert len(perfect_hash.bits) <= 4 * count + 200
    assert (perfect_hash.slots(keys + 10**9) < count).all()


def test_deduplicate_handles_edge_cases_and_hot_key(spark):
    long_text = "long " * 500_000
    texts = [
        *EDGE_CASE_TEXTS,
        *["hot"] * 40,
        long_text,
        long_text + ".",
        "Word",
        "word ",
        long_text,
        *EDGE_CASE_TEXTS,
    ]
    docs = with_conflicting_columns(
        make_documents_with_ids(spark, [*enumerate(texts), (3, "word"), (None, "word")])
    )
    result = sorted(collect_rows(exact.deduplicate(docs)))
    assert [row[:4] for row in result] == reference_duplicate_groups(texts)
    assert [row[4] for row in result] == [
        sha256((text or "").encode()).hexdigest() for text in texts
    ]


def test_saved_index_supports_incremental_deduplication(spark, tmp_path, monkeypatch):
    historical_docs = make_documents_with_ids(
        spark, [(1, "a"), (2, "a"), (3, "b"), (4, None)]
    )
    exact.build_index(historical_docs).write.parquet(str(tmp_path / "index"))
    index = spark.read.parquet(str(tmp_path / "index"))
    monkeypatch.setattr(exact, "SHARD_DIGESTS", 1)
    new_rows = [(doc_id, str(doc_id)) for doc_id in range(20, 120)]
    incoming_docs = make_documents_with_ids(
        spark, [(10, "a"), (11, "c"), (12, "c"), (13, ""), *new_rows]
    )
    duplicates = exact.find_exact_duplicates(
        incoming_docs, index, historical_docs
    ).where("historical_id IS NOT NULL")
    assert sorted(collect_rows(duplicates.select("doc_id", "historical_id"))) == [
        (10, 2),
        (13, 4),
    ]
    assert sorted(
        collect_rows(exact.filter_new_documents(incoming_docs, index, historical_docs))
    ) == [(12, "c"), *new_rows]


def test_digest_collisions_are_resolved_by_comparing_bytes(spark, monkeypatch):
    monkeypatch.setattr(
        exact, "text_digest", lambda text: F.unhex(F.sha2(F.left(text, F.lit(1)), 256))
    )
    texts = ["ab", "ac", "ab", "ad", "ac", "bx", "by", "bx", "ad", "a"]
    result = sorted(collect_rows(exact.deduplicate(make_documents(spark, texts))))
    assert [row[:4] for row in result] == reference_duplicate_groups(texts)


def test_empty_table(spark):
    assert exact.deduplicate(make_documents(spark, [])).collect() == []


def test_matches_sql_on_sample(spark, sample):
    assert_matches_sql(
        queries.exact_copies(spark, sample), sql.EXACT_DUPLICATES_SQL, sample
    )
