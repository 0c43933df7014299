"""Tests for the array, text and table helpers."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from reelwright.llm import arrays, tables
from reelwright.llm.texts import Texts
from tests.llm.support import make_documents_with_ids
from tests.support import make_df, collect_rows

KEYS = st.integers(0, 2**64 - 1) | st.integers(0, 20)


@given(st.lists(KEYS, unique=True), st.lists(KEYS))
def test_key_index_lookup(keys, probe_keys):
    actual = arrays.KeyIndex(np.array(keys, np.uint64)).find(
        np.array(keys + probe_keys, np.uint64)
    )
    assert actual.tolist() == [
        keys.index(key) if key in keys else -1 for key in keys + probe_keys
    ]


@given(st.lists(st.integers(0, 9)), st.integers(1, 12))
def test_row_slices_cover_all_rows_and_respect_size_limit(lengths, max_size):
    chunks = [
        lengths[row_slice]
        for row_slice in arrays.iter_row_slices(
            arrays.lengths_to_offsets(np.array(lengths, int)), max_size
        )
    ]
    assert sum(chunks, []) == lengths
    assert all(sum(chunk) <= max_size or len(chunk) == 1 for chunk in chunks)


@given(
    st.lists(st.none() | st.text("ab\x00é \n", max_size=40) | st.text("a", max_size=40))
)
def test_word_hashes_match_iff_words_are_equal(values):
    texts = Texts.of(pa.array(["cut off", *values], pa.string())[1:])
    expected = [word for value in values for word in (value or "").encode().split()]
    hashes = texts.hash_spans(*texts.words()).tolist()
    assert len(hashes) == len(expected)
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_rebatch_by_key_splits_on_key_boundaries():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1], [1, 2], [2], [2, 3, 4])
    ]
    actual = [
        batch["key"].to_pylist()
        for batch in tables.rebatch_by_key(iter(batches), "key")
    ]
    assert actual == [[1, 1, 1], [2, 2, 2, 3], [4]]


def test_deduplicate_by_key_keeps_one_row_per_id(spark):
    df = make_documents_with_ids(
        spark, [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (None, "c")]
    )
    deduplicated_df = tables.deduplicate_by_key(
        df.selectExpr("*", "map(1, 2) AS `a.map`"), "doc_id"
    )
    assert sorted(collect_rows(deduplicated_df)) == [
        (1, "b", [(1, 2)]),
        (2, None, [(1, 2)]),
    ]


def test_row_positions_are_contiguous_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(0 if n % 3 else n, n) for n in range(500)]
    numbered_df = tables.add_row_position(
        make_df(session, rows, "key bigint, n bigint"), "key", "n"
    )
    assert len(numbered_df.inputFiles()) > 1
    assert sorted(collect_rows(numbered_df)) == [
        (*row, position) for position, row in enumerate(sorted(rows))
    ]


def test_sampling_and_approx_top_k_respect_row_limits(spark):
    df = spark.range(1, 5000).selectExpr("id", "id AS uses")
    assert tables.sample_rows(df, "id", 300).count() == 300
    top_ids = {
        row.id
        for row in tables.approx_most_frequent_rows(df, "id", "uses", 1000).collect()
    }
    assert (
        set(range(4096, 5000)) < top_ids < set(range(2048, 5000))
        and len(top_ids) <= 1000
    )
