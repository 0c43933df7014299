"""Tests for sequence packing against a brute-force solver, naive best fit and the reference tokenizer."""

from collections import Counter, defaultdict
from functools import cache
from itertools import combinations
from random import Random
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelwright.llm import queries
from reelwright.llm.tokens import packing
from reelwright.llm.tokens.patterns import (
    PackingPattern,
    pack_best_fit_decreasing,
    reduce_by_dominance,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_documents_with_ids,
    library_tokenizer,
    vocabulary,
    with_conflicting_columns,
)
from tests.support import make_df, collect_rows, run_sql

CAPACITY = 30


@cache
def fewest_sequences(lengths: tuple[int, ...]) -> int:
    if not lengths:
        return 0
    first, rest = lengths[0], lengths[1:]
    subsets = (
        subset for size in range(len(lengths)) for subset in combinations(rest, size)
    )
    return 1 + min(
        fewest_sequences(tuple(sorted((Counter(rest) - Counter(subset)).elements())))
        for subset in subsets
        if first + sum(subset) <= CAPACITY
    )


def reference_best_fit(lengths: list[int], capacity: int) -> list[int]:
    loads = []
    for length in sorted(lengths, reverse=True):
        feasible_loads = [load for load in loads if load + length <= capacity]
        if feasible_loads:
            loads.remove(max(feasible_loads))
        loads.append(max(feasible_loads, default=0) + length)
    return sorted(loads)


def count_packed_lengths(patterns: list[PackingPattern]) -> Counter:
    return sum(
        (Counter(lengths * sequence_count) for lengths, sequence_count in patterns),
        Counter(),
    )


@settings(max_examples=500)
@given(st.lists(st.integers(4, CAPACITY) | st.integers(6, 14), max_size=10))
def test_dominance_reduction_preserves_optimum(lengths):
    fixed_patterns, remaining = reduce_by_dominance(Counter(lengths), CAPACITY)
    assert count_packed_lengths(fixed_patterns) + remaining == Counter(lengths)
    assert all(sum(pattern.lengths) <= CAPACITY for pattern in fixed_patterns)
    fixed_sequence_count = sum(pattern.sequences for pattern in fixed_patterns)
    assert fixed_sequence_count + fewest_sequences(
        tuple(remaining.elements())
    ) == fewest_sequences(tuple(lengths))


def test_dominance_reduction_finds_patterns_of_one_to_three_pieces():
    fixed_patterns, remaining = reduce_by_dominance(
        {29: 10**12, 22: 5, 8: 5, 13: 1, 9: 1, 7: 1}, CAPACITY
    )
    assert (fixed_patterns, remaining) == (
        [((29,), 10**12), ((22, 8), 5), ((13, 9, 7), 1)],
        Counter(),
    )


@given(st.dictionaries(st.integers(1, CAPACITY), st.integers(0, 25)))
def test_histogram_best_fit_matches_per_piece_reference(histogram):
    patterns = pack_best_fit_decreasing(histogram, CAPACITY)
    loads = [
        sum(lengths)
        for lengths, sequence_count in patterns
        for _ in range(sequence_count)
    ]
    assert sorted(loads) == reference_best_fit(
        list(Counter(histogram).elements()), CAPACITY
    )
    assert count_packed_lengths(patterns) == +Counter(histogram)


def test_pattern_count_stays_bounded_for_a_trillion_pieces():
    rng = Random(4)
    histogram = {length: rng.randrange(2 * 10**9) for length in range(1, 1025)}
    fixed_patterns, remaining = reduce_by_dominance(histogram, 1024)
    assert len(fixed_patterns + pack_best_fit_decreasing(remaining, 1024)) < 4 * 1024


def test_packing_round_trips_tokens_for_edge_cases(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 15,
        " a" * 16,
        " a" * 31,
        " a" * 5,
        " a" * 5,
        "long " * 20_000,
    ]
    docs = with_conflicting_columns(
        make_documents_with_ids(spark, [*enumerate(texts), (3, "word"), (None, "lost")])
    )
    pieces = packing.split_into_pieces(docs, vocabulary(), 16, end_id=2)
    packed = packing.pack_pieces(pieces.withColumn("position", pieces.piece), 16)
    sequences = {
        row.sequence_id: np.frombuffer(row.token_ids, "<u4").tolist()
        for row in packing.assemble_sequences(packed).collect()
    }
    unpacked_ids = defaultdict(list)
    for row in packed.orderBy("doc_id", "piece").collect():
        assert row.start == len(unpacked_ids[row.doc_id]) and row.position == row.piece
        assert row.length == 16 or row.piece == 0
        unpacked_ids[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    encodings = library_tokenizer().encode_batch([text or "" for text in texts])
    assert unpacked_ids == {
        doc_id: [*encoding.ids, 2] for doc_id, encoding in enumerate(encodings)
    }
    assert sorted(sequences) == list(range(len(sequences)))
    assert max(map(len, sequences.values())) == 16
    assert sum(map(len, sequences.values())) == sum(map(len, unpacked_ids.values()))


def test_accepts_empty_table_and_rejects_invalid_piece_lengths(spark):
    assert (
        packing.pack_pieces(
            queries.build_checksummed_pieces(make_documents(spark, [])), 16
        ).collect()
        == []
    )
    pieces = make_df(
        spark, [(1, 0, 17), (2, 0, None)], "doc_id bigint, piece int, length bigint"
    )
    with pytest.raises(ValueError, match="2 pieces"):
        packing.pack_pieces(pieces, 16)


def test_sample_uses_no_more_sequences_than_reference_best_fit(spark, sample):
    texts = collect_rows(
        run_sql("SELECT doc_id, coalesce(text, '') FROM documents", sample)
    )
    token_ids = {
        doc_id: np.array([*library_tokenizer().encode(text).ids, 2], "<u4")
        for doc_id, text in texts
    }
    pieces = queries.packed_sequences(spark, sample).orderBy("offset").collect()
    loads = Counter()
    for row in pieces:
        assert row.ids_crc32 == crc32(
            token_ids[row.doc_id][row.start : row.start + row.length]
        )
        assert row.offset == loads[row.sequence_id]
        loads[row.sequence_id] += row.length
    assert (
        loads.total() == sum(map(len, token_ids.values()))
        and max(loads.values()) <= 1024
    )
    assert len(loads) <= len(reference_best_fit([row.length for row in pieces], 1024))
