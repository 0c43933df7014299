"""Tests for merging packed search results and searching multiple cells."""

import pytest

from reelwright.operators.similarity import metrics, search
from reelwright.operators.skew import Tiles
from tests.support import make_df, collect_rows


def test_packed_results_are_merged_by_id_before_unpacking(spark):
    partial_results = [
        (1, [5, 6], [0.9, 0.5]),
        (1, [5, 4, 7], [0.8, 0.5 - 1e-12, 0.1]),
        (2, [5], [0.3]),
        (3, [], []),
    ]
    merged = search.merge_top_results(
        make_df(spark, partial_results, search.PACKED_RESULT_SCHEMA),
        2,
        4,
        near_ties=True,
    )
    assert sorted(collect_rows(merged)) == [
        (1, [5, 4], [0.9, 0.5 - 1e-12]),
        (2, [5], [0.3]),
    ]


@pytest.mark.parametrize("exact, met", [(False, [10]), (True, [11, 10])])
def test_only_exact_search_merges_cells_probed_by_most_queries(spark, exact, met):
    schema = "region int, id bigint, vector array<double>"
    shared_cell_bits = 1 << 31 | 1
    queries = [
        (0, query_id, [1.0], bits, 0.0, 3)
        for query_id, bits in enumerate([shared_cell_bits, shared_cell_bits | 2, 1])
    ]
    targets = [(0, 10 + i, [1.0 + i], bit) for i, bit in enumerate([0, 31, 1])]
    tiles = Tiles(
        make_df(
            spark, queries, f"{schema}, cell_bits bigint, floor double, wanted int"
        ),
        make_df(spark, targets, f"{schema}, cell_bit int"),
        ["region"],
    )
    results = search.search_cells(tiles, metrics.products, 3, exact=exact)
    assert dict(collect_rows(results.drop("scores"))) == {
        0: [11, 10],
        1: [12, 11, 10],
        2: met,
    }
