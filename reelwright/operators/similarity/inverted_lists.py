"""Accumulate similarity scores from each vector's inverted lists. Runs in Python workers."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from reelwright.operators.similarity.metrics import iter_block_slices
from reelwright.operators.similarity.search import top_k_per_row, max_score_per_id

POSTING_COLUMNS = ("id", "vector_no", "weight")
INVERTED_LIST_COLUMNS = ("other_id", "other_vector_no", "other_weight")
# Products are summed as fixed-point integers. The sum is order-independent, so scores are
# bit-identical for both directions of a pair and across reruns.
_FIXED_POINT_SCALE = float(1 << 62)
# Number of temporary values needed per inverted list entry.
_NUMBERS_PER_ENTRY = 8


class PairFilter(NamedTuple):
    """Controls which pairs a task emits. By default it emits all of them.

    ``wanted`` limits each vector to that many top-scoring ids. ``upward`` keeps only pairs with
    ``other_id > id``. ``by_id`` keeps only the maximum score across the vectors of two ids, and
    requires the postings of each id to be contiguous.
    """

    wanted: int | None = None
    upward: bool = False
    by_id: bool = False


def attach_inverted_lists(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Join postings to inverted lists on ``term``, yielding small batches in posting order.

    The input must start with the inverted lists, sorted by term and with a null ``vector_no``.
    """
    list_batches, terms = [], None
    for batch in batches:
        if list_count := batch["vector_no"].null_count:
            list_batches.append(
                batch[:list_count].select(["term", *INVERTED_LIST_COLUMNS])
            )
        postings = batch[list_count:]
        if not list_batches or not postings.num_rows:
            continue
        if terms is None:
            list_batches = [pa.concat_batches(list_batches)]
            encoded = list_batches[0]["term"].dictionary_encode()
            terms = pd.Index(encoded.dictionary.to_pandas())
            offsets = np.searchsorted(
                encoded.indices.to_numpy(), np.arange(len(terms) + 1)
            )
            lengths = list_batches[0]["other_id"].value_lengths().to_numpy()
        term_indices = terms.get_indexer(postings["term"].to_pandas())
        counts = np.where(
            term_indices < 0, 0, offsets[term_indices + 1] - offsets[term_indices]
        )
        rows = np.repeat(np.arange(len(term_indices)), counts)
        list_indices = (
            np.arange(len(rows)) + (offsets[term_indices + 1] - counts.cumsum())[rows]
        )
        for block in iter_block_slices(lengths[list_indices] * _NUMBERS_PER_ENTRY):
            posting_columns = {
                name: postings[name].take(rows[block]) for name in POSTING_COLUMNS
            }
            yield pa.record_batch(
                posting_columns
                | {
                    name: list_batches[0][name].take(list_indices[block])
                    for name in INVERTED_LIST_COLUMNS
                }
            )


def accumulate_scores(
    batches: Iterator[pa.RecordBatch], pair_filter: PairFilter
) -> Iterator[pa.RecordBatch]:
    """Yield packed results for postings joined to their inverted lists.

    The postings of each vector must be contiguous.
    """
    group_key = "id" if pair_filter.by_id else "vector_no"
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        for block in iter_block_slices(
            batch["other_id"].value_lengths().to_numpy() * _NUMBERS_PER_ENTRY
        ):
            rows = batch[block]
            last_group_start = rows[group_key].index(rows[group_key][-1]).as_py()
            first_key = (pending[0] if pending else rows)[group_key][0]
            if first_key != rows[group_key][-1]:
                yield _score_postings(
                    pa.concat_batches([*pending, rows[:last_group_start]]), pair_filter
                )
                pending = []
            pending.append(rows[last_group_start:])
    if pending:
        yield _score_postings(pa.concat_batches(pending), pair_filter)


def _score_postings(
    postings: pa.RecordBatch, pair_filter: PairFilter
) -> pa.RecordBatch:
    lengths = postings["other_id"].value_lengths().to_numpy()
    is_vector_start = np.diff(postings["vector_no"].to_numpy(), prepend=-1) != 0
    ids = postings["other_id"].flatten().to_numpy()
    target_ranks = _rank_vectors_by_id(postings["other_vector_no"].flatten(), ids)
    pair_keys = np.repeat((is_vector_start.cumsum() - 1) << 32, lengths) | target_ranks
    if pair_filter.upward:
        upper_indices = np.flatnonzero(
            ids > np.repeat(postings["id"].to_numpy(), lengths)
        )
        order = upper_indices[np.argsort(pair_keys[upper_indices])]
    else:
        order = np.argsort(pair_keys)
    starts = np.flatnonzero(np.diff(pair_keys[order], prepend=-1))
    products = np.repeat(postings["weight"].to_numpy(), lengths)
    products *= postings["other_weight"].flatten().to_numpy()
    totals = np.add.reduceat(
        np.ceil(products * _FIXED_POINT_SCALE).astype(np.int64)[order], starts
    )
    rows, scores = pair_keys[order[starts]] >> 32, (totals / _FIXED_POINT_SCALE).clip(
        max=1
    )
    query_ids, ids = postings["id"].filter(is_vector_start), ids[order[starts]]
    if pair_filter.by_id:
        encoded = query_ids.dictionary_encode()
        query_ids = encoded.dictionary
        rows = encoded.indices.to_numpy().astype(np.int64)[rows]
        id_order = np.argsort(rows << 32 | target_ranks[order[starts]], kind="stable")
        rows, ids, scores = max_score_per_id(
            rows[id_order], ids[id_order], scores[id_order]
        )
    if pair_filter.wanted is not None:
        limits = np.full(len(query_ids), pair_filter.wanted)
        rows, ids, scores = top_k_per_row(rows, ids, scores, limits, near_ties=True)
    offsets = np.searchsorted(rows, np.arange(len(query_ids) + 1)).astype(np.int32)
    list_arrays = [
        pa.ListArray.from_arrays(offsets, values) for values in (ids, scores)
    ]
    return pa.record_batch([query_ids, *list_arrays], ["id", "other_ids", "scores"])


def _rank_vectors_by_id(vector_numbers: pa.Array, ids: np.ndarray) -> np.ndarray:
    """Rank the distinct vectors by id. Pairs sorted in this order compress well."""
    encoded = vector_numbers.dictionary_encode()
    codes = encoded.indices.to_numpy()
    id_by_code, rank_by_code = np.empty((2, len(encoded.dictionary)), np.int64)
    id_by_code[codes] = ids
    rank_by_code[np.argsort(id_by_code)] = np.arange(len(id_by_code))
    return rank_by_code[codes]
