"""Compute exact inner products between blocks of vectors and merge the top-k hits across blocks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.llm.arrays import (
    run_start_mask,
    list_array,
    list_offsets,
    offsets_to_row_indices,
    run_offsets,
)

HITS_SCHEMA = "query_id bigint, vec_id array<bigint>, score array<double>"
BLOCK_ROWS = 2048
_HITS_ARROW_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.list_(pa.int64()),
        "score": pa.list_(pa.float64()),
    }
)


def matrix(table: pa.Table) -> np.ndarray:
    """Convert the ``embedding`` column of equal-length vectors to a float64 matrix."""
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    return values.astype(np.float64).reshape(table.num_rows, -1)


def best_of_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` candidates, excluding itself, as a ``HITS_SCHEMA`` row.

    A matrix product shortlists the candidates. They are then rescored by summing in component
    order, so that a pair has the same score in every block and identical vectors tie exactly.
    """
    candidates = candidates.sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    ids = candidates["vec_id"].to_numpy()
    left, right = matrix(queries), matrix(candidates)
    # Among duplicate vectors, only the k + 1 with the smallest ids can reach any query's top k.
    group_ids = np.unique(
        right.view(f"V{right[0].nbytes}").ravel(), return_inverse=True
    )[1]
    group_order = np.argsort(group_ids, kind="stable")
    eligible = group_order[_positions_within_runs(group_ids[group_order]) <= k]
    ids, right = ids[eligible], right[eligible]

    approx_scores = left @ right.T
    cutoff_idx = max(0, len(ids) - k - 1)
    tolerance = (
        1e-12 * np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1).max()
    )
    thresholds = (
        np.partition(approx_scores, cutoff_idx, axis=1)[:, cutoff_idx] - tolerance
    )
    row, column = np.nonzero(approx_scores >= thresholds[:, None])
    not_self = query_ids[row] != ids[column]
    row, column = row[not_self], column[not_self]
    scores = sum(a[row] * b[column] for a, b in zip(left.T, right.T))
    return pa.table(_select_top_hits(query_ids[row], ids[column], scores, k))


def merge_hits(hits: DataFrame, k: int) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for the top ``k`` distinct hits of each query.

    Hits are merged incrementally, so memory use does not grow with the number of blocks per query.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            rows = pa.concat_batches([*pending, batch.cast(_HITS_ARROW_SCHEMA)])
            query_ids = rows["query_id"].to_numpy()[
                offsets_to_row_indices(list_offsets(rows["vec_id"]))
            ]
            ids, scores = (
                rows[name].flatten().to_numpy() for name in ("vec_id", "score")
            )
            top_hits = _select_top_hits(query_ids, ids, scores, k)
            yield top_hits[:-1]
            pending = [top_hits[-1:]]
        yield from pending

    sorted_hits = hits.repartition("query_id").sortWithinPartitions("query_id")
    return (
        sorted_hits.mapInArrow(merge, HITS_SCHEMA)
        .select(
            "query_id",
            F.posexplode(F.arrays_zip("vec_id", "score")).alias("place", "hit"),
        )
        .select(
            "query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", "hit.score"
        )
    )


def find_exact_neighbors(vectors: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """Find the exact neighbors of one block of ``queries`` by brute-force search over all vectors."""
    if queries.num_rows > BLOCK_ROWS:
        raise ValueError(f"A full search takes at most {BLOCK_ROWS} queries at a time")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in pa.table(batch).to_batches(BLOCK_ROWS):
                yield from best_of_block(queries, pa.table(block), k).to_batches()

    return merge_hits(vectors.mapInArrow(scan, HITS_SCHEMA), k)


def _select_top_hits(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.RecordBatch:
    order = np.lexsort((ids, -scores, query_ids))
    order = order[run_start_mask(query_ids[order], ids[order])]
    order = order[_positions_within_runs(query_ids[order]) < k]
    offsets = run_offsets(query_ids[order])
    lists = (list_array(offsets, column[order]) for column in (ids, scores))
    return pa.record_batch([query_ids[order][offsets[:-1]], *lists], _HITS_ARROW_SCHEMA)


def _positions_within_runs(keys: np.ndarray) -> np.ndarray:
    offsets = run_offsets(keys)
    return np.arange(len(keys)) - offsets[offsets_to_row_indices(offsets)]
