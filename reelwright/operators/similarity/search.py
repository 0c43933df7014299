"""Similarity search over tiles, where the left rows are queries and the right rows are targets.

The ``floor`` column is a query's minimum score. The optional ``wanted`` column limits how many
ids it keeps per tile. Results are packed into one row of arrays per query and tile, which is far
cheaper to shuffle and sort than one row per pair.
"""

from collections.abc import Iterator
from itertools import product
from sys import float_info

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.functions.scores import TIE_DECIMALS, TIE_TOLERANCE
from reelwright.operators.pairs import swap_mirrored_pairs
from reelwright.operators.similarity.metrics import Metric, ScoreBlock
from reelwright.operators.skew import Tiles

PACKED_RESULT_SCHEMA = "id bigint, other_ids array<bigint>, scores array<double>"
NO_SCORE_FLOOR = float("-inf")
POSITIVE_SCORE_FLOOR = float_info.min
# Number of target groups whose maximum scores are used to prune a query's top-k candidates.
_TARGET_GROUPS = 64
# Number of queries searched across all cells of a tile before their results are merged.
_QUERY_BATCH_SIZE = 2048
# Number of targets scored at a time when cells are pooled.
_TARGET_BATCH_SIZE = 8192
# Number of pairs per mirrored run. Snappy misses the repetition if runs are much longer.
_MIRRORED_RUN_LENGTH = 64


def as_queries(df: DataFrame, floor: float, k: int | None = None) -> DataFrame:
    """Add a constant ``floor`` column and, if ``k`` is given, a ``wanted`` column set to it."""
    queries = df.withColumn("floor", F.lit(floor))
    return queries if k is None else queries.withColumn("wanted", F.lit(k))


def as_packed_results(pairs: DataFrame) -> DataFrame:
    """Convert each ``id, other_id, score`` row to a single-element packed result."""
    array_columns = F.array("other_id").alias("other_ids"), F.array("score").alias(
        "scores"
    )
    return pairs.select("id", *array_columns)


def search(
    tiles: Tiles,
    metric: Metric,
    near_ties: bool = False,
    rows_at_once: int | None = None,
) -> DataFrame:
    """Return packed ``id, other_ids, scores`` results, sorted best first for top-k queries.

    With ``near_ties``, scores that agree to ``TIE_DECIMALS`` decimals are treated as equal.
    ``rows_at_once`` limits how many rows of each side are passed to the metric at a time.
    """

    def split_table(table: pa.Table) -> list[pa.Table]:
        batch_size = rows_at_once or table.num_rows
        return [
            table.slice(start, batch_size)
            for start in range(0, table.num_rows, batch_size)
        ]

    def search_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        results = [
            _search_block(block, near_ties)
            for queries, targets in product(split_table(left), split_table(right))
            for block in metric(queries.sort_by("id"), targets.sort_by("id"))
        ]
        return pa.concat_tables(results) if results else pa.table({})

    return tiles.apply(search_tile, PACKED_RESULT_SCHEMA)


def search_cells(
    tiles: Tiles, metric: Metric, k: int, near_ties: bool = False, exact: bool = False
) -> DataFrame:
    """Return one packed result per query and tile, with the top ``k`` ids across probed cells.

    A query is compared only with targets whose ``cell_bit`` is set in its ``cell_bits``. Extra
    targets cannot change the result of an ``exact`` search, so in that mode the cells probed by
    most queries are pooled to avoid a separate pass over the queries for each cell.
    """

    def search_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        cells = list(_group_targets_by_cells(left, right, exact))
        merged = []
        for start in range(0, left.num_rows, _QUERY_BATCH_SIZE):
            queries = left.slice(start, _QUERY_BATCH_SIZE)
            results = [
                _search_block(block, near_ties)
                for cell_mask, targets in cells
                if (
                    query_mask := queries["cell_bits"].to_numpy() & cell_mask != 0
                ).any()
                for block in metric(queries.filter(query_mask), targets)
            ]
            if results:
                merged.append(_merged(pa.concat_tables(results), k, near_ties))
        return pa.concat_tables(merged) if merged else pa.table({})

    return tiles.apply(search_tile, PACKED_RESULT_SCHEMA)


def merge_top_results(
    results: DataFrame, k: int, num_partitions: int, near_ties: bool = False
) -> DataFrame:
    """Merge each id's packed results, usually into a single row, keeping the top ``k`` ids.

    Spark may split the results of a hot id, in which case each split keeps its own top ``k``.
    """

    def merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _merged(pa.table(batch), k, near_ties).to_batches()

    rebalanced = results.where(F.size("other_ids") > 0).hint(
        "rebalance", num_partitions, "id"
    )
    return rebalanced.sortWithinPartitions("id").mapInArrow(
        merge_batches, PACKED_RESULT_SCHEMA
    )


def unpack_results(results: DataFrame, cluster_by_id: bool = False) -> DataFrame:
    """Explode packed results into ``id, other_id, score`` rows.

    With ``cluster_by_id``, the rows of each id are contiguous.
    """
    if cluster_by_id:
        results = results.repartition("id").sortWithinPartitions("id")
    neighbors = F.inline(F.arrays_zip("other_ids", "scores"))
    return results.select("id", neighbors.alias("other_id", "score"))


def unpack_symmetric_results(results: DataFrame) -> DataFrame:
    """Explode packed results into ``id, other_id, score`` rows in both directions.

    Each short run of pairs is followed by its mirrored copy. Scores dominate the stored size of a
    pair, and this ordering lets compression store each score only once.
    """
    starts = F.sequence(F.lit(1), F.size("scores"), F.lit(_MIRRORED_RUN_LENGTH))
    slices = (
        F.slice(name, F.col("start"), _MIRRORED_RUN_LENGTH)
        for name in ("other_ids", "scores")
    )
    return swap_mirrored_pairs(
        results.where(F.size("scores") > 0)
        .withColumn("start", F.explode(starts))
        .select("id", F.arrays_zip(*slices).alias("run"))
        .withColumn("mirrored", F.explode(F.lit([False, True])))
        .select("id", F.inline("run").alias("other_id", "score"), "mirrored")
    )


def raise_score_floors(queries: DataFrame, top_pairs: DataFrame, k: int) -> DataFrame:
    """Raise each query's ``floor`` to just below the current ``k``-th best score for its id."""
    kth_scores = top_pairs.where(F.col("rank") == k).select(
        "id", F.col("score").alias("reached")
    )
    floor = F.greatest("floor", F.col("reached") - TIE_TOLERANCE)
    return (
        queries.join(kth_scores, "id", "left")
        .withColumn("floor", floor)
        .drop("reached")
    )


def _group_targets_by_cells(
    queries: pa.Table, targets: pa.Table, pool_hot_cells: bool
) -> Iterator[tuple[int, pa.Table]]:
    """Yield groups of targets sorted by id, each with a bitmask of the cells it covers."""
    probe_masks = queries["cell_bits"].to_numpy()
    target_bits = np.int64(1) << targets["cell_bit"].to_numpy()
    hot_mask = 0
    for bit in np.unique(target_bits).tolist():
        if pool_hot_cells and 2 * np.count_nonzero(probe_masks & bit) > len(
            probe_masks
        ):
            hot_mask |= bit
        else:
            yield bit, targets.filter(target_bits == bit).sort_by("id")
    pooled = targets.filter(target_bits & hot_mask != 0).sort_by("id")
    for start in range(0, pooled.num_rows, _TARGET_BATCH_SIZE):
        yield hot_mask, pooled.slice(start, _TARGET_BATCH_SIZE)


def _search_block(block: ScoreBlock, near_ties: bool) -> pa.Table:
    """Prune candidates by estimated score, then select results by exact score."""
    left = block.left
    ids = block.right["id"].to_numpy()
    estimates = block.estimates
    limits = left["wanted"].to_numpy() if "wanted" in left.column_names else None
    thresholds = block.floors - block.error
    if limits is not None:
        margin = 2 * block.error + (TIE_TOLERANCE if near_ties else 0)
        thresholds = np.maximum(
            thresholds, _kth_score_lower_bound(estimates, ids, limits) - margin
        )
    flat_indices = np.flatnonzero(estimates >= thresholds[:, None])
    rows, columns = np.divmod(flat_indices, len(ids))
    scores = (
        block.measure(rows, columns) if block.measure else estimates.take(flat_indices)
    )
    meets_floor = scores >= left["floor"].to_numpy()[rows]
    candidates = rows[meets_floor], ids[columns[meets_floor]], scores[meets_floor]
    rows, *neighbor_arrays = (
        candidates if limits is None else top_k_per_row(*candidates, limits, near_ties)
    )
    return _pack_results(left["id"], rows, *neighbor_arrays)


def _merged(results: pa.Table, k: int, near_ties: bool) -> pa.Table:
    """Merge packed results into one row per id, keeping its top ``k`` neighbors."""
    ids, rows = np.unique(results["id"].to_numpy(), return_inverse=True)
    list_arrays = [results[name].combine_chunks() for name in ("other_ids", "scores")]
    rows = np.repeat(rows, list_arrays[0].value_lengths().to_numpy())
    neighbor_ids, scores = (values.flatten().to_numpy() for values in list_arrays)
    order = np.lexsort((neighbor_ids, rows))
    candidates = rows[order], neighbor_ids[order], scores[order]
    return _pack_results(
        ids, *top_k_per_row(*candidates, np.full(len(ids), k), near_ties)
    )


def _pack_results(
    ids: pa.ChunkedArray | np.ndarray, rows: np.ndarray, *neighbor_arrays: np.ndarray
) -> pa.Table:
    offsets = np.searchsorted(rows, np.arange(len(ids) + 1)).astype(np.int32)
    list_arrays = [
        pa.ListArray.from_arrays(offsets, values) for values in neighbor_arrays
    ]
    return pa.table([ids, *list_arrays], ["id", "other_ids", "scores"])


def _kth_score_lower_bound(
    estimates: np.ndarray, ids: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return a lower bound on each row's k-th best score over distinct ids.

    ``limits`` holds k for each row, and ``ids`` must be sorted.
    """
    group_starts = np.unique(
        np.searchsorted(ids, ids[:: max(1, len(ids) // _TARGET_GROUPS)])
    )
    group_maxima = np.sort(np.maximum.reduceat(estimates, group_starts, axis=1), axis=1)
    kth_indices = len(group_starts) - limits
    return np.where(
        kth_indices >= 0,
        group_maxima[np.arange(len(group_maxima)), np.maximum(kth_indices, 0)],
        NO_SCORE_FLOOR,
    )


def max_score_per_id(
    rows: np.ndarray, ids: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keep the maximum score per row and id. The input must be sorted by row, then id."""
    is_first = np.ones(len(rows), bool)
    is_first[1:] = (rows[1:] != rows[:-1]) | (ids[1:] != ids[:-1])
    return (
        rows[is_first],
        ids[is_first],
        np.maximum.reduceat(scores, np.flatnonzero(is_first)),
    )


def top_k_per_row(
    rows: np.ndarray,
    ids: np.ndarray,
    scores: np.ndarray,
    limits: np.ndarray,
    near_ties: bool,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keep each row's top k distinct ids by score, with ties going to the smaller id.

    ``limits`` holds k for each row. The input must be sorted by row, then id.
    """
    rows, ids, scores = max_score_per_id(rows, ids, scores)
    sort_scores = np.rint(scores * 10**TIE_DECIMALS) if near_ties else scores
    ranks = np.arange(len(rows)) - np.searchsorted(rows, rows)
    top_indices = np.lexsort((-sort_scores, rows))[ranks < limits[rows]]
    return rows[top_indices], ids[top_indices], scores[top_indices]
