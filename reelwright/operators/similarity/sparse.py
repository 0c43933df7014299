"""Exact cosine similarity search over sparse vectors with non-negative weights.

All-pairs similarity joins postings to the inverted lists of their terms, so its cost is
proportional to the number of pairs that share a term. Top-k and threshold searches prune candidates
with a score bound; see ``routing``. They split the score matrix into equal tiles only when that is
cheaper: for inputs too small to justify the routing overhead, or for long vectors that share terms
with a large fraction of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.functions.scores import TIE_TOLERANCE, quantize_score
from reelwright.functions.vectors import l2_normalize
from reelwright.operators.combine import union_all
from reelwright.operators.pairs import (
    prefix_other_columns,
    top_k_distinct_neighbors,
    max_score_per_pair,
    add_mirrored_pairs,
    canonicalize_pairs,
)
from reelwright.operators.ranking import limit_duplicates
from reelwright.operators.similarity import metrics, routing
from reelwright.operators.similarity.inverted_lists import (
    INVERTED_LIST_COLUMNS,
    POSTING_COLUMNS,
    PairFilter,
    attach_inverted_lists,
    accumulate_scores,
)
from reelwright.operators.similarity.search import (
    PACKED_RESULT_SCHEMA,
    POSITIVE_SCORE_FLOOR,
    as_packed_results,
    as_queries,
    search,
    unpack_results,
    unpack_symmetric_results,
)
from reelwright.operators.sizing import task_count
from reelwright.operators.skew import TILES_PER_TASK, tile_by_key, tile_cross_join
from reelwright.sources.workspace import materialize

# Maximum vectors and postings per tile side. Top-k output is small, so its tiles can be larger.
TILE_ROWS = 4096
TOP_LIST_TILE_ROWS = 32_768
TILE_POSTINGS = 1_000_000
# Tiles of long vectors are shuffled in square blocks, this many per side, that share their vectors.
TILES_PER_SIDE = 4
# Routing replicates a vector once per term, so vectors longer than this are searched separately.
MAX_ROUTED_TERMS = 32
# Measured costs, in tile cells, of routing one term of one vector replica and of joining two
# postings.
CELLS_PER_ROUTED_TERM = 400
CELLS_PER_MATCH = 100
# An inverted index of this many postings takes about 50 MB.
MAX_BROADCAST_POSTINGS = 2_000_000
MATCHES_PER_TASK = 10_000_000
# Maximum number of vectors per id whose matches a task holds in memory at once.
MAX_VECTORS_TOGETHER = 8


class WorkloadStats(NamedTuple):
    """Size and search cost statistics for a set of vectors.

    ``matches`` counts the corpus postings that share a term with each posting in the set.
    ``routed_terms`` counts the terms after each short vector is replicated once per term.
    """

    vectors: int
    postings: int
    matches: float
    routed_terms: float
    long_vectors: int
    long_matches: float


@dataclass(frozen=True)
class SparseVectors:
    """Materialized ``rows`` with ``id``, a unique ``vector_no`` and ``terms, weights, doc_freqs``.

    The three arrays are sorted by ascending document frequency.
    """

    rows: DataFrame

    @classmethod
    def of(cls, weights: DataFrame) -> SparseVectors:
        """Build vectors from ``term, weight, doc_freq`` rows, grouping by all other columns.

        Zero weights are dropped. Each vector must fit in a single row, which holds if it comes
        from one input row or if the vocabulary is bounded.
        """
        entry_cols = ("doc_freq", "term", "weight")
        vectors_df = (
            weights.where(F.col("weight") > 0)
            .groupBy([name for name in weights.columns if name not in entry_cols])
            .agg(
                F.sort_array(F.collect_list(F.struct(*entry_cols))).alias("entries"),
                F.sum("doc_freq").cast("double").alias("matches"),
            )
            .withColumns({f"{name}s": F.col(f"entries.{name}") for name in entry_cols})
            .withColumn("vector_no", F.monotonically_increasing_id())
        )
        return cls(materialize(vectors_df.drop("entries")))

    def where(self, condition: Column) -> SparseVectors:
        """Filter the vectors by a condition on their grouping columns."""
        return SparseVectors(self.rows.where(condition))

    @cached_property
    def size(self) -> WorkloadStats:
        """Workload statistics used to choose a search strategy."""
        num_terms = F.size("weights")
        totals_df = self.rows.agg(
            F.count("*"),
            F.sum(num_terms),
            F.sum("matches"),
            F.sum(F.when(~_is_long_vector(), num_terms**2)),
            F.count_if(_is_long_vector()),
            F.sum(F.when(_is_long_vector(), F.col("matches"))),
        )
        return WorkloadStats(*(total or 0 for total in totals_df.first()))


def cosines(
    left: SparseVectors,
    right: SparseVectors,
    together: bool = False,
    wanted: int | None = None,
    broadcast: bool = True,
    mirrored: bool = False,
) -> DataFrame:
    """Return ``id, other_id, score`` for all vector pairs with different ids and a shared term.

    Each posting is joined to its term's inverted list, and scores are accumulated per vector. The
    index is broadcast if ``broadcast`` is set and it is within the size limit. Otherwise each task
    receives one copy of the lists it needs, whose size is bounded by its match count. Pairs are
    never shuffled.

    ``together`` keeps the pairs of each id contiguous. ``wanted`` limits the output to that many
    ids per vector, counting the vector's own id. ``mirrored`` scores each pair of a self-join once
    and emits both directions in adjacent rows, which reduces file size.
    """
    if mirrored and (left is not right or together or wanted is not None):
        raise ValueError(
            "Mirroring needs one set of vectors, without `together` or `wanted`"
        )
    packed_df = _summed_lists(
        left, right, PairFilter(wanted, upward=mirrored), together, broadcast
    )
    return (
        unpack_symmetric_results(packed_df)
        if mirrored
        else _drop_self_pairs(unpack_results(packed_df))
    )


def max_cosine_per_pair(vectors: SparseVectors) -> DataFrame:
    """Return one row per ordered pair of different ids, with their maximum cosine similarity.

    The vectors of an id are colocated so that one task can compute the maximum. Only skewed ids
    with many vectors are distributed across tasks, and only their pairs are shuffled.
    """
    counts_df = vectors.rows.groupBy("id").count()
    skewed_ids_df = materialize(counts_df.where(F.col("count") > MAX_VECTORS_TOGETHER))
    regular = SparseVectors(
        vectors.rows.join(skewed_ids_df, "id", "left_anti").dropna(subset="id")
    )
    skewed = SparseVectors(vectors.rows.join(skewed_ids_df, "id", "left_semi"))
    packed_df = _summed_lists(
        regular, regular, PairFilter(by_id=True), together=True, broadcast=True
    )
    pairs_df = _drop_self_pairs(unpack_results(packed_df))
    if skewed_ids_df.isEmpty():
        return pairs_df
    return pairs_df.union(
        add_mirrored_pairs(
            max_score_per_pair(canonicalize_pairs(cosines(skewed, vectors)))
        )
    )


def find_distinct_similar_pairs(
    left: SparseVectors, right: SparseVectors, threshold: float
) -> DataFrame:
    """Return distinct pairs of different ids whose maximum similarity is at least ``threshold``."""
    return max_score_per_pair(find_similar_pairs(left, right, threshold))


def find_similar_pairs(
    left: SparseVectors, right: SparseVectors, threshold: float
) -> DataFrame:
    """Return the ``cosines`` pairs scoring at least ``threshold``, compared to nine decimal places.

    The result may contain duplicate pairs with the same or a lower score.
    """
    min_score = max(threshold - TIE_TOLERANCE, POSITIVE_SCORE_FLOOR)
    if _tiles_pay(left, right):
        pairs_df = unpack_results(_search_tiles(left, right, min_score))
    else:
        short_vector_dfs = (
            side.rows.where(~_is_long_vector()) for side in (left, right)
        )
        pairs_df = routing.cosines_from(
            *short_vector_dfs, min_score, right.size.postings
        )
        long_pair_dfs = (
            cosines(*sides, broadcast=False)
            for sides in _split_long_vector_searches(left, right)
        )
        pairs_df = union_all([pairs_df, *long_pair_dfs])
    meets_threshold = quantize_score(F.col("score")) >= quantize_score(F.lit(threshold))
    return _drop_self_pairs(pairs_df.where(meets_threshold))


def nearest(left: SparseVectors, right: SparseVectors, k: int) -> DataFrame:
    """Return the ``k`` most similar right ids for each left id, as ``id, other_id, score, rank``.

    Two ids are scored by their most similar vectors. Scores are compared to nine decimal places.
    """
    # Fetch one extra candidate because the query id may match itself.
    num_candidates = k + 1
    if not _tiles_pay(left, right):
        short_vector_dfs = (
            side.rows.where(~_is_long_vector()) for side in (left, right)
        )
        long_result_dfs = [
            _search_without_routing(*sides, num_candidates)
            for sides in _split_long_vector_searches(left, right)
        ]
        return routing.nearest(
            *short_vector_dfs, k, right.size.postings, known=long_result_dfs
        )
    return top_k_distinct_neighbors(
        unpack_results(
            _search_tiles(left, right, POSITIVE_SCORE_FLOOR, num_candidates)
        ),
        k,
    )


def _summed_lists(
    left: SparseVectors,
    right: SparseVectors,
    pair_filter: PairFilter,
    together: bool,
    broadcast: bool,
) -> DataFrame:
    """Accumulate cosine scores over inverted lists and return packed results; see ``cosines``."""
    entries = F.inline(F.arrays_zip("terms", l2_normalize(F.col("weights")))).alias(
        "term", "weight"
    )
    left_df, right_df = (
        side.rows.select("id", "vector_no", entries) for side in (left, right)
    )
    right_df = prefix_other_columns(right_df, shared=["term"])
    # Each side's matches are counted against the whole corpus, so the smaller side bounds the join.
    max_matches = min(left.size.matches, right.size.matches + left.size.postings)
    num_tasks = task_count(left_df.sparkSession, max_matches / MATCHES_PER_TASK)
    partition_key = "id" if together else "vector_no"
    if use_broadcast := broadcast and right.size.postings <= MAX_BROADCAST_POSTINGS:
        partitioned_df = left_df.repartition(
            num_tasks, partition_key
        ).sortWithinPartitions("id", "vector_no")
        # Spark optimizes away a sort below a join unless a nondeterministic step separates them.
        partitioned_df = partitioned_df.where(F.spark_partition_id() >= 0)
        joined_df = partitioned_df.join(
            F.broadcast(_build_inverted_lists(right_df, ["term"])), "term"
        )
        input_df = joined_df.select(*POSTING_COLUMNS, *INVERTED_LIST_COLUMNS)
    else:
        task_id = F.pmod(F.hash(partition_key), F.lit(num_tasks))
        input_df = _colocate_lists_and_postings(
            left_df.withColumn("task", task_id), right_df, num_tasks
        )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return accumulate_scores(
            batches if use_broadcast else attach_inverted_lists(batches), pair_filter
        )

    return input_df.mapInArrow(score_partition, PACKED_RESULT_SCHEMA)


def _build_inverted_lists(postings_df: DataFrame, keys: list[str]) -> DataFrame:
    lists_df = postings_df.groupBy(keys).agg(
        F.collect_list(F.struct(*INVERTED_LIST_COLUMNS)).alias("list")
    )
    return lists_df.select(
        *keys, *(F.col("list")[name].alias(name) for name in INVERTED_LIST_COLUMNS)
    )


def _colocate_lists_and_postings(
    own: DataFrame, other: DataFrame, num_tasks: int
) -> DataFrame:
    """Partition by ``task``, sorting the inverted lists a task needs before its ``own`` postings."""
    tiles = tile_by_key(
        own.select("task", "term").distinct(), other, ["term"], TILE_ROWS // 4
    )
    lists_df = tiles.left.join(
        _build_inverted_lists(tiles.right, tiles.keys), tiles.keys
    )
    combined_df = union_all(
        [own, lists_df.select("task", "term", *INVERTED_LIST_COLUMNS)]
    )
    return combined_df.repartitionById(num_tasks, "task").sortWithinPartitions(
        "id", "vector_no", "term"
    )


def _is_long_vector() -> Column:
    return F.size("weights") > MAX_ROUTED_TERMS


def _split_long_vector_searches(
    left: SparseVectors, right: SparseVectors
) -> list[tuple[SparseVectors, SparseVectors]]:
    """Return the (left, right) subsets that cover all pairs involving a long vector.

    These are too small a share of the search to justify broadcasting the whole index.
    """
    if not left.size.long_vectors and not right.size.long_vectors:
        return []
    is_long = _is_long_vector()
    return [(left.where(is_long), right), (left.where(~is_long), right.where(is_long))]


def _search_without_routing(
    left: SparseVectors, right: SparseVectors, wanted: int
) -> DataFrame:
    """Return packed results from a tiled search, or from a join if low term overlap favors it."""
    num_matches = min(left.size.matches, right.size.matches)
    if left.size.vectors * right.size.vectors < CELLS_PER_MATCH * num_matches:
        return _search_tiles(left, right, POSITIVE_SCORE_FLOOR, wanted)
    return as_packed_results(cosines(left, right, wanted=wanted, broadcast=False))


def _tiles_pay(left: SparseVectors, right: SparseVectors) -> bool:
    routed_terms = max(left.size.routed_terms, right.size.routed_terms)
    long_matches = left.size.long_matches + right.size.long_matches
    term_search_cost = (
        CELLS_PER_ROUTED_TERM * routed_terms + CELLS_PER_MATCH * long_matches
    )
    return left.size.vectors * right.size.vectors <= term_search_cost


def _search_tiles(
    left: SparseVectors,
    right: SparseVectors,
    min_score: float,
    wanted: int | None = None,
) -> DataFrame:
    queries_df = as_queries(left.rows.select(*routing.SHIPPED), min_score, wanted)
    targets_df = right.rows.select(*routing.SHIPPED)
    tile_rows = TILE_ROWS
    if wanted is not None:
        targets_df = limit_duplicates(
            targets_df, [F.xxhash64("terms", "weights")], wanted
        )
        tile_rows = TOP_LIST_TILE_ROWS
    avg_terms = (
        max(side.size.postings // (side.size.vectors or 1) for side in (left, right))
        + 1
    )
    batch_rows = TILE_POSTINGS // avg_terms + 1
    task_rows = TILES_PER_SIDE * batch_rows
    tile_rows = min(tile_rows, task_rows)
    tiles_per_task = min(task_rows // tile_rows, TILES_PER_TASK)
    row_counts = left.size.vectors, right.size.vectors
    tiles = tile_cross_join(
        queries_df, targets_df, row_counts, tile_rows, tiles_per_task
    )
    return search(
        tiles, metrics.sparse_cosines, near_ties=True, rows_at_once=batch_rows
    )


def _drop_self_pairs(pairs_df: DataFrame) -> DataFrame:
    return pairs_df.where(F.col("id") != F.col("other_id"))
