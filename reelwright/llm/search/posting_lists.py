"""Approximate maximum inner product search over balanced posting lists (Chen et al. 2021).

Each vector is assigned to its nearest centroid and replicated to others that are almost as close,
so that vectors near a cluster boundary are not missed. A query searches the centroid graph and
probes the lists whose distance is within a ratio of the nearest one's. That ratio is calibrated
against an exact search for a sample of the queries, to reach the target recall on the given data.

Adding one dimension reduces maximum inner product to minimum distance (Bachrach et al. 2014).
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.llm.arrays import list_array, lengths_to_offsets, struct_array
from reelwright.llm.search.centroids import CentroidGraph, nearest
from reelwright.llm.search.scoring import (
    BLOCK_ROWS,
    HITS_SCHEMA,
    best_of_block,
    find_exact_neighbors,
    matrix,
    merge_hits,
)
from reelwright.llm.tables import (
    with_kernel_columns,
    deduplicate_by_key,
    sample_rows,
    checkpoint_rows,
)
from reelwright.operators.sizing import ensure_min_partitions
from reelwright.operators.skew import tile_by_key

# Capped because the centroids are serialized with each task. Lists that grow long as a result are
# read in blocks.
MAX_LISTS = 8192
SAMPLES_PER_LIST = 64
CALIBRATION_QUERIES = 400
_EPSILON = 1e-9


@dataclass(frozen=True)
class Router:
    """The state each task needs to route vectors and queries to posting lists."""

    graph: CentroidGraph
    max_norm: float
    max_replicas: int
    replica_ratio: float

    def lists_of(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest lists and a mask of those it is assigned to."""
        augmented = _augment_to_unit_norm(vectors, self.max_norm)
        lists, distances = nearest(augmented, self.graph.points, self.max_replicas)
        return lists, distances <= self.replica_ratio * distances[:, :1]

    def candidates(
        self, queries: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate lists from a graph search, and their distance ratios to the nearest."""
        augmented = _augment_to_unit_norm(
            queries, np.linalg.norm(queries, axis=1, keepdims=True)
        )
        lists, distances = self.graph.search(augmented, width)
        return lists, (distances + _EPSILON) / (distances[:, :1] + _EPSILON)


@dataclass(frozen=True)
class PostingIndex:
    """An index of ``vec_id, embedding, lists`` rows. ``residents`` counts vectors by primary list."""

    router: Router
    vectors: DataFrame
    residents: np.ndarray


@dataclass(frozen=True)
class PruningParams:
    """The graph search beam width, the maximum distance ratio to probe, and the measured recall."""

    width: int
    ratio: float
    sampled_recall: float | None = None


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return the ``vec_id, embedding`` rows that are valid for search, deduplicated by id.

    Drops rows with a null id, and vectors that are null or zero, contain a null or non-finite
    component, or do not have the most common dimension.
    """
    vectors = deduplicate_by_key(embeddings.select("vec_id", "embedding"), "vec_id")
    vectors = vectors.where((_squared_norm() > 0) & (_squared_norm() < math.inf))
    length_counts = vectors.groupBy(F.size("embedding").alias("length")).count()
    most_common = length_counts.orderBy(F.desc("count"), "length").first()
    return (
        vectors.where(F.size("embedding") == most_common.length)
        if most_common
        else vectors
    )


def build_index(
    vectors: DataFrame,
    max_replicas: int = 4,
    replica_ratio: float = 1.1,
    max_sample_values: int = 8_000_000,
) -> PostingIndex:
    """Index ``n`` vectors into about ``2 * sqrt(n)`` posting lists.

    ``vectors`` must be a non-empty result of ``filter_valid_vectors``. The centroids are fitted on
    a sample, selected by id hash, with at most ``max_sample_values`` vector components in total.
    """
    count, dimension, max_sq_norm = vectors.agg(
        F.count("*"), F.max(F.size("embedding")), F.max(_squared_norm())
    ).first()
    n_lists = min(math.ceil(2 * math.sqrt(count)), MAX_LISTS)
    sample_size = min(
        SAMPLES_PER_LIST * n_lists, max(1, max_sample_values // dimension)
    )
    sample = sample_rows(vectors, "vec_id", sample_size).toArrow()
    graph = CentroidGraph.fit(
        _augment_to_unit_norm(matrix(sample), math.sqrt(max_sq_norm)), n_lists
    )
    router = Router(graph, math.sqrt(max_sq_norm), max_replicas, replica_ratio)
    assigned = checkpoint_rows(_assign_lists(vectors, router.lists_of))
    primary_counts = np.zeros(len(graph.points), int)
    for list_id, size in assigned.groupBy(F.col("lists")[0]).count().collect():
        primary_counts[list_id] = size
    return PostingIndex(router, assigned, primary_counts)


def calibrate_pruning(
    index: PostingIndex, queries: DataFrame, k: int, recall: float
) -> PruningParams:
    """Find the tightest pruning parameters that reach the target ``recall`` on sampled queries.

    They are tuned on one half of the sample, and ``sampled_recall`` is measured on the other.
    """
    n_lists = len(index.residents)
    sample = (
        sample_rows(queries, "vec_id", CALIBRATION_QUERIES).toArrow().sort_by("vec_id")
    )
    if sample.num_rows < 2 or index.residents.sum() < 2:
        return PruningParams(n_lists, math.inf, 1.0)
    exact_hits = find_exact_neighbors(index.vectors.drop("lists"), sample, k).select(
        "query_id", "vec_id"
    )
    ground_truth = index.vectors.join(
        F.broadcast(checkpoint_rows(exact_hits)), "vec_id"
    ).toArrow()
    query_idx = np.searchsorted(
        sample["vec_id"].to_numpy(), ground_truth["query_id"].to_numpy()
    )
    hit_lists, is_assigned = index.router.lists_of(matrix(ground_truth))
    is_tuning, width = query_idx % 2 == 0, k + 1
    while True:
        lists, ratios = index.router.candidates(matrix(sample), width)
        ratio_matrix = np.full((sample.num_rows, n_lists), np.inf)
        ratios[_required_lists(index.residents, lists, k)] = 0
        np.put_along_axis(ratio_matrix, lists, ratios, axis=1)
        min_ratios = np.where(
            is_assigned, ratio_matrix[query_idx[:, None], hit_lists], np.inf
        ).min(axis=1)
        if (
            width >= n_lists
            or np.isfinite(min_ratios[is_tuning]).mean() >= (1 + recall) / 2
        ):
            ratio = float(np.quantile(min_ratios[is_tuning], recall, method="higher"))
            return PruningParams(
                width, ratio, float((min_ratios[~is_tuning] <= ratio).mean())
            )
        width *= 2


def search(
    index: PostingIndex, queries: DataFrame, k: int, pruning: PruningParams
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for the approximate top ``k`` hits of each query.

    ``queries`` must come from ``filter_valid_vectors``. Each list is scored against its queries in
    blocks of bounded size, however long it is and however many queries probe it.
    """
    router = index.router
    primary_counts = index.residents

    def select_lists(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lists, ratios = router.candidates(vectors, max(pruning.width, k + 1))
        return lists, (ratios <= pruning.ratio) | _required_lists(
            primary_counts, lists, k
        )

    probes, postings = (
        df.select("vec_id", "embedding", F.explode("lists").alias("list"))
        for df in (
            checkpoint_rows(
                _assign_lists(ensure_min_partitions(queries), select_lists)
            ),
            index.vectors,
        )
    )
    blocks = tile_by_key(probes, postings, ["list"], BLOCK_ROWS)
    return merge_hits(blocks.apply(partial(best_of_block, k=k), HITS_SCHEMA), k)


def find_nearest_neighbors(
    embeddings: DataFrame, is_query: Column, k: int = 20, recall: float = 0.96
) -> DataFrame:
    """Index ``vec_id, embedding`` and find the neighbors of the rows matching ``is_query``.

    Returns ``query_id, rank, vec_id, score, sampled_recall``. A query never matches itself, and
    matches all other vectors if there are at most ``k``. The score is the exact inner product in
    double precision, with ties broken by smaller id. Only rows that pass ``filter_valid_vectors``
    are used; if there are none, the result is empty. Other columns are ignored.
    """
    vectors = filter_valid_vectors(embeddings)
    if vectors.isEmpty():
        empty_hits = merge_hits(
            embeddings.sparkSession.createDataFrame([], HITS_SCHEMA), k
        )
        return empty_hits.withColumn("sampled_recall", F.lit(1.0))
    index = build_index(vectors)
    queries = index.vectors.where(is_query).drop("lists")
    pruning = calibrate_pruning(index, queries, k, recall)
    hits = search(index, queries, k, pruning)
    return hits.withColumn("sampled_recall", F.lit(pruning.sampled_recall))


def _squared_norm() -> Column:
    components = F.col("embedding").cast("array<double>")
    return F.aggregate(components, F.lit(0.0), lambda acc, x: acc + x * x)


def _augment_to_unit_norm(vectors: np.ndarray, norm: np.ndarray | float) -> np.ndarray:
    """Divide by ``norm`` and append a component that gives each vector unit norm."""
    scaled = vectors / norm
    return np.column_stack([scaled, np.sqrt((1 - (scaled**2).sum(axis=1)).clip(0))])


def _required_lists(
    primary_counts: np.ndarray, lists: np.ndarray, k: int
) -> np.ndarray:
    """Return a mask of the leading lists needed to guarantee ``k`` vectors besides the query."""
    return primary_counts[lists].cumsum(axis=1) - primary_counts[lists] <= k


def _assign_lists(
    df: DataFrame, select_lists: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
) -> DataFrame:
    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructArray]:
        for batch in batches:
            for block in pa.table(batch).to_batches(BLOCK_ROWS):
                lists, mask = select_lists(matrix(pa.table(block)))
                yield struct_array(
                    lists=list_array(lengths_to_offsets(mask.sum(axis=1)), lists[mask])
                )

    return with_kernel_columns(
        df, kernel, "lists array<bigint>", embedding=F.col("embedding")
    )
