"""Approximate similarity search over the ``embeddings`` table.

The caller sets a target recall, and the number of cells to probe is calibrated on the data.
The index is built and probed regardless of input size, and all returned distances are exact.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.operators.similarity.cells import CellIndex
from reelwright.operators.similarity.dense import (
    nearest_by_distance,
    probes_for_neighbors,
    probes_for_pairs,
)
from reelwright.operators.similarity.projections import projection_buckets
from reelwright.plans.defaults import SEED, TOP_K
from reelwright.plans.vectors.exact import (
    DISTANCE_THRESHOLD,
    distance_pairs,
    item_vectors,
)
from reelwright.sources.inputs import Source
from reelwright.sources.warehouse import Warehouse


def vector_projection_buckets(
    spark: SparkSession,
    source: Source,
    *,
    bucket_length: float = 4.0,
    tables: int = 10,
    seed: int = SEED,
) -> DataFrame:
    """Assign each vector an LSH bucket per random projection; nearby vectors tend to collide.

    Returns ``vec_id, table_no, projection, bucket``. Projection directions depend only on the seed
    and the vector dimension, so vectors hashed later get comparable buckets.
    """
    buckets = projection_buckets(
        item_vectors(spark, source), bucket_length, tables, seed
    )
    return buckets.withColumnRenamed("id", "vec_id")


def vector_distance_pairs_approx(
    spark: SparkSession,
    source: Source,
    *,
    threshold: float = DISTANCE_THRESHOLD,
    recall: float = 0.97,
    seed: int = SEED,
) -> DataFrame:
    """Find vector pairs within a Euclidean distance threshold using approximate search.

    ``recall`` is the probability of finding a pair by querying one of its vectors; both are
    queried. Returns ``vec_id, compare_vec_id, euclidean_distance``, with each pair in both orders.
    """
    index = CellIndex.build(item_vectors(spark, source), seed, divided=True)
    return distance_pairs(index, threshold, probes_for_pairs(index, threshold, recall))


def save_vector_index(
    vectors: DataFrame, warehouse: Warehouse, k: int, recall: float, seed: int
) -> None:
    """Build and save an index of ``id, vector`` rows, tuned for the target ``recall`` at ``k``."""
    index = CellIndex.build(vectors, seed, divided=True)
    max_probes = F.lit(probes_for_neighbors(index, k, recall)).cast("int")
    pivots = index.pivot_table().withColumn("max_probes", max_probes)
    warehouse.replace("vector_index_cells", index.vectors)
    warehouse.replace("vector_index_pivots", pivots)


def query_vector_index(warehouse: Warehouse, k: int) -> DataFrame:
    """Return the approximate ``k`` nearest neighbors of each vector in the saved index."""
    pivots = warehouse.read("vector_index_pivots")
    index = CellIndex.restore(warehouse.read("vector_index_cells"), pivots)
    max_probes = pivots.first().max_probes if index.is_divided else None
    neighbors = nearest_by_distance(index, k, max_probes)
    return neighbors.toDF("vec_id", "compare_vec_id", "euclidean_distance", "rank")


def vector_nearest_neighbors_approx(
    spark: SparkSession,
    source: Source,
    *,
    k: int = TOP_K,
    recall: float = 0.85,
    seed: int = SEED,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Save an approximate nearest neighbor index and query it for every vector.

    Returns ``vec_id, compare_vec_id, euclidean_distance, rank``. ``recall`` is the target fraction
    of the true ``k`` nearest neighbors to retrieve.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    save_vector_index(item_vectors(spark, source), warehouse, k, recall, seed)
    return query_vector_index(warehouse, k)
