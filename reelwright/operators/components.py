"""Connected components for graphs of any size and topology.

Each task first reduces its local edges to a spanning forest (Lattanzi, Moseley, Suri and
Vassilvitskii 2011). While too many edges remain, each node is contracted into the node with the
minimum hash among itself and its neighbors, which shrinks any graph by a constant factor
(Boegeholz, Brand and Todor 2020). Paths of any length therefore take a logarithmic number of
passes, and high-degree nodes are handled by partial aggregation.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.operators.skew import join_aggregate
from reelwright.sources.workspace import materialize

# Once at most this many edges remain (16 MB), a single task merges the forests.
MAX_SINGLE_TASK_EDGES = 1_000_000
_EDGE_SCHEMA = "a bigint, b bigint"


def find_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``id, group_id, group_size`` for each distinct ``id`` in ``nodes``.

    ``group_id`` is the minimum ID in the component. ``edges`` has two columns of node IDs, in any
    order, and may contain duplicates.
    """
    forests = (
        edges.toDF("a", "b").dropna().mapInArrow(_build_forest_per_batch, _EDGE_SCHEMA)
    )
    labels = _label_components(materialize(forests), pass_no=0)
    components = labels.groupBy("label").agg(
        F.min("id").alias("least"), F.count("*").alias("size")
    )
    return (
        nodes.select("id")
        .distinct()
        .join(join_aggregate(labels, components, "label"), "id", "left")
        .select(
            "id",
            F.coalesce("least", "id").alias("group_id"),
            F.coalesce("size", F.lit(1)).alias("group_size"),
        )
    )


def _label_components(edges: DataFrame, pass_no: int) -> DataFrame:
    """Return ``id, label`` for each node in ``edges``; the label is a node in its component."""
    if edges.count() <= MAX_SINGLE_TASK_EDGES:
        return materialize(
            edges.groupBy().applyInArrow(_find_roots, _EDGE_SCHEMA).toDF("id", "label")
        )
    a_hash, b_hash = (F.xxhash64(F.lit(pass_no), endpoint) for endpoint in ("a", "b"))
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("id"),
        F.when(a_hash < b_hash, F.col("a")).otherwise(F.col("b")).alias("parent"),
        F.least(a_hash, b_hash).alias("priority"),
    )
    parents = materialize(
        candidates.groupBy("id").agg(F.min_by("parent", "priority").alias("parent"))
    )
    parent_cols = "a_parent", "b_parent"
    contracted_edges = (
        edges.join(parents.toDF("a", "a_parent"), "a")
        .join(parents.toDF("b", "b_parent"), "b")
        .select(F.least(*parent_cols).alias("a"), F.greatest(*parent_cols).alias("b"))
        .where(F.col("a") != F.col("b"))
        .distinct()
    )
    parent_labels = _label_components(materialize(contracted_edges), pass_no + 1).toDF(
        "parent", "label"
    )
    node_labels = parents.join(parent_labels, "parent", "left")
    return materialize(
        node_labels.select("id", F.coalesce("label", "parent").alias("label"))
    )


def _build_forest_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for edges in batches:
        roots = _find_roots(pa.table(edges))
        yield from roots.filter(
            roots["a"].to_numpy() != roots["b"].to_numpy()
        ).to_batches()


def _find_roots(edges: pa.Table) -> pa.Table:
    """Return an edge from each node to the minimum node in its component, using union-find."""
    ids, endpoints = np.unique(
        [edges["a"].to_numpy(), edges["b"].to_numpy()], return_inverse=True
    )
    endpoints = endpoints.reshape(2, edges.num_rows)
    root = np.arange(len(ids))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.table({"a": ids, "b": ids[root]})
