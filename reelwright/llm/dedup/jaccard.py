"""Near-duplicate detection by an exact Jaccard join on word shingles, with count-vector R-trees.

1. One scan reduces each document to a count vector and a digest. Identical sets are deduplicated.
2. Prefix filtering: similar sets share one of their rarest shingles (Chaudhuri, Ganti and Kaushik
   2006). Sets that share such a shingle form a neighborhood keyed by their smallest id, the hub.
   This distributes the work across the cluster, so no tree has to hold the whole corpus.
3. Within each neighborhood, an R-tree over the vectors prunes most pairs.
4. Text is fetched only for documents in a candidate pair, and those pairs are verified.

Neighborhoods are split into cells of bounded size. A tile is the unit of work: one cell joined with
itself or with another cell.

``find_similar_sets`` returns every similar pair. ``find_near_duplicate_groups`` needs only the
connected components, so it skips pairs that are already connected and each task emits only a
spanning forest. It first joins within each cell, which connects most of a large near-duplicate
group. Only documents outside a neighborhood's largest component are then compared across cells.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reelwright.llm.arrays import (
    KeyIndex,
    list_array,
    lengths_to_offsets,
    run_offsets,
    iter_row_slices,
    struct_array,
)
from reelwright.llm.dedup.rtree import meets_jaccard_threshold, find_candidate_pairs
from reelwright.llm.dedup.shingles import TOKEN_BITS, ShingleSets
from reelwright.llm.tables import (
    with_kernel_columns,
    approx_most_frequent_rows,
    deduplicate_by_key,
    checkpoint_rows,
    rebatch_by_key,
)
from reelwright.llm.texts import iter_chunk_slices
from reelwright.operators.components import find_connected_components
from reelwright.operators.sizing import task_count
from reelwright.operators.skew import join_aggregate

# Number of most frequent shingles to broadcast so that they sort last. The ordering does not affect
# the result, but a good one keeps boilerplate from making unrelated documents candidates.
MAX_COMMON_SHINGLES = 500_000
# Target documents per cell. A cell holds fewer if their total size exceeds SHINGLES_PER_CELL.
DOCUMENTS_PER_CELL = 256
SHINGLES_PER_CELL = 500_000
# One in this many documents is replicated to a second cell to connect a group across cells.
BRIDGE_RATE = 8

_PROFILE_SCHEMA = """
    size bigint, digest binary, counts binary,
    recurring array<struct<shingle: bigint, documents: bigint>>"""
_PAIR_SCHEMA = "set_id bigint, other_set_id bigint, n_shared bigint, similarity double"

_Verifier = Callable[[pa.RecordBatch, Fraction, int], pa.RecordBatch]


class SimilarityJoinResult(NamedTuple):
    """Result of the similarity join. Each shingle set is identified by its smallest document id.

    ``pairs`` has ``set_id, other_set_id, n_shared, similarity``, one row per similar pair of
    distinct sets, smaller id first. ``membership`` has ``doc_id, n_shingles, set_id, n_links`` for
    every document, where ``n_links`` counts similar documents, including those with the same set.
    """

    pairs: DataFrame
    membership: DataFrame


def find_near_duplicate_groups(
    documents: DataFrame, threshold: float = 0.8, words_per_shingle: int = 5
) -> DataFrame:
    """Group near-duplicate ``doc_id, text`` rows, returning ``doc_id, n_shingles, component_id``.

    Two documents share an edge if the Jaccard similarity of their shingle sets is at least
    ``threshold``. ``component_id`` is the smallest id in the connected component. Words are split
    on spaces, tabs and line breaks, and ASCII letters are lowercased. A text with too few words is
    a single shingle; a null or blank text has no shingles and matches nothing. Texts are never
    truncated. Rows with a null id are dropped, rows that share an id count as one document, and
    other columns are ignored.
    """
    join = _Join.of(documents, threshold, words_per_shingle)
    members = checkpoint_rows(join.neighborhoods())
    edges = join.forest(_build_intra_cell_tiles(members))
    labels = _label_components(edges)
    multi_cell_members = members.where("cells > 1")
    if multi_cell_members.count():
        cross_cell_edges = join.forest(
            _build_cross_cell_tiles(multi_cell_members, labels)
        )
        if cross_cell_edges.count():
            labels = _label_components(edges.union(cross_cell_edges))
    groups = join.distinct_sets.join(labels.toDF("set_id", "label"), "set_id", "left")
    return join.profiles.join(groups, "digest", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("label", "set_id", "doc_id").alias("component_id"),
    )


def find_similar_sets(
    documents: DataFrame, threshold: float = 0.8, words_per_shingle: int = 5
) -> SimilarityJoinResult:
    """Return every similar pair of shingle sets with its exact Jaccard similarity.

    Uses the same matching rules as ``find_near_duplicate_groups``. Documents with identical sets
    are not expanded into pairs, and a document without words gets its own set id. The number of
    pairs is quadratic in a group's distinct sets, so they are computed in tiles of two bounded
    cells each.
    """
    join = _Join.of(documents, threshold, words_per_shingle)
    assigned_cell = F.pmod(F.xxhash64("hub", "doc_id"), "cells")
    members = checkpoint_rows(join.neighborhoods()).withColumn("label", F.col("doc_id"))
    tiles = _replicate_to_tiles(members, assigned_cell, F.col("cells"))
    pairs = checkpoint_rows(
        join.verified(tiles, _verify_all_pairs, _PAIR_SCHEMA).distinct()
    )

    sets = join.distinct_sets
    neighbor_counts = (
        pairs.select("set_id", "other_set_id")
        .union(pairs.select("other_set_id", "set_id"))
        .join(
            sets.select(F.col("set_id").alias("other_set_id"), "copies"), "other_set_id"
        )
        .groupBy("set_id")
        .agg(F.sum("copies").alias("partners"))
    )
    membership = join.profiles.join(
        sets.join(neighbor_counts, "set_id", "left"), "digest", "left"
    ).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("set_id", "doc_id").alias("set_id"),
        (F.zeroifnull(F.col("copies") - 1) + F.zeroifnull("partners")).alias("n_links"),
    )
    return SimilarityJoinResult(pairs, membership)


@dataclass(frozen=True)
class _Join:
    """The similarity join stages that read document text."""

    texts: DataFrame
    threshold: Fraction
    words_per_shingle: int

    @classmethod
    def of(
        cls, documents: DataFrame, threshold: float, words_per_shingle: int
    ) -> "_Join":
        """Validate the parameters and create a join with the threshold as an exact fraction."""
        if not 0 < threshold <= 1 or words_per_shingle < 1:
            raise ValueError(
                "threshold must be above 0 and at most 1, and a shingle needs a word"
            )
        texts = deduplicate_by_key(documents.select("doc_id", "text"), "doc_id")
        return cls(
            texts, Fraction(threshold).limit_denominator(10**6), words_per_shingle
        )

    @cached_property
    def profiles(self) -> DataFrame:
        """The size, digest and count vector of each document's shingle set.

        The last row of each chunk also lists the shingles found in more than one of its documents.
        """
        width = self.words_per_shingle

        def compute_profiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.StructArray]:
            for sets in _iter_shingle_sets(batches, width):
                shingles, doc_counts = np.unique(
                    sets.hashes.view(np.int64), return_counts=True
                )
                recurring = struct_array(shingle=shingles, documents=doc_counts).filter(
                    doc_counts > 1
                )
                offsets = np.append(np.zeros_like(sets.sizes), len(recurring))
                yield struct_array(
                    size=sets.sizes,
                    digest=sets.digests(),
                    counts=sets.count_vectors(),
                    recurring=list_array(offsets, recurring),
                )

        return checkpoint_rows(
            with_kernel_columns(
                self.texts, compute_profiles, _PROFILE_SCHEMA, text=F.col("text")
            ).drop("text")
        )

    @cached_property
    def distinct_sets(self) -> DataFrame:
        """One ``digest, set_id, copies`` row per distinct non-empty shingle set."""
        by_digest = self.profiles.where("size > 0").groupBy("digest")
        return checkpoint_rows(
            by_digest.agg(F.min("doc_id").alias("set_id"), F.count("*").alias("copies"))
        )

    def neighborhoods(self) -> DataFrame:
        """Return ``hub, doc_id, size, reach, cells`` such that any two similar sets share a hub.

        ``reach`` counts a set's shingles starting at the first token that maps to the hub. It is an
        upper bound on the overlap with any set whose first shared token maps to that hub.
        """
        tokens = F.posexplode("prefix").alias("place", "token")
        # Common tokens are known to be shared. Salt them to avoid skew in the window functions,
        # and compute their hubs by aggregation instead.
        is_common = F.col("token") >= 1 << TOKEN_BITS
        token_window = Window.partitionBy("token", "salt")
        shared_tokens = checkpoint_rows(
            self._prefixes()
            .select("doc_id", "size", tokens)
            .withColumn("salt", F.when(is_common, F.col("doc_id")))
            # Repartition first to keep the windows' intermediate columns out of the shuffle.
            .repartition("token", "salt")
            .withColumn("promising", is_common | self._has_partner(token_window))
            .where("promising")
            .withColumn("hub", F.when(~is_common, F.min("doc_id").over(token_window)))
            .groupBy(
                F.when(is_common, F.col("token")).alias("token"),
                "hub",
                "doc_id",
                "size",
            )
            .agg(F.min("place").alias("place"))
            .join(self.distinct_sets.select(F.col("set_id").alias("doc_id")), "doc_id")
        )
        common_tokens = shared_tokens.where("token IS NOT NULL").drop("hub")
        hubs = common_tokens.groupBy("token").agg(F.min("doc_id").alias("hub"))
        members = (
            shared_tokens.where("hub IS NOT NULL")
            .unionByName(join_aggregate(common_tokens, hubs, "token"))
            .groupBy("hub", "doc_id", "size")
            .agg((F.col("size") - F.min("place")).alias("reach"))
        )
        cell_counts = members.groupBy("hub").agg(
            F.ceil(F.sum(_cell_load_fraction())).alias("cells")
        )
        return join_aggregate(members, cell_counts, "hub")

    def forest(self, tiles: DataFrame) -> DataFrame:
        """Return the edges ``a, b`` of a spanning forest of the similar pairs in each tile."""
        return checkpoint_rows(
            self.verified(tiles, _verify_unconnected_pairs, "a bigint, b bigint")
        )

    def verified(self, tiles: DataFrame, verifier: _Verifier, schema: str) -> DataFrame:
        """Apply ``verifier`` to the documents that have a candidate pair within their tile."""
        threshold = self.threshold
        width = self.words_per_shingle

        def filter_candidates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for points in rebatch_by_key(batches, "tile"):
                is_candidate = np.zeros(points.num_rows, bool)
                is_candidate[find_candidate_pairs(points, threshold)] = True
                yield points.filter(is_candidate)

        def verify_candidates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for points in rebatch_by_key(batches, "tile"):
                tile_offsets = run_offsets(points["tile"].to_numpy())
                for chunk in iter_row_slices(
                    lengths_to_offsets(points["size"].to_numpy())[tile_offsets],
                    SHINGLES_PER_CELL,
                ):
                    yield verifier(
                        points[tile_offsets[chunk.start] : tile_offsets[chunk.stop]],
                        threshold,
                        width,
                    )

        points = tiles.join(self.profiles.select("doc_id", "counts"), "doc_id")
        candidates = checkpoint_rows(
            _partition_by_tile(points).mapInArrow(filter_candidates, points.schema)
        )
        return _partition_by_tile(candidates.join(self.texts, "doc_id")).mapInArrow(
            verify_candidates, schema
        )

    def _has_partner(self, token_window: WindowSpec) -> Column:
        """Check whether this token could be the first one shared by two similar sets.

        This is positional filtering (Xiao, Wang, Lin and Yu 2008): the number of tokens remaining
        from this position bounds the size of a similar set, which prunes most chance matches.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        size = F.col("size")
        size_window = token_window.orderBy("size", "doc_id")
        scaled_max_size = (size - F.col("place")) * (
            denominator + numerator
        ) - size * numerator
        preceding_window = size_window.rowsBetween(Window.unboundedPreceding, -1)
        has_smaller_candidate = size * numerator <= F.max(scaled_max_size).over(
            preceding_window
        )
        return has_smaller_candidate | (
            F.lead(size).over(size_window) * numerator <= scaled_max_size
        )

    def _prefixes(self) -> DataFrame:
        threshold = self.threshold
        width = self.words_per_shingle
        shingle_counts = checkpoint_rows(
            self.profiles.select(F.inline("recurring"))
            .groupBy("shingle")
            .agg(F.sum("documents").alias("documents"))
            .where("documents > 2")
        )
        most_frequent = approx_most_frequent_rows(
            shingle_counts, "shingle", "documents", MAX_COMMON_SHINGLES
        ).toArrow()
        common_shingles = most_frequent["shingle"].to_numpy().view(np.uint64)
        log_frequencies = np.append(
            np.log2(most_frequent["documents"].to_numpy()), 0
        ).astype(np.int64)

        def compute_prefixes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.StructArray]:
            index = KeyIndex(common_shingles)
            for sets in _iter_shingle_sets(batches, width):
                prefix = list_array(*sets.prefixes(threshold, index, log_frequencies))
                yield struct_array(size=sets.sizes, prefix=prefix)

        schema = "size bigint, prefix array<bigint>"
        return with_kernel_columns(
            self.texts, compute_prefixes, schema, text=F.col("text")
        ).drop("text")


def _cell_load_fraction() -> Column:
    """Return the fraction of a cell's capacity that a set uses."""
    return F.greatest(
        F.lit(1 / DOCUMENTS_PER_CELL),
        F.least(F.col("size") / SHINGLES_PER_CELL, F.lit(0.5)),
    )


def _build_intra_cell_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per cell. Most neighborhoods need no further comparisons."""
    primary_hash, secondary_hash, sample_hash = (
        F.xxhash64("hub", "doc_id", F.lit(seed)) for seed in range(3)
    )
    bridge_hash = F.when(
        F.pmod(sample_hash, BRIDGE_RATE) == 0, secondary_hash
    ).otherwise(primary_hash)
    cells = F.array_distinct(
        F.array(F.pmod(primary_hash, "cells"), F.pmod(bridge_hash, "cells"))
    )
    return members.withColumn("cell", F.explode(cells)).select(
        F.xxhash64("hub", "cell").alias("tile"),
        "doc_id",
        "size",
        "reach",
        F.col("doc_id").alias("label"),
        F.col("doc_id").alias("side"),
    )


def _build_cross_cell_tiles(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Build tiles comparing each member outside the largest component with its whole neighborhood.

    These members are assigned to the neighborhood's first ``stray_cells`` cells.
    """
    labeled_members = members.drop("cells").join(labels, "doc_id", "left")
    labeled_members = labeled_members.withColumn("label", F.coalesce("label", "doc_id"))
    minor_cells_agg = F.ceil(F.sum("share") - F.max("share"))
    cell_layout = checkpoint_rows(
        labeled_members.groupBy("hub", "label")
        .agg(F.sum(_cell_load_fraction()).alias("share"))
        .groupBy("hub")
        .agg(
            F.max_by("label", "share").alias("largest"),
            minor_cells_agg.alias("stray_cells"),
            F.ceil(F.max("share")).alias("main_cells"),
        )
        .where("stray_cells > 0")
    )
    in_minor_component = F.col("label") != F.col("largest")
    member_hash = F.xxhash64("hub", "doc_id")
    n_minor_cells = F.col("stray_cells")
    assigned_cell = F.when(
        in_minor_component, F.pmod(member_hash, n_minor_cells)
    ).otherwise(n_minor_cells + F.pmod(member_hash, "main_cells"))
    n_target_cells = n_minor_cells + F.when(
        in_minor_component, F.col("main_cells")
    ).otherwise(0)
    return _replicate_to_tiles(
        labeled_members.join(cell_layout, "hub"), assigned_cell, n_target_cells
    )


def _replicate_to_tiles(
    members: DataFrame, assigned_cell: Column, n_target_cells: Column
) -> DataFrame:
    """Replicate each member to the tiles pairing its cell with the first ``n_target_cells`` cells."""
    cell, other_cell = F.col("cell"), F.col("other")
    return (
        members.withColumn("cell", assigned_cell)
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_target_cells - 1)))
        .select(
            F.xxhash64(
                "hub", F.least(cell, other_cell), F.greatest(cell, other_cell)
            ).alias("tile"),
            "doc_id",
            "size",
            "reach",
            "label",
            F.when(cell == other_cell, F.col("doc_id")).otherwise(cell).alias("side"),
        )
    )


def _label_components(edges: DataFrame) -> DataFrame:
    """Return ``doc_id, label`` for documents in ``edges``, labeled by their component's minimum id."""
    components = find_connected_components(
        edges.select(F.explode(F.array("a", "b")).alias("id")), edges
    )
    return checkpoint_rows(
        components.select(F.col("id").alias("doc_id"), F.col("group_id").alias("label"))
    )


def _partition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition(task_count(df.sparkSession), "tile").sortWithinPartitions(
        "tile"
    )


def _iter_shingle_sets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[ShingleSets]:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            yield ShingleSets.of(batch["text"][chunk], width)


def _verify_all_pairs(
    points: pa.RecordBatch, threshold: Fraction, width: int
) -> pa.RecordBatch:
    """Return all candidate pairs whose exact Jaccard similarity meets ``threshold``."""
    sets = ShingleSets.of(points["text"], width)
    pairs = find_candidate_pairs(points, threshold)
    overlap = np.fromiter(map(sets.overlap, *pairs), np.int64)
    total_size = sets.sizes[pairs].sum(axis=0)
    set_ids, other_set_ids = np.sort(points["doc_id"].to_numpy()[pairs], axis=0)
    similarity = overlap / (total_size - overlap)
    columns = {
        "set_id": set_ids,
        "other_set_id": other_set_ids,
        "n_shared": overlap,
        "similarity": similarity,
    }
    return pa.record_batch(columns).filter(
        meets_jaccard_threshold(overlap, total_size, threshold)
    )


def _verify_unconnected_pairs(
    points: pa.RecordBatch, threshold: Fraction, width: int
) -> pa.RecordBatch:
    """Verify candidate pairs, skipping those already in the same connected component."""
    sets = ShingleSets.of(points["text"], width)
    sizes = sets.sizes
    labels = points["label"].to_numpy().copy()
    pairs = find_candidate_pairs(points, threshold)
    edges = []
    for batch in np.array_split(
        pairs, pairs.shape[1] // DOCUMENTS_PER_CELL + 1, axis=1
    ):
        for a, b in batch[:, labels[batch[0]] != labels[batch[1]]].T.tolist():
            if labels[a] == labels[b]:
                continue
            if meets_jaccard_threshold(
                sets.overlap(a, b), sizes[a] + sizes[b], threshold
            ):
                labels[labels == labels[b]] = labels[a]
                edges.append((a, b))
    a, b = points["doc_id"].to_numpy()[np.array(edges, np.int64).reshape(-1, 2).T]
    return pa.record_batch({"a": a, "b": b})
