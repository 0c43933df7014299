"""An R-tree self-join over count vectors (based on Zhang, Li, Wang, Zhang and Xing 2017).

Within a hash bucket, two sets share at most the smaller of their two counts, so the sum of the
element-wise minima bounds their overlap. The same bound holds for the upper corners of two bounding
boxes, which prunes all pairs between two subtrees at once. The tree is bulk-loaded bottom-up with
sort-tile-recursive packing and traversed level by level, vectorized over all node pairs. Vectors of
large sets are folded to ``NUM_GROUPS`` buckets; their pairs are then rechecked on the full vectors.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelwright.llm.arrays import run_start_mask
from reelwright.llm.dedup.shingles import NUM_GROUPS, MAX_COUNT
from reelwright.llm.texts import Texts

FANOUT = 4
_SLAB_SIZE = FANOUT**2
_PAIR_BATCH_SIZE = 2048


class _Boxes(NamedTuple):
    """Bounding boxes of one tree level: maximum counts, and min/max bounds on the other axes."""

    counts: np.ndarray
    low: dict[str, np.ndarray]
    high: dict[str, np.ndarray]

    def parents(self) -> "_Boxes":
        starts = np.arange(0, len(self.counts), FANOUT)
        children = np.minimum(starts + np.arange(FANOUT)[:, None], len(self.counts) - 1)
        return _Boxes(
            self.counts[children].max(axis=0),
            {axis: values[children].min(axis=0) for axis, values in self.low.items()},
            {axis: values[children].max(axis=0) for axis, values in self.high.items()},
        )


def meets_jaccard_threshold(
    overlap: np.ndarray, total_size: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Check whether Jaccard similarity meets ``threshold``, given overlap and summed set sizes."""
    return (
        overlap * threshold.denominator >= (total_size - overlap) * threshold.numerator
    )


def find_candidate_pairs(points: pa.RecordBatch, threshold: Fraction) -> np.ndarray:
    """Return the distinct row index pairs that may meet ``threshold``, as a ``(2, n)`` array.

    ``points`` has ``counts``, ``size``, ``reach`` (an upper bound on overlap), ``tile``, ``label``
    and ``side``. Rows are paired only if they share a tile and differ in both label and side.
    """
    vectors = Texts.of(points["counts"])
    segments = vectors.data.reshape(-1, NUM_GROUPS)
    counts = np.add.reduceat(
        segments, vectors.offsets[:-1] // NUM_GROUPS, dtype=np.int32
    )
    counts = counts.clip(max=MAX_COUNT).astype(np.uint8)
    axes = {
        axis: points[axis].to_numpy()
        for axis in ("tile", "label", "side", "size", "reach")
    }
    # Treat the overflow from the one-byte counts as an extra bucket.
    axes["excess"] = axes["size"] - counts.sum(axis=1, dtype=np.int64)
    order = np.lexsort((axes["size"], axes["tile"]))
    slab_ids = run_start_mask(
        axes["tile"][order], np.arange(len(order)) // _SLAB_SIZE
    ).cumsum()
    order = order[np.lexsort((counts[order, : NUM_GROUPS // 2].sum(axis=1), slab_ids))]
    leaves = {axis: values[order] for axis, values in axes.items()}
    levels = [_Boxes(counts[order], leaves, leaves)]
    while len(levels[-1].counts) > FANOUT:
        levels.append(levels[-1].parents())

    pairs = np.zeros((2, 1), np.int64)
    for boxes in reversed(levels):
        batches = np.array_split(pairs, pairs.shape[1] // _PAIR_BATCH_SIZE + 1, axis=1)
        pairs = np.hstack(
            [_filter_child_pairs(batch, boxes, threshold) for batch in batches]
        )
    pairs, sizes = order[pairs], axes["size"]
    is_candidate = np.ones(pairs.shape[1], bool)
    for pair_index in np.flatnonzero(
        np.diff(vectors.offsets)[pairs].min(axis=0) > NUM_GROUPS
    ):
        rows = pairs[:, pair_index]
        overlap_bound = _refine_overlap_bound(vectors, rows, sizes[rows])
        is_candidate[pair_index] = meets_jaccard_threshold(
            overlap_bound, sizes[rows].sum(), threshold
        )
    return pairs[:, is_candidate]


def _refine_overlap_bound(vectors: Texts, rows: np.ndarray, sizes: np.ndarray) -> int:
    """Bound the overlap of two large sets by folding their vectors to the shorter one's length."""
    pair_vectors = [
        vectors.data[vectors.offsets[row] : vectors.offsets[row + 1]] for row in rows
    ]
    n_buckets = min(map(len, pair_vectors))
    counts = np.array(
        [
            vector.reshape(-1, n_buckets).sum(axis=0, dtype=np.int64)
            for vector in pair_vectors
        ]
    )
    counts = counts.clip(max=MAX_COUNT)
    return counts.min(axis=0).sum() + (sizes - counts.sum(axis=1)).min()


def _filter_child_pairs(
    parent_pairs: np.ndarray, boxes: _Boxes, threshold: Fraction
) -> np.ndarray:
    counts, low, high = boxes
    child_offsets = np.indices((FANOUT, FANOUT)).reshape(2, 1, -1)
    a, b = pairs = (parent_pairs[:, :, None] * FANOUT + child_offsets).reshape(2, -1)
    a, b = pairs = pairs[:, (a <= b) & (b < len(counts))]

    is_candidate = low["tile"][b] <= high["tile"][a]
    for axis in ("label", "side"):
        is_candidate &= (low[axis][a] != high[axis][b]) | (
            low[axis][b] != high[axis][a]
        )
    total_size = low["size"][a] + low["size"][b]
    is_candidate &= meets_jaccard_threshold(
        np.minimum(high["reach"][a], high["reach"][b]), total_size, threshold
    )
    a, b = pairs = pairs[:, is_candidate]

    overlap_bound = (
        np.minimum(counts[a], counts[b]).sum(axis=1, dtype=np.uint16).astype(np.int64)
    )
    overlap_bound += np.minimum(high["excess"][a], high["excess"][b])
    return pairs[
        :, meets_jaccard_threshold(overlap_bound, total_size[is_candidate], threshold)
    ]
