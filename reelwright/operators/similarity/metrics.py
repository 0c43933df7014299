"""NumPy metrics that score a tile's left rows against its right rows. Runs in Python workers.

A metric yields the tile's score matrix in blocks of bounded size. Higher scores are better, so
distances are negated. Dense vectors use the ``vector`` column, and sparse vectors use ``terms``
and ``weights``. A partial sparse vector also carries the ``norm`` of the full vector.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Approximate maximum number of values in a temporary array.
VALUES_PER_BLOCK = 1 << 20
# For terms in more than this fraction of a tile's rows, a dense product is cheaper than lookups.
DENSE_TERM_SHARE = 1 / 16
# Conservative bound on the relative error of a float64 matrix product.
_PRODUCT_ERROR = 1e-12
# Twice the relative error of a single rounding to float32.
_FLOAT32_EPSILON = float(np.finfo(np.float32).eps)
# Using float32 is worthwhile only if at most this fraction of the scores is ambiguous. This is
# checked up front by scoring one in every ``_SAMPLE_STRIDE`` queries.
_MAX_AMBIGUOUS_FRACTION = 1 / 256
_SAMPLE_STRIDE = 251


class ScoreBlock(NamedTuple):
    """Estimated scores between a block of ``left`` rows and the ``right`` rows.

    ``estimates`` are accurate to within ``error``, and ``floors`` holds each left row's minimum
    score on the same scale. ``measure`` computes exact scores for given row and column indices;
    if it is None, the estimates are already exact.
    """

    left: pa.Table
    right: pa.Table
    estimates: np.ndarray
    floors: np.ndarray
    error: float = 0.0
    measure: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None


Metric = Callable[[pa.Table, pa.Table], Iterator[ScoreBlock]]


def negative_distances(left: pa.Table, right: pa.Table) -> Iterator[ScoreBlock]:
    """Yield negated Euclidean distances. Identical vectors have a distance of exactly 0."""
    for queries, targets, a, b in _group_by_vector_length(left, right, unit=False):
        a_factors, b_factors, error = distance_factors(a, b)
        for block in iter_block_slices(np.full(len(a), len(b))):
            rescore = partial(
                _compute_exact_scores,
                lambda x, y: -np.linalg.norm(x - y, axis=1),
                a[block],
                b,
            )
            floors = -(_get_score_floors(queries[block]) ** 2)
            yield ScoreBlock(
                queries[block],
                targets,
                a_factors[block] @ b_factors.T,
                floors,
                error,
                rescore,
            )


def products(
    left: pa.Table, right: pa.Table, unit: bool = False
) -> Iterator[ScoreBlock]:
    """Yield dot products, optimized for searches that keep few results.

    With ``unit``, vectors are L2-normalized, and scores are estimated in float32 when that is
    precise enough to separate the top results.
    """
    for queries, targets, a, b in _group_by_vector_length(left, right, unit):
        error = _PRODUCT_ERROR * np.sqrt(
            _rowwise_dot(a, a).max() * _rowwise_dot(b, b).max()
        )
        # Account for rounding in both operands and in each step of the summation.
        float32_error = float(error) + (a.shape[1] + 2) * _FLOAT32_EPSILON
        b_cast = b
        if unit and _is_precision_sufficient(queries, a, b, float32_error):
            b_cast, error = b.astype(np.float32), float32_error
        for block in iter_block_slices(np.full(len(a), len(b))):
            rescore = partial(_compute_exact_scores, _rowwise_dot, a[block], b)
            a_cast, floors = (
                x.astype(b_cast.dtype)
                for x in (a[block], _get_score_floors(queries[block]))
            )
            yield ScoreBlock(
                queries[block], targets, a_cast @ b_cast.T, floors, error, rescore
            )


def cosines(left: pa.Table, right: pa.Table) -> Iterator[ScoreBlock]:
    """Yield cosine similarities, optimized for searches that keep few results."""
    return products(left, right, unit=True)


def exact_cosines(left: pa.Table, right: pa.Table) -> Iterator[ScoreBlock]:
    """Yield cosine similarities summed per pair, so both directions are bit-identical."""
    for queries, targets, a, b in _group_by_vector_length(left, right, unit=True):
        for block in iter_block_slices(np.full(len(a), len(b))):
            scores = np.einsum("ik,jk->ij", a[block], b)
            yield ScoreBlock(
                queries[block], targets, scores, _get_score_floors(queries[block])
            )


def upper_triangle_cosines(left: pa.Table, right: pa.Table) -> Iterator[ScoreBlock]:
    """Yield ``exact_cosines``, masked to targets whose id is greater than the query's."""
    for block in exact_cosines(left, right):
        is_upper = block.left["id"].to_numpy()[:, None] < block.right["id"].to_numpy()
        yield block._replace(estimates=np.where(is_upper, block.estimates, -np.inf))


def sparse_cosines(left: pa.Table, right: pa.Table) -> Iterator[ScoreBlock]:
    """Yield cosine similarities using an inverted index, and a dense product for frequent terms."""
    a, b = _entries(left, right)
    doc_fractions = np.minimum(
        a.doc_freqs / left.num_rows, b.doc_freqs / right.num_rows
    )
    is_dense = doc_fractions > DENSE_TERM_SHARE
    dense_a = a.matrix(left.num_rows, is_dense)
    dense_b = b.matrix(right.num_rows, is_dense)
    term_order = np.argsort(b.terms, kind="stable")
    posting_rows = b.rows[term_order]
    posting_weights = b.weights[term_order]
    list_ends = np.cumsum(b.doc_freqs)[a.terms]
    list_sizes = np.where(is_dense, 0, b.doc_freqs)[a.terms]

    for block in iter_block_slices(
        np.bincount(a.rows, list_sizes, left.num_rows) + right.num_rows
    ):
        scores = dense_a[block] @ dense_b.T
        entry_slice = slice(*np.searchsorted(a.rows, [block.start, block.stop]))
        sizes = list_sizes[entry_slice]
        posting_indices = np.arange(sizes.sum()) + np.repeat(
            list_ends[entry_slice] - np.cumsum(sizes), sizes
        )
        flat_indices = (
            np.repeat((a.rows[entry_slice] - block.start) * right.num_rows, sizes)
            + posting_rows[posting_indices]
        )
        np.add.at(
            scores.ravel(),
            flat_indices,
            np.repeat(a.weights[entry_slice], sizes) * posting_weights[posting_indices],
        )
        yield ScoreBlock(left[block], right, scores, _get_score_floors(left[block]))


def matrices_by_length(
    vectors: pa.Array, unit: bool = False
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Group vectors by length and return each group's row indices and float64 matrix."""
    lengths = vectors.value_lengths().to_numpy()
    groups = {}
    for length in np.unique(lengths).tolist():
        indices = np.flatnonzero(lengths == length)
        matrix = np.asarray(vectors.take(indices).flatten(), np.float64).reshape(
            -1, length
        )
        if unit:
            matrix = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        groups[length] = indices, matrix
    return groups


def distance_factors(
    a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Augment both matrices so that the dot products of their rows are negated squared distances.

    Also returns an error bound for those products.
    """
    a_sq_norms = _rowwise_dot(a, a)
    b_sq_norms = _rowwise_dot(b, b)
    a_factors = np.column_stack([2 * a, -a_sq_norms, -np.ones(len(a))])
    b_factors = np.column_stack([b, np.ones(len(b)), b_sq_norms])
    return a_factors, b_factors, _PRODUCT_ERROR * (a_sq_norms.max() + b_sq_norms.max())


def iter_block_slices(row_sizes: np.ndarray) -> Iterator[slice]:
    """Split rows into slices whose ``row_sizes`` sum to about ``VALUES_PER_BLOCK``."""
    starts = np.flatnonzero(
        np.diff(np.cumsum(row_sizes) // VALUES_PER_BLOCK, prepend=-1)
    )
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(row_sizes)]))


class _SparseEntries(NamedTuple):
    """Non-zero entries of one side's unit vectors in row order, with dictionary-encoded terms."""

    rows: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    doc_freqs: np.ndarray

    def matrix(self, num_rows: int, term_mask: np.ndarray) -> np.ndarray:
        """Build a dense matrix over the terms selected by ``term_mask``."""
        matrix = np.zeros((num_rows, term_mask.sum()))
        entry_mask = term_mask[self.terms]
        matrix[
            self.rows[entry_mask], np.cumsum(term_mask)[self.terms[entry_mask]] - 1
        ] = self.weights[entry_mask]
        return matrix


def _entries(left: pa.Table, right: pa.Table) -> Iterator[_SparseEntries]:
    terms = [side["terms"].combine_chunks().flatten() for side in (left, right)]
    encoded = pa.concat_arrays(terms).dictionary_encode()
    for side, term_ids in zip(
        (left, right), np.split(encoded.indices.to_numpy(), [len(terms[0])])
    ):
        weight_lists = side["weights"].combine_chunks()
        rows = weight_lists.value_parent_indices().to_numpy()
        weights = weight_lists.flatten().to_numpy()
        if "norm" in side.column_names:
            norms = side["norm"].to_numpy()
        else:
            norms = np.sqrt(np.bincount(rows, weights * weights))
        doc_freqs = np.bincount(term_ids, minlength=len(encoded.dictionary))
        yield _SparseEntries(rows, term_ids, weights / norms[rows], doc_freqs)


def _group_by_vector_length(
    left: pa.Table, right: pa.Table, unit: bool
) -> Iterator[tuple[pa.Table, pa.Table, np.ndarray, np.ndarray]]:
    """Yield the left and right rows and their matrices for each vector length on both sides."""
    left_groups, right_groups = (
        matrices_by_length(s["vector"].combine_chunks(), unit) for s in (left, right)
    )
    for length in left_groups.keys() & right_groups.keys():
        (left_rows, a), (right_rows, b) = left_groups[length], right_groups[length]
        yield left.take(left_rows), right.take(right_rows), a, b


def _is_precision_sufficient(
    queries: pa.Table, a: np.ndarray, b: np.ndarray, error: float
) -> bool:
    """Check that few sampled scores fall within the error margin of the top-k cutoff.

    Near-duplicate vectors produce many such scores.
    """
    if "wanted" not in queries.column_names:
        return False
    k = queries["wanted"].to_numpy().max()
    sorted_scores = np.sort(a[::_SAMPLE_STRIDE] @ b.T)[:, ::-1]
    is_ambiguous = sorted_scores[:, k:] >= sorted_scores[:, k - 1 : k] - 2 * error
    return is_ambiguous.sum() <= _MAX_AMBIGUOUS_FRACTION * sorted_scores.size


def _get_score_floors(queries: pa.Table) -> np.ndarray:
    return queries["floor"].to_numpy()


def _compute_exact_scores(
    score: Callable, a: np.ndarray, b: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(rows))
    for block in iter_block_slices(np.full(len(rows), a.shape[1])):
        scores[block] = score(a[rows[block]], b[columns[block]])
    return scores


def _rowwise_dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", a, b)
