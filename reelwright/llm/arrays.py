"""NumPy helpers for ragged arrays in Arrow's layout: flat values plus row offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# SplitMix64 constants (Steele, Lea and Flood 2014).
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each row, returning 0 for empty rows."""
    non_empty = offsets[1:] > offsets[:-1]
    sums = np.zeros(len(non_empty), values.dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def hash_ranges(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int, lane: int = 0
) -> np.ndarray:
    """Compute a polynomial rolling hash for each short range of pre-hashed ``values``.

    Lanes 0 and 1 produce independent hashes.
    """
    base = int(MIX_MULTIPLIERS[lane])
    powers, inverse_powers = (
        np.full(len(values), factor, np.uint64).cumprod()
        for factor in (base, pow(base, -1, 2**64))
    )
    prefix_sums = np.append(np.uint64(0), (values * powers).cumsum())
    return mix64(
        (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverse_powers[starts]
    )


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal keys."""
    mask = np.zeros(len(keys[0]), bool)
    mask[:1] = True
    for key in keys:
        mask[1:] |= key[1:] != key[:-1]
    return mask


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal keys."""
    return np.append(np.flatnonzero(run_start_mask(*keys)), len(keys[0]))


def iter_row_slices(offsets: np.ndarray, max_values: int) -> Iterator[slice]:
    """Yield row slices of at most ``max_values`` values; an oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_values, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from row offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return the row offsets into ``lists.flatten()``, treating null lists as empty."""
    return lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Build an Arrow binary array of each row's bytes, without copying contiguous values."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


class KeyIndex:
    """Hash index for vectorized lookups in a fixed set of distinct unsigned 64-bit keys."""

    _CROWDED = -2

    def __init__(self, keys: np.ndarray) -> None:
        bits = min(len(keys).bit_length() + 4, 23)
        self._shift = 64 - bits
        self._keys = keys
        self._order = np.argsort(keys)
        self._sorted = keys[self._order]
        slots, first_indices, counts = np.unique(
            self._slots(keys), return_index=True, return_counts=True
        )
        self._table = np.full(1 << bits, -1, np.int32)
        self._table[slots] = np.where(counts == 1, first_indices, self._CROWDED)

    def find(self, query_keys: np.ndarray) -> np.ndarray:
        """Return the position of each query key in the indexed keys, or -1 if not found."""
        indices = self._table[self._slots(query_keys)]
        if not len(self._keys):
            return indices
        collisions = np.flatnonzero(indices == self._CROWDED)
        indices[collisions] = self._order.take(
            np.searchsorted(self._sorted, query_keys[collisions]), mode="clip"
        )
        return np.where(self._keys.take(indices) == query_keys, indices, -1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * GOLDEN_GAMMA) >> self._shift).view(np.int64)
