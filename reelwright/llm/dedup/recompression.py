"""Recompression (Jez 2015) of word sequences, used to give each window an anchor as a lookup key.

Each round replaces runs of one symbol, and then pairs of a "left" and a "right" symbol, with new
symbols. A symbol's ``name`` is a hash of what it replaces, and one bit of that hash determines its
side. Names are therefore consistent across tasks without shuffling a dictionary in each round.

Identical passages parse identically except near their boundaries. To track this, every symbol
stores its context: the range of words examined to create it. A symbol is interior to a window that
contains its context, and so appears at the same offset in every duplicate of that window. The
best-ranked interior symbol, the window's anchor, therefore depends only on the window's words.
"""

from typing import NamedTuple

import numpy as np

from reelwright.llm.arrays import GOLDEN_GAMMA, run_start_mask, mix64

ROUNDS = 5
# A symbol of this many words rarely recurs by chance, so a longer one is no better as an anchor.
MIN_ANCHOR_WORDS = 4
MAX_WINDOW = 1000
_NUMBER_BITS = 28
_NO_ANCHOR = np.iinfo(np.int64).max


class Symbols(NamedTuple):
    """Symbol hashes with their word spans and context ranges. End offsets are exclusive."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    context_start: np.ndarray
    context_end: np.ndarray

    def take(self, indices: np.ndarray) -> "Symbols":
        """Return the symbols at the given indices."""
        return Symbols(*(column.take(indices) for column in self))


def find_window_anchors(
    words: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor hash and a mask marking new anchor occurrences.

    ``words`` holds word hashes. Adjacent windows usually share an anchor. A window with no
    multi-word interior symbol, such as one inside a long run, is anchored at its first word.
    """
    symbols = recompress(words, window_size)
    span = np.minimum(symbols.end - symbols.start, MIN_ANCHOR_WORDS).astype(np.int64)
    # Among sufficiently long symbols, prefer the narrowest context, which fits the most windows.
    rank = (
        (MIN_ANCHOR_WORDS - span) * (MAX_WINDOW + 1)
        + symbols.context_end
        - symbols.context_start
    )
    rank = rank << 16 | (symbols.name >> 48).view(np.int64)
    rank = rank << _NUMBER_BITS | np.arange(len(rank))
    n_windows = len(words) - window_size + 1
    first_window = np.maximum(symbols.context_end - window_size, 0)
    last_window = np.minimum(symbols.context_start, n_windows - 1)
    best_rank = _min_over_covering_ranges(first_window, last_window, rank, n_windows)
    has_anchor = best_rank != _NO_ANCHOR
    anchor_hashes = words[:n_windows].copy()
    anchor_hashes[has_anchor] = symbols.name[
        best_rank[has_anchor] & ((1 << _NUMBER_BITS) - 1)
    ]
    return anchor_hashes, run_start_mask(best_rank) | ~has_anchor


def recompress(words: np.ndarray, window_size: int) -> Symbols:
    """Return the symbols from all rounds whose context fits within a window of ``words``."""
    # Pad both ends with a sentinel for the words beyond the input; no window contains it.
    padded_words = np.pad(words, 1)
    start = np.arange(-1, len(words) + 1, dtype=np.int32)
    level = Symbols(padded_words, start, start + 1, start, start + 1)
    created_symbols = []
    for round_no in range(ROUNDS):
        level, new_indices = _compress_runs(level, padded_words)
        created_symbols.append(level.take(new_indices))
        level, new_indices = _compress_pairs(level, round_no)
        created_symbols.append(level.take(new_indices))
    symbols = Symbols(*map(np.concatenate, zip(*created_symbols)))
    in_bounds = (symbols.context_start >= 0) & (symbols.context_end <= len(words))
    fits_window = symbols.context_end - symbols.context_start <= window_size
    return symbols.take(np.flatnonzero(in_bounds & fits_window))


def _compress_runs(
    level: Symbols, padded_words: np.ndarray
) -> tuple[Symbols, np.ndarray]:
    is_run_start = run_start_mask(level.name)
    run_starts = np.flatnonzero(is_run_start)
    repeat_indices = np.flatnonzero(~is_run_start)
    run_ends = np.append(run_starts[1:], len(is_run_start))
    runs = level.take(run_starts)
    new_indices = np.flatnonzero(run_ends - run_starts > 1)
    runs.name[new_indices] = mix64(
        runs.name[new_indices]
        + (run_ends[new_indices] - run_starts[new_indices]).view(np.uint64)
    )
    runs.end[new_indices] = level.end[run_ends[new_indices] - 1]

    def extend_context(run_indices: np.ndarray, symbol_indices: np.ndarray) -> None:
        np.minimum.at(
            runs.context_start,
            run_indices,
            level.context_start.take(symbol_indices, mode="clip"),
        )
        np.maximum.at(
            runs.context_end,
            run_indices,
            level.context_end.take(symbol_indices, mode="clip"),
        )

    def get_words(positions: np.ndarray) -> np.ndarray:
        return padded_words.take(positions + 1, mode="clip")

    extend_context(np.searchsorted(run_starts, repeat_indices) - 1, repeat_indices)
    # One adjacent word usually confirms a run boundary. Otherwise, include the neighboring
    # symbol's full context.
    np.minimum(runs.context_start, runs.start - 1, out=runs.context_start)
    np.maximum(runs.context_end, runs.end + 1, out=runs.context_end)
    ambiguous_runs = np.flatnonzero(
        get_words(runs.start - 1) == get_words(runs.end - 1)
    )
    extend_context(ambiguous_runs, run_starts[ambiguous_runs] - 1)
    ambiguous_runs = np.flatnonzero(get_words(runs.end) == get_words(runs.start))
    extend_context(ambiguous_runs, run_ends[ambiguous_runs])
    return runs, new_indices


def _compress_pairs(level: Symbols, round_no: int) -> tuple[Symbols, np.ndarray]:
    is_left = level.name & (1 << round_no) != 0
    is_pair_start = np.append(is_left[:-1] & ~is_left[1:], False)
    retained_indices = np.flatnonzero(~np.roll(is_pair_start, 1))
    # Paired or not, a left symbol depends on the next symbol and a right symbol on the previous one.
    neighbor_indices = (retained_indices + 2 * is_left[retained_indices] - 1).clip(
        0, len(is_left) - 1
    )
    pairs = level.take(retained_indices)
    new_indices = np.flatnonzero(is_pair_start[retained_indices])
    np.minimum(
        pairs.context_start,
        level.context_start[neighbor_indices],
        out=pairs.context_start,
    )
    np.maximum(
        pairs.context_end, level.context_end[neighbor_indices], out=pairs.context_end
    )
    pairs.name[new_indices] = mix64(
        pairs.name[new_indices] * GOLDEN_GAMMA
        + level.name[neighbor_indices[new_indices]]
    )
    pairs.end[new_indices] = level.end[neighbor_indices[new_indices]]
    return pairs, new_indices


def _min_over_covering_ranges(
    first: np.ndarray, last: np.ndarray, values: np.ndarray, size: int
) -> np.ndarray:
    """Return, for each position, the minimum value of the inclusive ranges that cover it.

    Uses a reverse sparse table: each range is written as two power-of-two blocks, and each block
    propagates its value down to its two halves.
    """
    min_values = np.full(size, _NO_ANCHOR)
    lengths = last - first + 1
    for power in reversed(range(int(lengths.max(initial=0)).bit_length())):
        block_size = 1 << power
        min_values[block_size:] = np.minimum(
            min_values[block_size:], min_values[:-block_size]
        )
        range_indices = np.flatnonzero(lengths >> power == 1)
        np.minimum.at(min_values, first[range_indices], values[range_indices])
        np.minimum.at(
            min_values, last[range_indices] + 1 - block_size, values[range_indices]
        )
    return min_values
