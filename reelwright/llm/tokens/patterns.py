"""Bin packing on a histogram of lengths.

Pieces of equal length are interchangeable, so the whole corpus reduces to one small instance: at
most ``capacity`` lengths with their counts. The solution is a list of patterns, each with the
number of sequences that use it. Time and space depend on the capacity, not on the number of pieces.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Mapping
from itertools import chain, islice, repeat
from typing import NamedTuple


class PackingPattern(NamedTuple):
    """The piece lengths packed into one sequence, and the number of sequences with that layout."""

    lengths: tuple[int, ...]
    sequences: int


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[PackingPattern], Counter[int]]:
    """Return patterns guaranteed to be in some optimal packing, and the remaining histogram.

    Implements the reduction of Martello and Toth (1990). A set of at most three pieces is fixed
    when it dominates every other feasible set containing its first piece. Removing pieces creates
    no new feasible sets, so the set is repeated as often as the remaining counts allow.
    """
    remaining, patterns = +Counter(histogram), []
    prev_pattern_count = None
    while prev_pattern_count != len(patterns):
        prev_pattern_count = len(patterns)
        for length in sorted(remaining, reverse=True):
            while remaining[length] and (
                lengths := _find_dominant_set(length, remaining, capacity)
            ):
                required = Counter(lengths)
                n_sequences = min(
                    remaining[size] // count for size, count in required.items()
                )
                remaining -= {
                    size: count * n_sequences for size, count in required.items()
                }
                patterns.append(PackingPattern(lengths, n_sequences))
    return patterns, remaining


def _find_dominant_set(
    length: int, remaining: Counter[int], capacity: int
) -> tuple[int, ...] | None:
    free_space = capacity - length
    # The checks below need at most three pieces of each length.
    copies = (
        repeat(size, min(remaining[size] - (size == length), 3))
        for size in remaining
        if size <= free_space
    )
    candidates = sorted(chain.from_iterable(copies))
    if not candidates:
        return (length,)
    largest = candidates[-1]
    if (
        largest == free_space
        or len(candidates) == 1
        or sum(candidates[:2]) > free_space
    ):
        return length, largest
    if len(candidates) > 2 and sum(candidates[:3]) <= free_space:
        return None
    pairs = [
        (larger, candidates[n_feasible - 1])
        for idx, larger in islice(enumerate(candidates), 1, None)
        if (n_feasible := bisect_right(candidates, free_space - larger, hi=idx))
    ]
    if all(larger + smaller <= largest for larger, smaller in pairs):
        return length, largest
    first, second = pairs[-1]
    if first == largest and all(b <= second or a + b <= first for a, b in pairs):
        return length, first, second
    return None


def pack_best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign each piece, longest first, to the fullest sequence with enough free space.

    A chosen sequence remains the best fit for that length until it runs out of space, so all
    sequences with the same pattern are filled in a single step.
    """
    by_free_space: list[list[PackingPattern]] = [[] for _ in range(capacity + 1)]
    by_free_space[capacity].append(PackingPattern((), sum(histogram.values())))
    for length, n_remaining in sorted(histogram.items(), reverse=True):
        free_space = length
        while n_remaining:
            while not by_free_space[free_space]:
                free_space += 1
            lengths, n_sequences = by_free_space[free_space].pop()
            n_slots = min(free_space // length, n_remaining)
            n_filled = min(n_sequences, n_remaining // n_slots)
            by_free_space[free_space - n_slots * length].append(
                PackingPattern(lengths + (length,) * n_slots, n_filled)
            )
            if n_filled < n_sequences:
                by_free_space[free_space].append(
                    PackingPattern(lengths, n_sequences - n_filled)
                )
            n_remaining -= n_slots * n_filled
    return list(chain.from_iterable(by_free_space[:capacity]))
