"""Joint word segmentation and part-of-speech (POS) tagging of text batches. Runs in Python workers.

The lattice contains every dictionary match and every short span that could be an unknown word.
Viterbi decoding selects the words and their tags jointly, for all sentences at once.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelwright.operators.text.dictionary import END_OF_TEXT, Dictionary

MAX_UNKNOWN_LENGTH = 4
SENTENCE_TERMINATORS = "。！？\n"
# In an unknown word, each Chinese character is its own symbol. These three symbols represent a run
# of Latin letters, a run of digits, and any other character.
LETTERS, DIGITS, OTHER = "a", "0", "?"
_FIRST_HAN, _LAST_HAN = 0x4E00, 0x9FA5
# Sized so that a batch's scores for all tag pairs fit in the CPU cache.
MAX_POSITIONS_PER_BATCH = 256
# Up to this many runs, a single reduceat call is cheaper than one call per row offset.
_RUN_COUNT_THRESHOLD = 48


class PosModel(NamedTuple):
    """POS model log probabilities, with one column per tag.

    ``transitions`` has one row per previous tag and a final row for the start of a sentence.
    An unknown word is scored by its ``lengths`` row and by the ``spelling`` rows of its first and
    subsequent ``symbols``. The last entry in ``symbols`` is the fallback for unlisted symbols.
    """

    classes: list[str]
    transitions: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray
    spelling: np.ndarray

    def cut(self, dictionary: Dictionary, texts: list[str]) -> list[pa.Array]:
        """Return the tokens and POS tags of each text. Dictionary entries supply ``emissions``."""
        joined, codes, (starts, stops, entry_ids) = dictionary.match_spans(texts)
        entry_emissions = (
            dictionary.entries["emissions"].combine_chunks().flatten().to_numpy()
        )
        known_words = (
            starts,
            stops,
            entry_emissions.reshape(-1, len(self.classes))[entry_ids],
        )
        starts, stops, emissions = map(
            np.concatenate, zip(known_words, *self._unknown_words(codes))
        )
        is_sentence_start = _mark_sentence_starts(codes, starts, stops)
        selected, tag_ids = self._best_path(starts, stops, emissions, is_sentence_start)
        is_sentinel = codes[starts[selected]] == END_OF_TEXT
        offsets = np.append(
            0, np.flatnonzero(is_sentinel) - np.arange(len(texts))
        ).astype(np.int32)
        spans = zip(
            starts[selected[~is_sentinel]].tolist(),
            stops[selected[~is_sentinel]].tolist(),
        )
        words = pa.array([joined[start:stop] for start, stop in spans], pa.string())
        tags = pa.array(self.classes).take(tag_ids[~is_sentinel])
        return [pa.ListArray.from_arrays(offsets, values) for values in (words, tags)]

    def _unknown_words(self, codes: np.ndarray) -> list[tuple[np.ndarray, ...]]:
        is_han = (codes >= _FIRST_HAN) & (codes <= _LAST_HAN)
        is_letter = (codes | 0x20 >= ord("a")) & (codes | 0x20 <= ord("z"))
        is_digit = (codes >= ord("0")) & (codes <= ord("9"))
        symbol_codes = np.where(is_han, codes, ord(OTHER))
        symbol_codes[is_letter], symbol_codes[is_digit] = ord(LETTERS), ord(DIGITS)
        symbol_ids = np.searchsorted(self.symbols, symbol_codes)
        symbol_ids[self.symbols[symbol_ids] != symbol_codes] = -1
        continues_run = np.append(
            False, (is_letter | is_digit)[1:] & (symbol_codes[1:] == symbol_codes[:-1])
        )
        run_starts = np.append(np.flatnonzero(~continues_run), len(codes))
        starts = np.arange(len(codes))
        spelling_scores = self.spelling[0, symbol_ids]
        run_ends = np.repeat(run_starts[1:], np.diff(run_starts))
        candidates = [(starts, run_ends, spelling_scores + self.lengths[0])]
        starts = starts[is_han]
        spelling_scores = spelling_scores[is_han]
        for offset in range(1, MAX_UNKNOWN_LENGTH):
            can_extend = is_han[starts + offset]
            starts = starts[can_extend]
            spelling_scores = (
                spelling_scores[can_extend]
                + self.spelling[1, symbol_ids[starts + offset]]
            )
            candidates.append(
                (starts, starts + offset + 1, spelling_scores + self.lengths[offset])
            )
        return candidates

    def _best_path(
        self,
        starts: np.ndarray,
        stops: np.ndarray,
        emissions: np.ndarray,
        is_sentence_start: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate and tag indices on the Viterbi path, in text order."""
        sentence_bounds = np.flatnonzero(is_sentence_start)
        depths = (
            stops
            - sentence_bounds[np.searchsorted(sentence_bounds, starts, "right") - 1]
        )
        order = np.argsort(depths * len(is_sentence_start) + stops, kind="stable")
        # Candidates with the same end position form a contiguous run in this order.
        run_bounds = np.flatnonzero(np.diff(stops[order], prepend=-1, append=-1))
        run_heads = order[run_bounds[:-1]]
        run_sizes = np.diff(run_bounds)
        run_by_stop = np.zeros(len(is_sentence_start), np.int64)
        run_by_stop[stops[run_heads]] = np.arange(len(run_heads))
        # Best path scores, by position and tag, for a word starting there and a word ending there.
        start_scores = np.where(
            is_sentence_start[:, None], self.transitions[-1], -np.inf
        )
        end_scores = np.zeros_like(start_scores)
        for low, high in pairwise(_get_level_bounds(depths[run_heads])):
            candidates, ends = (
                order[run_bounds[low] : run_bounds[high]],
                stops[run_heads[low:high]],
            )
            scores = start_scores.take(starts[candidates], axis=0)
            scores += emissions.take(candidates, axis=0)
            end_scores[ends] = best_scores = _max_per_run(scores, run_sizes[low:high])
            is_interior = ~is_sentence_start[ends]
            next_scores = (
                np.ascontiguousarray(best_scores[is_interior].T)[:, None]
                + self.transitions[:-1, :, None]
            )
            start_scores[ends[is_interior]] = next_scores.max(axis=0).T

        def backtrack_step(ends: np.ndarray, tag_ids: np.ndarray) -> np.ndarray:
            runs = run_by_stop[ends]
            path_ids = np.repeat(np.arange(len(ends)), run_sizes[runs])
            offsets = run_sizes[runs].cumsum() - run_sizes[runs]
            candidates = order[
                np.arange(len(path_ids)) + (run_bounds[runs] - offsets)[path_ids]
            ]
            scores = (
                start_scores[starts[candidates], tag_ids[path_ids]]
                + emissions[candidates, tag_ids[path_ids]]
            )
            return np.maximum.reduceat(
                (scores == end_scores[ends, tag_ids][path_ids]) * candidates, offsets
            )

        path, ends = [], sentence_bounds[1:]
        tag_ids = end_scores[ends].argmax(axis=1)
        while len(ends):
            candidates = backtrack_step(ends, tag_ids)
            path.append((candidates, tag_ids))
            is_interior = ~is_sentence_start[starts[candidates]]
            ends = starts[candidates[is_interior]]
            tag_ids = (
                end_scores[ends] + self.transitions[:-1, tag_ids[is_interior]].T
            ).argmax(axis=1)
        candidates, tag_ids = map(np.concatenate, zip(*path))
        order = np.argsort(starts[candidates])
        return candidates[order], tag_ids[order]


def _get_level_bounds(depths: np.ndarray) -> list[int]:
    """Return bounds splitting sorted depths into same-depth batches of up to ``MAX_POSITIONS_PER_BATCH``."""
    level_offsets = np.arange(len(depths)) - np.searchsorted(depths, depths)
    return [
        *np.flatnonzero(level_offsets % MAX_POSITIONS_PER_BATCH == 0).tolist(),
        len(depths),
    ]


def _max_per_run(scores: np.ndarray, run_sizes: np.ndarray) -> np.ndarray:
    """Return the column-wise maximum of each consecutive run of rows."""
    first_rows = run_sizes.cumsum() - run_sizes
    if len(run_sizes) <= _RUN_COUNT_THRESHOLD:
        return np.maximum.reduceat(scores, first_rows)
    max_scores = scores.take(first_rows, axis=0)
    last_rows = first_rows + run_sizes - 1
    for offset in range(1, min(run_sizes.max(), 2 * MAX_UNKNOWN_LENGTH)):
        np.maximum(
            max_scores,
            scores.take(np.minimum(first_rows + offset, last_rows), axis=0),
            out=max_scores,
        )
    for run in np.flatnonzero(run_sizes > 2 * MAX_UNKNOWN_LENGTH):
        max_scores[run] = scores[first_rows[run] : last_rows[run] + 1].max(axis=0)
    return max_scores


def _mark_sentence_starts(
    codes: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return a mask of positions, including the end, after a sentence end no candidate crosses."""
    max_stops = np.zeros(len(codes), np.int64)
    np.maximum.at(max_stops, starts, stops)
    is_uncrossed = np.maximum.accumulate(max_stops) <= np.arange(1, len(codes) + 1)
    is_sentence_start = np.append(
        True,
        is_uncrossed & np.isin(codes, [*map(ord, SENTENCE_TERMINATORS), END_OF_TEXT]),
    )
    # Treat the end-of-text sentinel as its own sentence so it cannot affect the last word's tag.
    return is_sentence_start | np.append(codes == END_OF_TEXT, False)
