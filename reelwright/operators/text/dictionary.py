"""Vectorized dictionary matching over a batch of texts with NumPy. Runs in Python workers.

The trie is traversed from every position of every text at once, one character per step. The
tokenization methods return one row per token: its ``text_no``, followed by the columns of its
dictionary entry. For unknown tokens, all entry columns except ``word`` are null.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Sentinel appended to each text. It is outside the Unicode range, so no match can span two texts.
END_OF_TEXT = 0x110000
_ALPHABET_SIZE = END_OF_TEXT + 1
_NO_ENTRY = -1
_ALPHANUMERIC = [code for code in range(128) if chr(code).isalnum()]


class Dictionary(NamedTuple):
    """Dictionary ``entries`` indexed by a trie. ``edges[i]`` leads to node ``i + 1``; 0 is the root."""

    entries: pa.Table
    edges: pd.Index
    entry_of_node: np.ndarray
    has_edges: np.ndarray

    @classmethod
    def of(cls, entries: pa.Table) -> Dictionary:
        """Build a trie over the ``word`` column of ``entries``."""
        edge_to_node, terminal_nodes = {}, []
        for word in entries["word"].to_pylist():
            node = 0
            for character in word:
                node = edge_to_node.setdefault(
                    node * _ALPHABET_SIZE + ord(character), len(edge_to_node) + 1
                )
            terminal_nodes.append(node)
        entry_of_node = np.full(len(edge_to_node) + 1, _NO_ENTRY)
        entry_of_node[terminal_nodes] = np.arange(len(terminal_nodes))
        edges = pd.Index(list(edge_to_node), dtype="int64")
        has_edges = (
            np.bincount(edges // _ALPHABET_SIZE, minlength=len(edge_to_node) + 1) > 0
        )
        return cls(entries.combine_chunks(), edges, entry_of_node, has_edges)

    def all_matches(self, texts: list[str]) -> pa.Table:
        """Return all dictionary matches, including overlapping ones, ordered by start position."""
        joined, codes, matches = self.match_spans(texts)
        return self._tokens(
            joined, codes, *matches[:, np.argsort(matches[0], kind="stable")]
        )

    def match_spans(self, texts: list[str]) -> tuple[str, np.ndarray, np.ndarray]:
        """Return the joined text, its code points, and each match's start, stop and entry index."""
        joined, codes = _concatenate(texts)
        return (
            joined,
            codes,
            np.hstack([*map(np.stack, self._matches_by_length(codes))]),
        )

    def longest_cut(self, texts: list[str]) -> pa.Table:
        """Segment by forward maximum matching, falling back to single characters."""
        joined, codes = _concatenate(texts)
        stop_at = np.arange(1, len(codes) + 1)
        entry_at = np.full(len(codes), _NO_ENTRY)
        for starts, stops, entry_ids in self._matches_by_length(codes):
            stop_at[starts], entry_at[starts] = stops, entry_ids
        path = _trace_path(stop_at)
        return self._tokens(joined, codes, path, stop_at[path], entry_at[path])

    def likeliest_cut(
        self, texts: list[str], log_total: float, whole_runs: bool
    ) -> pa.Table:
        """Segment by maximizing the unigram log-likelihood, the sum of ``log_freq - log_total``.

        An unknown token has frequency 1. It is a single character or, with ``whole_runs``, the
        rest of an ASCII alphanumeric run.
        """
        joined, codes = _concatenate(texts)
        positions = np.arange(len(codes))
        unknown_ids = np.full(len(codes), _NO_ENTRY)
        unknown_layer = (
            positions,
            _find_run_ends(codes) if whole_runs else positions + 1,
            unknown_ids,
        )
        layers = [unknown_layer, *self._matches_by_length(codes)]
        stops, entry_ids = (
            np.concatenate([layer[n] for layer in layers]) for n in (1, 2)
        )
        log_probs = (
            np.append(self.entries["log_freq"].to_numpy(), 0.0) - log_total
        ).take(entry_ids)
        path, selected = _find_best_segmentation(
            [starts for starts, *_ in layers], stops, log_probs
        )
        return self._tokens(
            joined, codes, path, stops.take(selected), entry_ids.take(selected)
        )

    def _matches_by_length(self, codes: np.ndarray) -> list[tuple[np.ndarray, ...]]:
        """Return the starts, stops and entry indices of matches, grouped by ascending length."""
        matches = []
        starts = np.arange(len(codes))
        edges = codes
        while len(starts):
            length = len(matches) + 1
            nodes = self.edges.get_indexer(edges)
            active = np.flatnonzero(nodes >= 0)
            starts = starts.take(active)
            nodes = nodes.take(active) + 1
            stops = starts + length
            entry_ids = self.entry_of_node.take(nodes)
            terminal = np.flatnonzero(entry_ids != _NO_ENTRY)
            matches.append(
                (starts.take(terminal), stops.take(terminal), entry_ids.take(terminal))
            )
            non_leaf = np.flatnonzero(self.has_edges.take(nodes))
            starts = starts.take(non_leaf)
            edges = nodes.take(non_leaf) * _ALPHABET_SIZE + codes[length:].take(starts)
        return matches

    def _tokens(
        self,
        joined: str,
        codes: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
        entry_ids: np.ndarray,
    ) -> pa.Table:
        is_sentinel = codes == END_OF_TEXT
        token_indices = np.flatnonzero(~is_sentinel[starts])
        starts = starts[token_indices]
        stops = stops[token_indices]
        entry_ids = entry_ids[token_indices]
        is_unknown = entry_ids == _NO_ENTRY
        tokens = self.entries.take(pa.array(entry_ids, mask=is_unknown))
        spans = zip(starts[is_unknown].tolist(), stops[is_unknown].tolist())
        unknown_words = pa.array(
            [joined[start:stop] for start, stop in spans], tokens["word"].type
        )
        words = pc.replace_with_mask(
            tokens["word"], pa.array(is_unknown), unknown_words
        )
        columns = dict(zip(tokens.column_names, tokens.columns), word=words)
        return pa.table({"text_no": np.cumsum(is_sentinel)[starts], **columns})


def _concatenate(texts: list[str]) -> tuple[str, np.ndarray]:
    """Return the joined texts and their code points, with a sentinel position after each text."""
    joined = " ".join(texts) + " "
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.int64)
    codes[np.cumsum([len(text) + 1 for text in texts]) - 1] = END_OF_TEXT
    return joined, codes


def _find_run_ends(codes: np.ndarray) -> np.ndarray:
    """Return the end of each position's ASCII alphanumeric run, or the next position if none."""
    ends = np.arange(1, len(codes) + 1)
    alnum_positions = np.flatnonzero(codes < 128)
    alnum_positions = alnum_positions[np.isin(codes[alnum_positions], _ALPHANUMERIC)]
    last_in_run = np.flatnonzero(np.diff(alnum_positions, append=-1) != 1)
    ends[alnum_positions] = np.repeat(
        alnum_positions[last_in_run] + 1, np.diff(last_in_run, prepend=-1)
    )
    return ends


def _find_best_segmentation(
    layers: list[np.ndarray], stops: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token starts and candidate indices of the highest-scoring segmentation.

    Each of the ``layers`` holds candidate starts, at most one per position, and the first covers
    every position. Ties go to later candidates. Positions that no candidate crosses split the texts
    into independent segments, which are all solved at once by backward dynamic programming.
    """
    num_positions = offset = len(layers[0])
    selected = np.arange(num_positions)
    prev_candidate = np.empty(len(stops), np.int64)
    for starts in layers[1:]:
        prev_candidate[offset : offset + len(starts)] = selected.take(starts)
        selected[starts] = np.arange(offset, offset := offset + len(starts))
    is_boundary = _mark_uncrossed_positions(
        np.maximum(stops[:num_positions], stops.take(selected))
    )
    boundaries = np.flatnonzero(is_boundary)
    suffix_scores = np.zeros(num_positions + 1)
    positions = boundaries[1:] - 1
    while len(positions):
        candidates = selected.take(positions)
        best_scores = scores.take(candidates) + suffix_scores.take(
            stops.take(candidates)
        )
        pending = np.flatnonzero(candidates >= num_positions)
        candidates = candidates.take(pending)
        while len(pending):
            candidates = prev_candidate.take(candidates)
            totals = scores.take(candidates) + suffix_scores.take(
                stops.take(candidates)
            )
            improved = np.flatnonzero(totals > best_scores.take(pending))
            best_scores[pending[improved]], selected[positions[pending[improved]]] = (
                totals[improved],
                candidates[improved],
            )
            remaining = np.flatnonzero(candidates >= num_positions)
            pending = pending.take(remaining)
            candidates = candidates.take(remaining)
        interior = np.flatnonzero(~is_boundary.take(positions))
        positions = positions.take(interior)
        suffix_scores[positions] = best_scores.take(interior)
        positions -= 1
    positions = boundaries[:-1]
    while len(positions):
        positions = stops.take(selected.take(positions))
        positions = positions[~is_boundary.take(positions)]
        is_boundary[positions] = True
    path = np.flatnonzero(is_boundary[:-1])
    return path, selected.take(path)


def _trace_path(stop_at: np.ndarray) -> np.ndarray:
    """Return the positions visited by following ``stop_at`` from position 0.

    A position that no jump crosses is always visited. The rest are found from those by pointer
    doubling.
    """
    visited = _mark_uncrossed_positions(stop_at)
    jumps = np.append(stop_at, len(stop_at))
    while not visited[reached := jumps[np.flatnonzero(visited)]].all():
        visited[reached] = True
        jumps = jumps[jumps]
    return np.flatnonzero(visited[:-1])


def _mark_uncrossed_positions(stop_at: np.ndarray) -> np.ndarray:
    """Return a mask of the positions, including the end, that no earlier span crosses."""
    return np.r_[True, np.maximum.accumulate(stop_at) <= np.arange(1, len(stop_at) + 1)]
