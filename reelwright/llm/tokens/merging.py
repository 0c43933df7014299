"""Vectorized byte-pair encoding of text batches using contiguous rank arrays.

Each word is a row of symbols, with a parallel row holding the merge rank of each adjacent pair.
A merge step finds the lowest rank, merges that pair and recomputes the two neighboring ranks.
Words with the same number of symbols are processed together as one matrix. After each step they
are one symbol shorter and are batched with the words that started at that length.
"""

import heapq
import re
from itertools import pairwise

import numpy as np

from reelwright.llm.arrays import KeyIndex, binary_array, list_array
from reelwright.llm.characters import SPACE, CharacterClassCache
from reelwright.llm.texts import Texts
from reelwright.llm.tokens.vocabulary import Vocabulary

# Scanning is quadratic in word length, so longer words keep their ranks in a heap.
SHORT_WORD_BYTES = 256
# Suffixes that byte-level BPE splits into a separate word when they follow an apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_NO_MERGE = np.iinfo(np.int32).max


class Encoder:
    """Byte-level BPE encoder whose lookup tables are built per task from a vocabulary."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._classes = CharacterClassCache()
        left, right, self._merged = vocabulary.merges.T.copy()
        self._rules = KeyIndex(_encode_pair_keys(left, right))
        self._rank_of = {
            pair: rank for rank, pair in enumerate(zip(left.tolist(), right.tolist()))
        }
        byte_ids = vocabulary.byte_ids
        self._byte_ranks = self._ranks(np.repeat(byte_ids, 256), np.tile(byte_ids, 256))

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts, and each text's offset into them."""
        word_offsets = self._split(texts)
        words = binary_array(word_offsets, texts.data).dictionary_encode()
        unique_words = Texts.of(words.dictionary)
        # Each word's token IDs are stored starting at its byte offset.
        ids = np.full(len(unique_words.data), -1, np.int32)
        starts = unique_words.offsets[:-1]
        lengths = np.diff(unique_words.offsets)
        for token, token_id in self._vocabulary.special_ids.items():
            if (word_idx := words.dictionary.index(token).as_py()) >= 0:
                ids[starts[word_idx]], lengths[word_idx] = token_id, 0
        is_short = lengths <= SHORT_WORD_BYTES
        self._merge_short(unique_words.data, starts[is_short], lengths[is_short], ids)
        for start, length in zip(starts[~is_short], lengths[~is_short]):
            merged = self._merge_long(unique_words.data[start : start + length])
            ids[start : start + len(merged)] = merged
        valid_idx = np.flatnonzero(ids >= 0)
        word_tokens = list_array(
            np.searchsorted(valid_idx, unique_words.offsets), ids[valid_idx]
        )
        tokens = word_tokens.take(words.indices)
        offsets = tokens.offsets.to_numpy()[
            np.searchsorted(word_offsets, texts.offsets)
        ]
        return tokens.values.to_numpy(), offsets.astype(np.int64)

    def _split(self, texts: Texts) -> np.ndarray:
        """Pre-tokenize ``texts`` and return the word offsets. Merges never cross word boundaries.

        A word is a special token, a contraction, a whitespace run, or a run of another character
        class with an optional leading space. A whitespace run followed by other text is split
        before its last character.
        """
        data = texts.data
        classes = self._classes.of_bytes(texts.data)
        special_spans = self._special_spans(texts)
        is_hard_boundary = np.zeros(len(data) + 1, bool)
        is_hard_boundary[texts.offsets] = is_hard_boundary[special_spans.ravel()] = True
        is_boundary = is_hard_boundary.copy()
        is_space = classes == SPACE
        is_boundary[1:-1] |= classes[1:] != classes[:-1]
        last_space = np.flatnonzero(
            is_space[:-1] & ~is_space[1:] & ~is_hard_boundary[1:-1]
        )
        is_boundary[last_space + 1] = data[last_space] != ord(" ")
        while (is_continuation := data[last_space] >> 6 == 2).any():
            last_space -= is_continuation
        is_boundary[last_space] = True
        apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, byte in enumerate(suffix, 1):
                matches = matches[~is_hard_boundary[matches + offset]]
                matches = matches[data[matches + offset] == byte]
            is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = (
                False,
                True,
            )
        for start, end in special_spans:
            is_boundary[start + 1 : end] = False
        return np.flatnonzero(is_boundary)

    def _special_spans(self, texts: Texts) -> np.ndarray:
        spans = []
        if special_tokens := sorted(
            self._vocabulary.special_ids, key=len, reverse=True
        ):
            pattern = re.compile(b"|".join(map(re.escape, special_tokens)))
            for start, end in pairwise(texts.offsets.tolist()):
                spans += (
                    match.span()
                    for match in pattern.finditer(texts.data.data, start, end)
                )
        return np.array(spans, np.int64).reshape(-1, 2)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._rules.find(_encode_pair_keys(left, right))
        return np.where(ranks < 0, _NO_MERGE, ranks)

    def _merge_short(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, ids: np.ndarray
    ) -> None:
        active_starts = np.empty(0, np.int64)
        symbols = ranks = np.empty(0, np.int32)
        for width in range(lengths.max(initial=0), 0, -1):
            columns = np.arange(width)
            new_starts = starts[lengths == width]
            word_bytes = data[new_starts[:, None] + columns].astype(np.int64)
            initial_ranks = self._byte_ranks[
                word_bytes << 8 | np.roll(word_bytes, -1, axis=1)
            ]
            initial_ranks[:, -1] = _NO_MERGE
            active_starts = np.append(active_starts, new_starts)
            symbols = np.append(symbols, self._vocabulary.byte_ids[word_bytes])
            ranks = np.append(ranks, initial_ranks)

            merge_col = ranks.reshape(-1, width).argmin(axis=1)
            merge_idx = np.arange(len(active_starts)) * width + merge_col
            min_ranks = ranks[merge_idx]
            can_merge = min_ranks != _NO_MERGE
            ids[active_starts[~can_merge, None] + columns] = symbols.reshape(-1, width)[
                ~can_merge
            ]
            keep_mask = np.repeat(can_merge, width)
            keep_mask[merge_idx[can_merge] + 1] = False
            symbols = symbols.compress(keep_mask)
            ranks = ranks.compress(keep_mask)
            active_starts = active_starts[can_merge]
            merge_col = merge_col[can_merge]

            merge_idx = np.arange(len(active_starts)) * (width - 1) + merge_col
            symbols[merge_idx], ranks[merge_idx] = (
                self._merged[min_ranks[can_merge]],
                _NO_MERGE,
            )
            stale_idx = np.append(
                merge_idx[merge_col > 0] - 1, merge_idx[merge_col < width - 2]
            )
            ranks[stale_idx] = self._ranks(symbols[stale_idx], symbols[stale_idx + 1])

    def _merge_long(self, word: np.ndarray) -> list[int]:
        symbols = [*self._vocabulary.byte_ids[word].tolist(), None]
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(word) + 2))

        def get_rank(pos: int) -> int | None:
            return (
                self._rank_of.get((symbols[pos], symbols[next_pos[pos]]))
                if pos >= 0
                else None
            )

        heap = [
            (rank, pos)
            for pos in range(len(word))
            if (rank := get_rank(pos)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank != get_rank(pos):
                continue
            symbols[pos], symbols[next_pos[pos]] = int(self._merged[rank]), None
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for neighbor in (prev_pos[pos], pos):
                if (rank := get_rank(neighbor)) is not None:
                    heapq.heappush(heap, (rank, neighbor))
        return [symbol for symbol in symbols if symbol is not None]


def _encode_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.int64) << 32 | right).view(np.uint64)
