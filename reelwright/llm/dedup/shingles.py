"""Hashed word shingle sets and their compact summaries: digests, count vectors and prefixes."""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelwright.llm.arrays import (
    KeyIndex,
    binary_array,
    run_start_mask,
    hash_ranges,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
)
from reelwright.llm.texts import Texts

# A count vector has one byte per hash bucket. The bucket count starts at NUM_GROUPS and doubles
# until the average load is at most SHINGLES_PER_GROUP; fuller buckets would look alike in all sets.
NUM_GROUPS = 256
SHINGLES_PER_GROUP = 8
MAX_COUNT = 255
# A token packs a shingle's hash into this many low bits and its log frequency into the high bits.
TOKEN_BITS = 57


@dataclass(frozen=True)
class ShingleSets:
    """The sorted, distinct shingle hashes of each text in a batch."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, words_per_shingle: int) -> "ShingleSets":
        """Build shingle sets from ASCII-lowercased texts. A text with too few words is one shingle."""
        lowercased = Texts.of(pc.ascii_lower(texts))
        starts, lengths = lowercased.words()
        word_offsets = np.searchsorted(starts, lowercased.offsets)
        n_words = np.diff(word_offsets)
        width = np.minimum(n_words, words_per_shingle)
        n_shingles = np.where(n_words > 0, n_words - width + 1, 0)
        word_hashes = lowercased.hash_spans(starts, lengths)
        hashes = hash_ranges(
            word_hashes,
            concat_ranges(word_offsets[:-1], n_shingles),
            np.repeat(width, n_shingles),
        )
        offsets = lengths_to_offsets(n_shingles)
        _sort_rows(hashes, offsets)
        distinct_indices = np.flatnonzero(
            run_start_mask(hashes, offsets_to_row_indices(offsets))
        )
        return cls(hashes[distinct_indices], np.searchsorted(distinct_indices, offsets))

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)

    def digests(self) -> pa.Array:
        """Return a 16-byte digest per set. Identical sets have identical digests."""
        sums = [
            row_sums(hashes, self.offsets)
            for hashes in (self.hashes, mix64(self.hashes))
        ]
        return binary_array(
            2 * np.arange(len(self.offsets)), np.column_stack(sums).ravel()
        )

    def count_vectors(self) -> pa.Array:
        """Return each set's shingle count per hash bucket, capped at ``MAX_COUNT``.

        Adding the two halves of a vector gives the vector for half as many buckets.
        """
        doublings = np.ceil(
            np.log2((self.sizes / (NUM_GROUPS * SHINGLES_PER_GROUP)).clip(1))
        )
        n_buckets = NUM_GROUPS << doublings.astype(np.int64)
        offsets = lengths_to_offsets(n_buckets)
        row_indices = offsets_to_row_indices(self.offsets)
        bucket_indices = offsets[row_indices] + (
            self.hashes.view(np.int64) & (n_buckets - 1)[row_indices]
        )
        counts = np.bincount(bucket_indices, minlength=offsets[-1])
        return binary_array(offsets, counts.clip(max=MAX_COUNT).astype(np.uint8))

    def prefixes(
        self,
        threshold: Fraction,
        common_shingles: KeyIndex,
        log_frequencies: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets and tokens of each set's rarest shingles, for prefix filtering.

        Any similar set must share at least one of these tokens. ``log_frequencies`` ranks the
        ``common_shingles``; its last entry, 0, is the default for all other shingles.
        """
        tokens = log_frequencies[common_shingles.find(self.hashes)] << TOKEN_BITS
        tokens |= (self.hashes >> 64 - TOKEN_BITS).view(np.int64)
        _sort_rows(tokens, self.offsets)
        max_distance = 1 - threshold
        lengths = np.minimum(
            self.sizes * max_distance.numerator // max_distance.denominator + 1,
            self.sizes,
        )
        return (
            lengths_to_offsets(lengths),
            tokens[concat_ranges(self.offsets[:-1], lengths)],
        )

    def overlap(self, row_a: int, row_b: int) -> int:
        """Return the number of shingles shared by the sets at two row indices."""
        a, b = (
            self.hashes[self.offsets[row] : self.offsets[row + 1]]
            for row in (row_a, row_b)
        )
        return np.count_nonzero(a.take(a.searchsorted(b), mode="clip") == b)


def _sort_rows(values: np.ndarray, offsets: np.ndarray) -> None:
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
