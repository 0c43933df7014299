"""A minimal perfect hash function (Limasset, Rizk, Chikhi and Peterlongo 2017).

Keys are hashed into a bit array. Keys without a collision set their bit, and colliding keys are
rehashed into a smaller array at the next level. A key's slot is its bit's rank, the number of set
bits before it. This takes about 3.3 bits per key and maps ``n`` keys to slots 0 to ``n - 1``.
"""

from dataclasses import dataclass

import numpy as np

from reelwright.llm.arrays import mix64, lengths_to_offsets

BITS_PER_KEY_AND_LEVEL = 2


@dataclass(frozen=True)
class PerfectHash:
    """A perfect hash stored as concatenated per-level bit arrays. Keys are rows of uint64 values."""

    bits: np.ndarray
    level_offsets: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the hash function for ``keys``, which must be distinct."""
        levels = []
        while len(keys):
            size = max(64, BITS_PER_KEY_AND_LEVEL * len(keys))
            positions = _hash_to_slots(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        sizes = [len(level) for level in levels]
        return cls(
            np.concatenate([np.zeros(0, bool), *levels]),
            lengths_to_offsets(np.array(sizes, int)),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. A key outside the build set gets -1 or another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        ranks = lengths_to_offsets(self.bits)
        for level, size in enumerate(np.diff(self.level_offsets).tolist()):
            positions = self.level_offsets[level] + _hash_to_slots(
                keys[pending], level, size
            )
            found = self.bits[positions]
            slots[pending[found]] = ranks[positions[found]]
            pending = pending[~found]
        return slots


def _hash_to_slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    state = np.full(len(keys), level + 1, np.uint64)
    for column in keys.T:
        state = mix64(mix64(state) ^ column)
    return (state % size).view(np.int64)
