"""Text batches stored as a single UTF-8 byte array, to avoid per-word Python loops."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelwright.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    iter_row_slices,
)

# Bytes of text processed at a time. Bounds task memory regardless of Spark's batch size.
CHUNK_BYTES = 2 << 20


@dataclass(frozen=True)
class Texts:
    """The concatenated bytes of a batch of texts, with each text's byte offset."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: pa.Array) -> "Texts":
        """Create a view of an Arrow string or binary array, treating nulls as empty texts."""
        filled = values.cast(pa.large_binary()).fill_null(b"")
        _, offsets_buffer, data_buffer = filled.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(filled) + 1, 8 * filled.offset
        )
        data = np.frombuffer(data_buffer or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length of each maximal true run in ``mask`` within a single text."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.offsets] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        return starts, np.flatnonzero(mask & ~continues_run[1:]) + 1 - starts

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length of each word, splitting on ASCII whitespace."""
        return self.runs(
            (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        )

    def hash_spans(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each non-empty span, reading eight-byte blocks."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def load_block(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return uint64_view[positions] << (64 - 8 * np.minimum(remaining, 8)).view(
                np.uint64
            )

        hashes = (
            mix64(load_block(starts, lengths)) + lengths.view(np.uint64) * GOLDEN_GAMMA
        )
        long_spans = np.flatnonzero(lengths > 8)
        n_blocks = (lengths[long_spans] - 1) // 8
        span = np.repeat(long_spans, n_blocks)
        offset = 8 * concat_ranges(np.ones_like(n_blocks), n_blocks)
        tail_hashes = mix64(
            load_block(starts[span] + offset, lengths[span] - offset)
            ^ mix64(offset.view(np.uint64))
        )
        hashes[long_spans] += row_sums(tail_hashes, lengths_to_offsets(n_blocks))
        return mix64(hashes)

    def characters_before(self, positions: np.ndarray) -> np.ndarray:
        """Count the characters in the batch that start before each byte position."""
        return positions - np.searchsorted(
            np.flatnonzero(self.data >> 6 == 2), positions
        )


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield row slices of about ``chunk_bytes`` bytes each, without splitting any text."""
    return iter_row_slices(
        lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy()), chunk_bytes
    )
