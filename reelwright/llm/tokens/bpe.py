"""Byte-level BPE encoding and decoding of text columns. Neither requires a shuffle."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.llm.arrays import (
    binary_array,
    list_array,
    list_offsets,
    iter_row_slices,
    struct_array,
)
from reelwright.llm.tables import with_kernel_columns
from reelwright.llm.texts import CHUNK_BYTES, Texts, iter_chunk_slices
from reelwright.llm.tokens.merging import Encoder
from reelwright.llm.tokens.vocabulary import Vocabulary

# Packed IDs are little-endian 32-bit integers, which a data loader can memory-map without parsing.
PACKED_ID_DTYPE = np.dtype("<i4")


def encode(
    df: DataFrame, vocabulary: Vocabulary, text_col: str = "text", packed: bool = False
) -> DataFrame:
    """Add ``n_tokens`` and ``token_ids``, which is binary if ``packed`` and an array otherwise.

    IDs match the ``tokenizers`` package with no special tokens added; a special token that appears
    literally in a text is encoded as its own ID. Texts are never truncated. A null or empty text
    has no tokens, and invalid UTF-8 is replaced with U+FFFD. All rows are preserved, including
    duplicates.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructArray]:
        encoder = Encoder(vocabulary)
        build_array = binary_array if packed else list_array
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                ids, offsets = encoder.encode(Texts.of(batch["text"][chunk]))
                token_ids = build_array(
                    offsets, ids.astype(PACKED_ID_DTYPE, copy=False)
                )
                yield struct_array(n_tokens=np.diff(offsets), token_ids=token_ids)

    schema = f"n_tokens bigint, token_ids {'binary' if packed else 'array<int>'}"
    return with_kernel_columns(
        df, encode_batches, schema, text=F.make_valid_utf8(text_col)
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Decode an array or packed column of token IDs into ``decoded``, keeping special tokens.

    Null IDs, unknown IDs and null lists decode to an empty string. A partial character at the
    start or end of the IDs is replaced with U+FFFD.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructArray]:
        unk_id = len(vocabulary.tokens)
        tokens = pa.array([*vocabulary.tokens, b""], pa.large_binary())
        for batch in batches:
            all_ids, all_offsets = _flatten_token_ids(batch["ids"])
            for chunk in iter_row_slices(
                all_offsets, CHUNK_BYTES // PACKED_ID_DTYPE.itemsize
            ):
                offsets = all_offsets[chunk.start : chunk.stop + 1]
                ids = all_ids[offsets[0] : offsets[-1]]
                token_bytes = Texts.of(
                    tokens.take(np.where((ids < 0) | (ids > unk_id), unk_id, ids))
                )
                texts = binary_array(
                    token_bytes.offsets[offsets - offsets[0]], token_bytes.data
                )
                decoded = [text.decode(errors="replace") for text in texts.to_pylist()]
                yield struct_array(decoded=pa.array(decoded, pa.string()))

    return with_kernel_columns(
        df, decode_batches, "decoded string", ids=F.col(token_ids_col)
    )


def _flatten_token_ids(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    if pa.types.is_list(column.type):
        return column.flatten().fill_null(-1).to_numpy(), list_offsets(column)
    packed = Texts.of(column)
    return packed.data.view(PACKED_ID_DTYPE), packed.offsets // PACKED_ID_DTYPE.itemsize
