"""Token counts per document field or section.

Tokens can cross section boundaries, so encoding sections separately gives counts that do not sum
to the model's input length. Instead, each document is encoded once, token character spans are
joined to section spans, and an attribution rule assigns the tokens that cross a boundary.
Both sides of this interval join are in the same row, so no shuffle is needed.
"""

from collections.abc import Iterator
from typing import Literal, get_args

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.llm.arrays import (
    run_start_mask,
    list_array,
    list_offsets,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    struct_array,
)
from reelwright.llm.tables import with_kernel_columns
from reelwright.llm.texts import Texts, iter_chunk_slices
from reelwright.llm.tokens.merging import Encoder
from reelwright.llm.tokens.vocabulary import Vocabulary

AttributionRule = Literal["largest", "first", "last"]
Spans = tuple[np.ndarray, np.ndarray]

_SECTION_TYPE = "struct<name: string, start: int, end: int>"
_TOKEN_COUNTS_SCHEMA = """
    n_tokens bigint, n_unattributed bigint,
    section_tokens array<struct<
        name: string, start: bigint, end: bigint, n_tokens: bigint, n_crossing: bigint>>"""


def join_fields(df: DataFrame, fields: list[str], separator: str = "\n") -> DataFrame:
    """Concatenate ``fields`` with ``separator`` into ``text``, and add their spans as ``sections``.

    Null fields are treated as empty. Separators are not part of any section.
    """
    values = [F.coalesce(F.col(field).cast("string"), F.lit("")) for field in fields]
    sections: list[Column] = []
    start = F.lit(0)
    for field, value in zip(fields, values):
        end = start + F.length(value)
        sections.append(F.struct(F.lit(field), start, end).cast(_SECTION_TYPE))
        start = end + len(separator)
    text = F.concat_ws(separator, *values)
    return df.withColumns({"text": text, "sections": F.array(sections)})


def count_tokens(
    df: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    sections: str | None = None,
    rule: AttributionRule = "largest",
) -> DataFrame:
    """Add ``n_tokens`` and its breakdown into ``section_tokens`` and ``n_unattributed``.

    ``sections`` names an array column of ``name, start, end`` with zero-based, end-exclusive
    character offsets. If omitted, each line (including its line break) is a section, named by its
    one-based line number.

    A token that overlaps several sections is assigned by ``rule`` to the one with the ``largest``
    overlap (the first on a tie), or to the ``first`` or ``last`` one. A token that overlaps none is
    unattributed. ``n_crossing`` counts a section's tokens that extend beyond its boundaries.

    Sections are returned sorted by start and clipped to the text; overlapping characters go to the
    earlier section. A null bound is treated as 0, and a null list as empty. A null or empty text
    has no tokens and no lines. Texts are never truncated, and all rows are preserved.
    """
    if rule not in get_args(AttributionRule):
        raise ValueError(
            f"rule must be one of {get_args(AttributionRule)}, not {rule!r}"
        )

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructArray]:
        encoder = Encoder(vocabulary)
        token_byte_lengths = np.array([len(token) for token in vocabulary.tokens])
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                texts = Texts.of(batch["text"][chunk])
                ids, token_offsets = encoder.encode(texts)
                token_spans = _to_character_spans(
                    texts, lengths_to_offsets(token_byte_lengths[ids])
                )
                char_offsets = texts.characters_before(texts.offsets)
                if sections:
                    names, spans, offsets = _parse_sections(
                        batch["sections"][chunk], char_offsets
                    )
                else:
                    names, spans, offsets = _build_line_sections(texts)
                n_attributed, n_crossing = _attribute_tokens(token_spans, spans, rule)
                start, end = (
                    bound - char_offsets[offsets_to_row_indices(offsets)]
                    for bound in spans
                )
                counts = struct_array(
                    name=names,
                    start=start,
                    end=end,
                    n_tokens=n_attributed,
                    n_crossing=n_crossing,
                )
                yield struct_array(
                    n_tokens=np.diff(token_offsets),
                    n_unattributed=np.diff(token_offsets)
                    - row_sums(n_attributed, offsets),
                    section_tokens=list_array(offsets, counts),
                )

    extra_inputs = {"sections": F.col(sections)} if sections else {}
    return with_kernel_columns(
        df,
        count_batches,
        _TOKEN_COUNTS_SCHEMA,
        text=F.make_valid_utf8(text_col),
        **extra_inputs,
    )


def _to_character_spans(texts: Texts, byte_offsets: np.ndarray) -> Spans:
    """Convert token byte offsets to character spans, including partially covered characters."""
    char_offsets = texts.characters_before(byte_offsets)
    return (
        char_offsets[:-1] - (texts.data[byte_offsets[:-1]] >> 6 == 2),
        char_offsets[1:],
    )


def _build_line_sections(texts: Texts) -> tuple[pa.Array, Spans, np.ndarray]:
    byte_bounds = np.union1d(texts.offsets, np.flatnonzero(texts.data == ord("\n")) + 1)
    offsets = np.searchsorted(byte_bounds, texts.offsets)
    line_numbers = np.arange(offsets[-1]) - offsets[offsets_to_row_indices(offsets)] + 1
    char_bounds = texts.characters_before(byte_bounds)
    return (
        pa.array(line_numbers).cast(pa.string()),
        (char_bounds[:-1], char_bounds[1:]),
        offsets,
    )


def _parse_sections(
    section_lists: pa.Array, char_offsets: np.ndarray
) -> tuple[pa.Array, Spans, np.ndarray]:
    offsets = list_offsets(section_lists)
    sections = section_lists.flatten()
    fields = dict(zip(sections.type.names, sections.flatten()))
    row_idx = offsets_to_row_indices(offsets)
    start, end = (
        char_offsets[row_idx]
        + fields[bound].fill_null(0).to_numpy().clip(0, np.diff(char_offsets)[row_idx])
        for bound in ("start", "end")
    )
    order = np.argsort(start, kind="stable")
    end = np.maximum.accumulate(np.maximum(start, end)[order])
    start = np.maximum(start[order], np.append(0, end)[:-1])
    return fields["name"].take(order).cast(pa.string()), (start, end), offsets


def _attribute_tokens(
    tokens: Spans, sections: Spans, rule: AttributionRule
) -> tuple[np.ndarray, np.ndarray]:
    """Count the tokens attributed to each section, and how many of those cross its boundaries."""
    (token_start, token_end), (start, end) = tokens, sections
    overlap_first = np.searchsorted(token_end, start, "right")
    overlap_stop = np.where(
        end > start, np.searchsorted(token_start, end), overlap_first
    )
    inner_first = np.searchsorted(token_start, start).clip(overlap_first, overlap_stop)
    inner_stop = np.searchsorted(token_end, end, "right").clip(
        inner_first, overlap_stop
    )

    counts = np.append(inner_first - overlap_first, overlap_stop - inner_stop)
    token_idx = concat_ranges(np.append(overlap_first, inner_stop), counts)
    section_idx = np.repeat(np.tile(np.arange(len(start)), 2), counts)
    clipped_start = np.maximum(token_start[token_idx], start[section_idx])
    clipped_end = np.minimum(token_end[token_idx], end[section_idx])
    priority = {
        "largest": clipped_start - clipped_end,
        "first": section_idx,
        "last": -section_idx,
    }[rule]
    order = np.lexsort((section_idx, priority, token_idx))
    assigned_sections = section_idx[order][run_start_mask(token_idx[order])]
    n_crossing = np.bincount(assigned_sections, minlength=len(start))
    return inner_stop - inner_first + n_crossing, n_crossing
