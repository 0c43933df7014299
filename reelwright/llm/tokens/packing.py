"""Pack documents into training sequences, splitting only those longer than one sequence.

Spark builds a histogram of piece lengths, which is solved as a single bin packing instance, so
packing efficiency does not depend on the number of executors. Pieces are then numbered in order of
length, and each row number is mapped to a slot in a sequence.
"""

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.llm.arrays import lengths_to_offsets, struct_array
from reelwright.llm.tables import (
    with_kernel_columns,
    add_row_position,
    deduplicate_by_key,
    checkpoint_rows,
)
from reelwright.llm.tokens.bpe import PACKED_ID_DTYPE, encode
from reelwright.llm.tokens.patterns import (
    PackingPattern,
    pack_best_fit_decreasing,
    reduce_by_dominance,
)
from reelwright.llm.tokens.vocabulary import Vocabulary


def split_into_pieces(
    documents: DataFrame, vocabulary: Vocabulary, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize ``doc_id, text`` rows into ``doc_id, piece, start, length, token_ids`` (packed).

    ``end_id`` is appended to every document, so a null or empty text is one token long. Only
    documents longer than ``capacity`` are split, and only their first piece may be shorter than
    that. Rows with a null ``doc_id`` are dropped, and the rest are deduplicated on it.
    """
    deduped_df = deduplicate_by_key(documents.select("doc_id", "text"), "doc_id")
    ids_with_eos = F.concat(
        "token_ids", F.lit(np.array(end_id, PACKED_ID_DTYPE).tobytes())
    )
    last_piece = F.floor(F.col("n_tokens") / capacity).cast("int")
    end = F.col("n_tokens") % capacity + 1 + F.col("piece").cast("bigint") * capacity
    start = F.greatest(end - capacity, F.lit(0))
    itemsize = PACKED_ID_DTYPE.itemsize
    return (
        encode(deduped_df, vocabulary, packed=True)
        .select("doc_id", "n_tokens", ids_with_eos.alias("ids"))
        .withColumn("piece", F.explode(F.sequence(F.lit(0), last_piece)))
        .select(
            "doc_id",
            "piece",
            start.alias("start"),
            (end - start).alias("length"),
            F.substring("ids", start * itemsize + 1, (end - start) * itemsize).alias(
                "token_ids"
            ),
        )
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id``, ``offset`` and ``dominant`` to ``doc_id, piece, length`` rows.

    Sequences are numbered from 0 and filled contiguously from offset 0. ``dominant`` marks those
    fixed by the dominance reduction; the rest come from best-fit decreasing. Equal-length pieces
    are assigned slots in ``doc_id, piece`` order, so the result does not depend on partitioning.
    Raises ``ValueError`` if a length is null or not between 1 and ``capacity``.
    """
    pieces = checkpoint_rows(pieces)
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )
    dominant_patterns, remaining = reduce_by_dominance(histogram, capacity)
    patterns = dominant_patterns + pack_best_fit_decreasing(remaining, capacity)
    length, first_sequence, first_offset, n_slots, n_sequences = _build_slot_runs(
        patterns
    )
    first_position = lengths_to_offsets(n_slots * n_sequences)
    n_dominant_sequences = sum(pattern.sequences for pattern in dominant_patterns)

    def assign_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructArray]:
        for batch in batches:
            position = batch["position"].to_numpy()
            run_idx = np.searchsorted(first_position, position, "right") - 1
            sequence_id, slot = np.divmod(
                position - first_position[run_idx], n_slots[run_idx]
            )
            sequence_id += first_sequence[run_idx]
            offset = first_offset[run_idx] + slot * length[run_idx]
            is_dominant = sequence_id < n_dominant_sequences
            yield struct_array(
                sequence_id=sequence_id, offset=offset, dominant=is_dominant
            )

    sort_cols = "length", "doc_id", "piece"
    indexed_df = add_row_position(pieces.select(*sort_cols), *sort_cols)
    schema = "sequence_id bigint, offset bigint, dominant boolean"
    assigned_df = with_kernel_columns(
        indexed_df, assign_slots, schema, position=F.col("position")
    )
    unassigned_df = pieces.drop("sequence_id", "offset", "dominant")
    return unassigned_df.join(
        assigned_df.drop("length", "position"), ["doc_id", "piece"]
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one training example per row: ``sequence_id, doc_ids, offsets, token_ids`` (packed).

    Group size is bounded because a sequence cannot have more pieces than tokens.
    """
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "token_ids")))
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
            token_ids.alias("token_ids"),
        )
    )


def _build_slot_runs(patterns: list[PackingPattern]) -> np.ndarray:
    """Return the runs of equal-length slots in each pattern, sorted by length.

    The five rows hold the slot length, the pattern's first sequence ID, the run's offset, its
    number of slots and the number of sequences.
    """
    slot_runs, first_sequence = [], 0
    for lengths, n_sequences in patterns:
        offset = 0
        for length, run in groupby(lengths):
            n_slots = len(list(run))
            slot_runs.append((length, first_sequence, offset, n_slots, n_sequences))
            offset += n_slots * length
        first_sequence += n_sequences
    return np.array(sorted(slot_runs), np.int64).reshape(-1, 5).T
