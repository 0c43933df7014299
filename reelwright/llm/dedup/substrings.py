"""Remove duplicate passages from a corpus without shuffling one row per word.

1. Recompression assigns each window an anchor symbol shared by all its duplicates. The windows
   around one anchor occurrence form a segment, and only segments are shuffled, keyed by anchor.
2. A segment whose anchor occurs only once is unique. A segment equal to an earlier one is a
   duplicate in its entirety. These two cases resolve most of the corpus.
3. When different segments share an anchor (the contested status), they are compared per window.
4. Duplicate windows are joined back to their documents and removed.

Passages are compared by 128-bit hash. Each chunk of a task is deduplicated locally first and emits
one row per key, so even a passage that makes up a third of the corpus causes no key skew.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwright.llm.arrays import (
    binary_array,
    run_start_mask,
    hash_ranges,
    list_array,
    list_offsets,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    run_offsets,
    struct_array,
)
from reelwright.llm.dedup.recompression import MAX_WINDOW, find_window_anchors
from reelwright.llm.tables import (
    with_kernel_columns,
    deduplicate_by_key,
    checkpoint_rows,
)
from reelwright.llm.texts import Texts, iter_chunk_slices

# Windows per recompression call. This bounds memory usage on very long texts.
WINDOWS_PER_SLAB = 65_536
_OPEN, _REPEAT, _CONTESTED = range(3)
_PASSAGE_SCHEMA = (
    "key bigint, digest bigint, doc_id bigint, first int, windows int, status int"
)
_RESULT_SCHEMA = """
    text string, n_words bigint, n_removed bigint,
    removed_words array<struct<start: bigint, end: bigint>>"""


def remove_duplicate_passages(documents: DataFrame, window: int = 20) -> DataFrame:
    """Remove from ``text`` every word in a duplicate run of ``window`` consecutive words.

    A window is a duplicate if the same word sequence starts earlier, either in a document with a
    smaller ``doc_id`` or in the same document. Duplicates are detected on the original input. Words
    are delimited by spaces, tabs and line breaks and are removed with their trailing whitespace, so
    a text without duplicates is unchanged. Adds ``n_words``, ``n_removed`` and the word ranges
    ``removed_words``, overwriting any existing columns with those names.

    Null texts stay null and, like empty texts, have zero words. Texts are never truncated. Rows
    with a null ``doc_id`` are dropped, and the rest are deduplicated by ``doc_id``.
    """
    if not 1 <= window <= MAX_WINDOW:
        raise ValueError(f"window must be between 1 and {MAX_WINDOW}")
    passthrough = (
        F.struct("*").withField("text", F.lit(None).cast("string")).alias("others")
    )
    unique_docs = deduplicate_by_key(documents, "doc_id").select(
        "doc_id", "text", passthrough
    )

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _DocumentWords(chunk).segments(window)
            for chunk in _iter_text_chunks(batches)
        )

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _DocumentWords(chunk).windows(chunk["contested"], window)
            for chunk in _iter_text_chunks(batches)
        )

    def remove_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.StructArray]:
        return (
            _DocumentWords(chunk).cut(chunk["repeats"], window)
            for chunk in _iter_text_chunks(batches)
        )

    classified = checkpoint_rows(
        _classify_passages(unique_docs.select("doc_id", "text"), extract_segments)
        .groupBy("doc_id")
        .agg(
            _collect_passages(_REPEAT).alias("repeats"),
            _collect_passages(_CONTESTED).alias("contested"),
        )
    )
    # Both passes below reuse this join, so Spark shuffles the texts only once.
    annotated = unique_docs.join(classified, "doc_id", "left")
    verified = (
        _classify_passages(annotated, extract_windows)
        .groupBy("doc_id")
        .agg(_collect_passages(_REPEAT).alias("verified"))
    )
    duplicates = F.flatten(F.array_compact(F.array("repeats", "verified")))
    joined = annotated.join(verified, "doc_id", "left")
    cleaned = with_kernel_columns(
        joined,
        remove_duplicates,
        _RESULT_SCHEMA,
        text=F.col("text"),
        repeats=duplicates,
    )
    result = F.col("others")
    for name in ("text", "n_words", "n_removed", "removed_words"):
        result = result.withField(name, F.col(name))
    return cleaned.select(result.alias("result")).select("result.*")


def _classify_passages(documents: DataFrame, extract_passages: Callable) -> DataFrame:
    """Return passages that duplicate an earlier passage or share a key with a different one."""
    # Local deduplication depends on chunk contents, so sort to keep task retries deterministic.
    passages = documents.sortWithinPartitions("doc_id").mapInArrow(
        extract_passages, _PASSAGE_SCHEMA
    )
    key_window = Window.partitionBy("key").orderBy("digest", "doc_id", "first")
    full_frame = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    status = (
        F.when(F.col("status") != _OPEN, F.col("status"))
        .when(F.lag("digest").over(key_window) == F.col("digest"), _REPEAT)
        .when(
            F.min("digest").over(full_frame) != F.max("digest").over(full_frame),
            _CONTESTED,
        )
    )
    return passages.withColumn("status", status).where(
        "status IS NOT NULL AND windows > 0"
    )


def _collect_passages(status: int) -> Column:
    """Collect a document's passages with ``status``. Its word count bounds the list size."""
    return F.collect_list(
        F.when(F.col("status") == status, F.struct("first", "windows"))
    )


def _iter_text_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[chunk] for batch in batches for chunk in iter_chunk_slices(batch["text"])
    )


class _DocumentWords:
    """Words indexed consecutively across a document batch. Windows are indexed by first word."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        self._rows = batch
        self._texts = Texts.of(batch["text"])
        self._starts, self._lengths = self._texts.words()
        self._offsets = np.searchsorted(self._starts, self._texts.offsets)
        self._row_of = offsets_to_row_indices(self._offsets)

    def segments(self, window: int) -> pa.RecordBatch:
        """Return one passage per run of windows that share an anchor occurrence."""
        word_hashes = self._texts.hash_spans(self._starts, self._lengths)
        anchors = np.zeros_like(word_hashes)
        is_new_anchor = np.ones(len(word_hashes), bool)
        for start in range(0, len(word_hashes) - window + 1, WINDOWS_PER_SLAB):
            symbols, is_new = find_window_anchors(
                word_hashes[start : start + WINDOWS_PER_SLAB + window - 1], window
            )
            (
                anchors[start : start + len(symbols)],
                is_new_anchor[start : start + len(symbols)],
            ) = (symbols, is_new)
        valid_starts = concat_ranges(
            self._offsets[:-1], (np.diff(self._offsets) - window + 1).clip(0)
        )
        bounds = run_offsets(
            is_new_anchor.cumsum()[valid_starts], self._row_of[valid_starts]
        )
        starts = valid_starts[bounds[:-1]]
        n_windows = np.diff(bounds)
        digests = hash_ranges(word_hashes, starts, n_windows + window - 1)
        return self._passages(anchors[starts], digests, starts, n_windows)

    def windows(self, segments: pa.Array, window: int) -> pa.RecordBatch:
        """Explode the given segments into one passage per window."""
        word_hashes = self._texts.hash_spans(self._starts, self._lengths)
        starts = concat_ranges(*self._numbered(segments))
        keys, digests = (
            hash_ranges(word_hashes, starts, window, lane) for lane in (0, 1)
        )
        return self._passages(keys, digests, starts, np.ones_like(starts))

    def cut(self, duplicates: pa.Array, window: int) -> pa.StructArray:
        """Remove the words covered by ``duplicates`` and return the texts with removal details."""
        window_starts, n_windows = self._numbered(duplicates)
        size = len(self._starts) + 1
        coverage_deltas = np.bincount(window_starts, minlength=size)
        coverage_deltas -= np.bincount(
            window_starts + n_windows + window - 1, minlength=size
        )
        is_covered = coverage_deltas.cumsum()[:-1] > 0
        bounds = run_offsets(is_covered, self._row_of)
        start, end = (
            bound[is_covered[bounds[:-1]]] for bound in (bounds[:-1], bounds[1:])
        )
        row_indices = self._row_of[start]
        span_offsets = np.searchsorted(start, self._offsets)

        data = self._texts.data
        text_offsets = self._texts.offsets
        byte_ends = np.minimum(
            np.append(self._starts, len(data))[end], text_offsets[row_indices + 1]
        )
        removed_lengths = byte_ends - self._starts[start]
        byte_bounds = np.column_stack([self._starts[start], byte_ends]).ravel()
        run_lengths = np.diff(byte_bounds, prepend=0, append=len(data))
        retained_bytes = data[
            np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        ]
        texts = binary_array(
            text_offsets - lengths_to_offsets(removed_lengths)[span_offsets],
            retained_bytes,
        ).view(pa.string())
        doc_start = self._offsets[row_indices]
        return struct_array(
            text=pc.if_else(self._rows["text"].is_valid(), texts, None),
            n_words=np.diff(self._offsets),
            n_removed=row_sums(end - start, span_offsets),
            removed_words=list_array(
                span_offsets, struct_array(start=start - doc_start, end=end - doc_start)
            ),
        )

    def _numbered(self, passages: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        starts, n_windows = (field.to_numpy() for field in passages.flatten().flatten())
        return (
            self._offsets[offsets_to_row_indices(list_offsets(passages))] + starts,
            n_windows,
        )

    def _passages(
        self,
        keys: np.ndarray,
        digests: np.ndarray,
        starts: np.ndarray,
        n_windows: np.ndarray,
    ) -> pa.RecordBatch:
        """Classify passages within this chunk, leaving at most one unresolved row per key.

        Classified rows are rekeyed by position so that they partition evenly. A key that is already
        contested also emits an empty sentinel passage, so it is contested for other chunks too.
        """
        row_indices = self._row_of[starts]
        columns = (
            keys,
            digests,
            self._rows["doc_id"].to_numpy()[row_indices],
            starts - self._offsets[row_indices],
        )
        order = np.lexsort(columns[::-1])
        keys, digests, doc_ids, starts, n_windows = (
            column[order] for column in (*columns, n_windows)
        )
        is_first = run_start_mask(keys, digests)
        key_offsets = run_offsets(keys)
        is_contested = row_sums(is_first.astype(np.int64), key_offsets) > 1
        statuses = np.select(
            [~is_first, is_contested[offsets_to_row_indices(key_offsets)]],
            [_REPEAT, _CONTESTED],
            _OPEN,
        )
        position_keys = mix64(mix64(doc_ids.view(np.uint64)) + starts.view(np.uint64))
        sentinel_keys = keys[key_offsets[:-1][is_contested]]
        keys = np.append(
            np.where(statuses == _OPEN, keys, position_keys), sentinel_keys
        )
        columns = {
            "digest": np.where(statuses == _OPEN, digests, 0).view(np.int64),
            "doc_id": doc_ids,
            "first": starts.astype(np.int32),
            "windows": n_windows.astype(np.int32),
            "status": statuses.astype(np.int32),
        }
        padded = {
            name: np.pad(column, (0, len(sentinel_keys)))
            for name, column in columns.items()
        }
        return pa.record_batch({"key": keys.view(np.int64), **padded})
