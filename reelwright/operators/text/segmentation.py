"""Lexicon-based word segmentation for text without spaces.

A lexicon within the size limit is broadcast, so texts are segmented without a shuffle. A larger one
stays a DataFrame: a join finds the entries in each text, and the same segmentation runs on those.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelwright.functions.text import character_ngrams, is_word_cloud_term
from reelwright.operators.text.dictionary import Dictionary
from reelwright.sources.workspace import materialize

# Part-of-speech (POS) tags that say nothing about a media item: punctuation, places, pronouns,
# auxiliaries and interjections. Untagged words are dropped as well.
STOP_POS_TAGS = ("w", "ns", "r", "u", "e")
# Maximum size of a broadcast lexicon, in characters across all words and POS tags.
MAX_BROADCAST_CHARACTERS = 4_000_000
# Whole texts are segmented in chunks of about this many characters to keep the arrays small.
CHARACTERS_AT_ONCE = 1 << 17
# A task buffers about this many rows before aggregating; each row takes only a few integers.
COUNTED_AT_ONCE = 3_000_000
_BATCH_ROWS = 1 << 16

SegmentFn = Callable[[Dictionary, list[str]], list[pa.Array]]
ObservationExtractor = Callable[[pa.Table], Iterable[pa.Table]]


class Lexicon:
    """A ``word, pos, freq`` table with optional stop words, used to segment the column ``text``.

    Content words are valid word cloud terms that are not stop words and have a POS tag outside
    ``STOP_POS_TAGS``. Matching is exact, and null text is treated as empty. ``extras`` names
    additional array columns of ``words`` to expose to the segmentation function.
    """

    def __init__(
        self,
        words: DataFrame,
        stop_words: DataFrame | None = None,
        extras: Sequence[str] = (),
    ):
        frequency = F.greatest("freq", F.lit(1)).cast("double")
        pos = F.coalesce("pos", F.lit(""))
        # A character in the trie takes about as much memory as eight numeric array elements.
        entry_size = sum(
            (F.size(name) / 8 for name in extras), F.length("word") + F.length(pos)
        )
        total_size, total_freq = words.agg(F.sum(entry_size), F.sum(frequency)).first()
        self._log_total = math.log(total_freq or 1)

        is_content = is_word_cloud_term(F.col("word")) & ~F.col("pos").isin(
            *STOP_POS_TAGS
        )
        if stop_words is not None:
            stop_flags = stop_words.select(
                "word", F.lit(True).alias("stopped")
            ).distinct()
            words = words.join(stop_flags, "word", "left")
            is_content &= F.col("stopped").isNull()
        self._entries = words.where(F.col("word") != "").select(
            "word",
            pos.alias("pos"),
            F.log(frequency).alias("log_freq"),
            is_content.alias("content"),
            *extras,
        )

        # Spark broadcasts this with the UDF closure and releases it with the query.
        self._shared = None
        if (total_size or 0) <= MAX_BROADCAST_CHARACTERS:
            self._shared = Dictionary.of(self._entries.toArrow())

    def segment(self, texts: DataFrame) -> DataFrame:
        """Replace ``text`` with longest-match ``tokens``, ``pos_tags`` and content ``words``."""

        def segment_fn(dictionary: Dictionary, batch: list[str]) -> list[pa.Array]:
            tokens = dictionary.longest_cut(batch)
            words = tokens.filter(tokens["content"])
            return _group_tokens_by_text(
                tokens, batch, "word", "pos"
            ) + _group_tokens_by_text(words, batch, "word")

        schema = "tokens array<string>, pos_tags array<string>, words array<string>"
        return self.apply(texts, segment_fn, schema)

    def segment_by_probability(
        self, texts: DataFrame, whole_runs: bool = False
    ) -> DataFrame:
        """Replace ``text`` with its most probable ``tokens``, their ``pos_tags`` and ``log_prob``.

        An out-of-vocabulary token is a single character. With ``whole_runs``, it can also be a run
        of ASCII letters and digits.
        """
        log_total = self._log_total

        def segment_fn(dictionary: Dictionary, batch: list[str]) -> list[pa.Array]:
            tokens = dictionary.likeliest_cut(batch, log_total, whole_runs)
            token_log_probs = tokens["log_freq"].fill_null(0.0).to_numpy() - log_total
            log_probs = np.bincount(
                tokens["text_no"].to_numpy(), token_log_probs, len(batch)
            )
            return [
                *_group_tokens_by_text(tokens, batch, "word", "pos"),
                pa.array(log_probs, pa.float64()),
            ]

        schema = "tokens array<string>, pos_tags array<string>, log_prob double"
        return self.apply(texts, segment_fn, schema)

    def count_in_cuts(
        self,
        texts: DataFrame,
        extractor: ObservationExtractor,
        schema: str,
        whole_runs: bool = False,
    ) -> DataFrame:
        """Return the ``count`` of each distinct row extracted from the most probable segmentations.

        ``extractor`` maps the ``text_no, word, pos`` of whole texts to fully dictionary-encoded
        tables matching ``schema``. Tasks pre-aggregate counts, so Spark never stores the tokens.
        """
        log_total = self._log_total
        broadcast_dictionary = self._shared

        def extract_observations(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.Table]:
            for batch in batches:
                dictionary = broadcast_dictionary or _build_dictionary(batch["entries"])
                for chunk in _chunk_texts(batch["text"]):
                    tokens = dictionary.likeliest_cut(chunk, log_total, whole_runs)
                    if tokens.num_rows:
                        yield from extractor(tokens)

        input_cols = [_valid_text().alias("text")]
        if broadcast_dictionary is None:
            texts = self._with_entries(texts)
            input_cols = [*input_cols, "entries"]
        counts = texts.select(input_cols).mapInArrow(
            lambda batches: _count_observations(extract_observations(batches)),
            f"{schema}, count bigint",
        )
        return counts.groupBy(counts.columns[:-1]).agg(F.sum("count").alias("count"))

    def longest_matches(self, texts: DataFrame, content_only: bool = True) -> DataFrame:
        """Replace ``text`` with longest-match ``terms``: content words or all lexicon words."""

        def segment_fn(dictionary: Dictionary, batch: list[str]) -> list[pa.Array]:
            tokens = dictionary.longest_cut(batch)
            mask = tokens["content"] if content_only else tokens["pos"].is_valid()
            return _group_tokens_by_text(
                tokens.select(["text_no", "word"]).filter(mask), batch, "word"
            )

        return self.apply(texts, segment_fn, "terms array<string>")

    def all_matches(self, texts: DataFrame) -> DataFrame:
        """Replace ``text`` with ``terms``: all lexicon matches, including overlapping ones."""

        def segment_fn(dictionary: Dictionary, batch: list[str]) -> list[pa.Array]:
            return _group_tokens_by_text(dictionary.all_matches(batch), batch, "word")

        return self.apply(texts, segment_fn, "terms array<string>")

    def content_words(self, texts: DataFrame) -> DataFrame:
        """Replace ``text`` with ``word``, one row for each occurrence of a content word."""
        return (
            self.longest_matches(texts)
            .withColumn("word", F.explode("terms"))
            .drop("terms")
        )

    def apply(self, texts: DataFrame, segment_fn: SegmentFn, schema: str) -> DataFrame:
        """Replace ``text`` with the ``schema`` columns that ``segment_fn`` returns per chunk."""
        result_type = StructType.fromDDL(schema)
        broadcast_dictionary = self._shared

        # Yield each chunk immediately, since a batch's tokens are many times larger than its input.
        def segment_batch(
            batch: pa.Array, dictionary: Dictionary
        ) -> Iterator[pa.Array]:
            for chunk in _chunk_texts(batch):
                yield pa.StructArray.from_arrays(
                    segment_fn(dictionary, chunk), result_type.names
                )

        def segment_with_broadcast(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                yield from segment_batch(batch, broadcast_dictionary)

        def segment_with_joined_entries(
            batches: Iterator[pa.Array],
        ) -> Iterator[pa.Array]:
            for batch in batches:
                yield from segment_batch(
                    batch.field("text"), _build_dictionary(batch.field("entries"))
                )

        other_cols = [name for name in texts.columns if name != "text"]
        udf_fn = segment_with_broadcast
        input_col = _valid_text()
        if broadcast_dictionary is None:
            udf_fn = segment_with_joined_entries
            input_col = F.struct(input_col.alias("text"), "entries")
            texts = self._with_entries(texts)
        # Mark as nondeterministic so the optimizer does not copy it into filters and run it twice.
        udf = F.arrow_udf(udf_fn, result_type).asNondeterministic()
        return texts.select(*other_cols, udf(input_col).alias("cut")).select(
            *other_cols, "cut.*"
        )

    def _with_entries(self, texts: DataFrame) -> DataFrame:
        """Add ``entries``, the lexicon rows that occur in each text."""
        if texts.isStreaming:
            raise ValueError(
                "A stream needs a lexicon that is small enough to broadcast"
            )
        lengths = [
            row[0]
            for row in self._entries.select(F.length("word")).distinct().collect()
        ]
        texts_with_id = materialize(
            texts.withColumn("text_no", F.monotonically_increasing_id())
        )
        ngrams = F.array_distinct(
            F.concat(*(character_ngrams(F.col("text"), n) for n in lengths))
        )
        matched_entries = (
            texts_with_id.select("text_no", F.explode(ngrams).alias("word"))
            .join(self._entries, "word")
            .groupBy("text_no")
            .agg(F.collect_list(F.struct(*self._entries.columns)).alias("entries"))
        )
        return texts_with_id.join(matched_entries, "text_no", "left")


def _valid_text() -> Column:
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def _build_dictionary(entries: pa.Array) -> Dictionary:
    return Dictionary.of(pa.Table.from_struct_array(entries.flatten()))


def _count_observations(observations: Iterable[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts per distinct row in bounded memory. A row may appear more than once."""
    buffer, num_rows = [], 0
    for table in observations:
        buffer.append(table)
        if (num_rows := num_rows + table.num_rows) >= COUNTED_AT_ONCE:
            yield from _count_distinct_rows(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield from _count_distinct_rows(buffer)


def _count_distinct_rows(tables: list[pa.Table]) -> list[pa.RecordBatch]:
    (batch,) = (
        pa.concat_tables(tables).unify_dictionaries().combine_chunks().to_batches()
    )
    shape = [len(column.dictionary) for column in batch.columns]
    codes = np.ravel_multi_index(
        [column.indices.to_numpy() for column in batch.columns], shape
    )
    codes, counts = np.unique(codes, return_counts=True)
    column_indices = zip(batch.columns, np.unravel_index(codes, shape))
    values = [column.dictionary.take(indices) for column, indices in column_indices]
    return pa.table([*values, counts], [*batch.column_names, "count"]).to_batches(
        _BATCH_ROWS
    )


def _chunk_texts(batch: pa.Array) -> Iterator[list[str]]:
    end_offsets = np.cumsum(pc.utf8_length(batch).to_numpy())
    starts = np.flatnonzero(np.diff(end_offsets // CHARACTERS_AT_ONCE, prepend=-1))
    return (
        batch[start:stop].to_pylist() for start, stop in pairwise([*starts, len(batch)])
    )


def _group_tokens_by_text(
    tokens: pa.Table, texts: list[str], *columns: str
) -> list[pa.Array]:
    """Group each column into one list per text, filling nulls from unknown tokens with ''."""
    offsets = np.searchsorted(tokens["text_no"].to_numpy(), np.arange(len(texts) + 1))
    arrays = (tokens[column].combine_chunks().fill_null("") for column in columns)
    return [
        pa.ListArray.from_arrays(offsets.astype(np.int32), values) for values in arrays
    ]
