"""Toxicity classification using multiple-instance learning.

Labels are per document, but toxicity occurs in individual sentences. Each sentence gets a logistic
score from its cues, and the document score is their noisy-or (Maron and Lozano-Perez 1998), so a
document is toxic if any sentence is. Training on document labels assigns weight to the cues that
best explain them. The model can therefore locate toxic sentences, and a single insult is not
diluted in a long text.

A cue is a text feature: a lowercased word or word prefix, identified by a 64-bit hash.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.functions.sampling import deterministic_uniform
from reelwright.llm.arrays import (
    KeyIndex,
    list_array,
    offsets_to_row_indices,
    row_sums,
    struct_array,
)
from reelwright.llm.characters import NUMBER, SPACE, CharacterClassCache
from reelwright.llm.filters import noisy_or
from reelwright.llm.tables import (
    with_kernel_columns,
    approx_most_frequent_rows,
    sample_rows,
    checkpoint_rows,
)
from reelwright.llm.texts import Texts, iter_chunk_slices

# Word prefixes of these byte lengths are also used as cues, to match inflected forms.
STEM_PREFIX_LENGTHS = (4, 5)
SENTENCE_TERMINATORS = b".!?"
# Cue selection thresholds: minimum toxic document frequency and minimum G statistic (p < 0.001).
MIN_TOXIC_DOCUMENTS = 2
MIN_G_STATISTIC = 10.83


@dataclass(frozen=True)
class ToxicityModel:
    """The selected cue hashes and their fitted weights."""

    cues: np.ndarray
    fit: noisy_or.NoisyOrModel


def attach_labels(
    documents: DataFrame, labels: DataFrame, max_labels: int = 100_000
) -> DataFrame:
    """Build a training set by joining documents to up to ``max_labels`` ``doc_id, toxic`` rows.

    Labels are sampled by a hash of ``doc_id`` and broadcast to avoid shuffling the texts. Null
    labels are ignored, and a document is toxic if any of its labels is toxic.
    """
    valid_labels = labels.select("doc_id", "toxic").dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = sample_rows(doc_labels, "doc_id", max_labels)
    return documents.drop("toxic").join(F.broadcast(sample), "doc_id")


def train(
    df: DataFrame,
    text: str = "text",
    label: str = "toxic",
    max_candidates: int = 500_000,
    max_cues: int = 20_000,
    max_sample_size: int = 1_000_000,
) -> ToxicityModel:
    """Train on the full text of rows whose ``label`` is 0 or 1, ignoring all other rows.

    Cues are counted over all training rows. Of the ``max_candidates`` most frequent in toxic
    documents, the top ``max_cues`` by G statistic are selected. Weights are fitted on a sample
    drawn by text hash, limited to ``max_sample_size`` documents and cue occurrences combined.
    Duplicate rows are counted each time. A model trained without toxic rows flags nothing.
    """
    labelled = df.select(
        F.make_valid_utf8(text).alias("text"), F.col(label).cast("int").alias("y")
    )
    labelled = checkpoint_rows(labelled.where(F.col("y").isin(0, 1)))
    class_totals = dict(labelled.groupBy("y").count().collect())
    cue_counts = _count_documents_per_cue(labelled.where("y = 1"))
    frequent_cues = checkpoint_rows(
        cue_counts.where(F.col("documents") >= MIN_TOXIC_DOCUMENTS)
    )
    toxic_counts = approx_most_frequent_rows(
        frequent_cues, "cue", "documents", max_candidates
    ).toArrow()
    toxic_counts = toxic_counts.sort_by("cue")
    candidates = toxic_counts["cue"].to_numpy().view(np.uint64)
    clean_counts = _count_documents_per_cue(
        labelled.where("y = 0"), candidates
    ).toArrow()
    counts = np.zeros((2, len(candidates)))
    clean_indices = KeyIndex(candidates).find(
        clean_counts["cue"].to_numpy().view(np.uint64)
    )
    counts[0, clean_indices], counts[1] = (
        clean_counts["documents"],
        toxic_counts["documents"],
    )
    g_statistic, strength = noisy_or.score_cues(
        counts, np.array([class_totals.get(0, 0), class_totals.get(1, 0)])
    )
    selected = np.argsort(-g_statistic, kind="stable")[:max_cues]
    selected = selected[g_statistic[selected] >= MIN_G_STATISTIC]
    fitted = noisy_or.fit(
        _sample_bags(labelled, candidates[selected], max_sample_size),
        strength[selected],
    )
    is_active = fitted.weights > 0
    return ToxicityModel(
        candidates[selected][is_active],
        fitted._replace(weights=fitted.weights[is_active]),
    )


def score(
    df: DataFrame,
    model: ToxicityModel,
    text: str = "text",
    sentence_threshold: float = 0.3,
) -> DataFrame:
    """Add a document-level toxicity ``score`` from 0 to 1 and the ``offending`` sentences.

    ``offending`` lists sentences scoring at least ``sentence_threshold``, in order, as
    ``start, end, score`` with zero-based character offsets. Null and empty texts get an empty list
    and the leak probability, the small rate of unexplained toxic labels. No rows are dropped.
    """

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructArray]:
        cue_lookup = KeyIndex(model.cues)
        class_cache = CharacterClassCache()
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                sentences = SentenceBatch(batch["text"][chunk], class_cache)
                hazards = model.fit.hazards(
                    *sentences.find(cue_lookup), sentences.offsets[-1]
                )
                scores = -np.expm1(-hazards)
                toxic_indices = np.flatnonzero(scores >= sentence_threshold)
                start, end = sentences.character_spans(toxic_indices)
                offending = struct_array(
                    start=start, end=end, score=scores[toxic_indices]
                )
                yield struct_array(
                    score=model.fit.noisy_or(row_sums(hazards, sentences.offsets)),
                    offending=list_array(
                        np.searchsorted(toxic_indices, sentences.offsets), offending
                    ),
                )

    schema = "score double, offending array<struct<start: bigint, end: bigint, score: double>>"
    return with_kernel_columns(df, kernel, schema, text=F.make_valid_utf8(text))


class SentenceBatch:
    """Sentences and their cues for a batch of texts. Each span runs from first word to last.

    A sentence ends at a line break or at a sentence terminator followed by whitespace.
    """

    def __init__(self, texts: pa.Array, class_cache: CharacterClassCache) -> None:
        self._texts = lowercased = Texts.of(pc.utf8_lower(texts))
        char_classes = class_cache.of_bytes(lowercased.data)
        starts, lengths = lowercased.runs(char_classes <= NUMBER)
        is_boundary = lowercased.data == ord("\n")
        for terminator in SENTENCE_TERMINATORS:
            is_boundary[:-1] |= (lowercased.data[:-1] == terminator) & (
                char_classes[1:] == SPACE
            )
        text_word_offsets = np.searchsorted(starts, lowercased.offsets)
        sentence_word_offsets = np.union1d(
            text_word_offsets, np.searchsorted(starts, np.flatnonzero(is_boundary))
        )
        self.offsets = np.searchsorted(sentence_word_offsets, text_word_offsets)
        self.text_of = offsets_to_row_indices(self.offsets)
        self._spans = (
            starts[sentence_word_offsets[:-1]],
            (starts + lengths)[sentence_word_offsets[1:] - 1],
        )

        word_to_sentence = offsets_to_row_indices(sentence_word_offsets)
        cues = [lowercased.hash_spans(starts, lengths)]
        sentence_indices = [word_to_sentence]
        for prefix_length in STEM_PREFIX_LENGTHS:
            long_words = np.flatnonzero(lengths > prefix_length)
            cues.append(
                ~lowercased.hash_spans(
                    starts[long_words], np.full(len(long_words), prefix_length)
                )
            )
            sentence_indices.append(word_to_sentence[long_words])
        self.cues = np.concatenate(cues)
        self.sentence_of_cue = np.concatenate(sentence_indices)

    def find(self, cue_lookup: KeyIndex) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct (sentence index, cue index) pairs for known cues, sorted by sentence."""
        cue_indices = cue_lookup.find(self.cues)
        pairs = np.unique(
            self.sentence_of_cue[cue_indices >= 0] << 32 | cue_indices[cue_indices >= 0]
        )
        return pairs >> 32, pairs & 0xFFFFFFFF

    def character_spans(self, sentence_indices: np.ndarray) -> list[np.ndarray]:
        """Return the start and end character offsets of the given sentences within their texts."""
        text_start = self._texts.offsets[self.text_of[sentence_indices]]
        bounds = np.stack(
            [text_start, *(bound[sentence_indices] for bound in self._spans)]
        )
        text_start, start, end = self._texts.characters_before(bounds)
        return [start - text_start, end - text_start]


def _count_documents_per_cue(
    df: DataFrame, candidates: np.ndarray | None = None
) -> DataFrame:
    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cue_lookup = None if candidates is None else KeyIndex(candidates)
        class_cache = CharacterClassCache()
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                sentences = SentenceBatch(batch["text"][chunk], class_cache)
                encoded = pa.array(sentences.cues).dictionary_encode()
                unique_cues = encoded.dictionary.to_numpy()
                text_indices = sentences.text_of[sentences.sentence_of_cue]
                pairs = pc.unique(
                    text_indices << 32 | encoded.indices.to_numpy()
                ).to_numpy()
                doc_counts = np.bincount(pairs & 0xFFFFFFFF)
                counts = pa.record_batch(
                    {"cue": unique_cues.view(np.int64), "documents": doc_counts}
                )
                yield (
                    counts
                    if cue_lookup is None
                    else counts.filter(cue_lookup.find(unique_cues) >= 0)
                )

    partial_counts = df.select("text").mapInArrow(
        count_documents, "cue bigint, documents bigint"
    )
    return partial_counts.groupBy("cue").agg(F.sum("documents").alias("documents"))


def _sample_bags(labelled: DataFrame, cues: np.ndarray, max_size: int) -> noisy_or.Bags:
    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructArray]:
        cue_lookup = KeyIndex(cues)
        class_cache = CharacterClassCache()
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                sentences = SentenceBatch(batch["text"][chunk], class_cache)
                sentence_indices, cue_indices = sentences.find(cue_lookup)
                offsets = np.searchsorted(sentence_indices, sentences.offsets)
                yield struct_array(
                    sentence=list_array(offsets, sentence_indices),
                    cue=list_array(offsets, cue_indices),
                )

    schema = "sentence array<bigint>, cue array<bigint>"
    bags = with_kernel_columns(labelled, kernel, schema, text=F.col("text"))
    sample = checkpoint_rows(
        bags.withColumn("lot", deterministic_uniform(0, "text")).drop("text")
    )
    fraction = 1.0
    while (size := sample.agg(F.sum(F.size("cue") + 1)).first()[0] or 0) > max_size:
        fraction *= 0.9 * max_size / size
        sample = sample.where(F.col("lot") < fraction)
    return noisy_or.Bags.of(
        sample.toArrow().sort_by([("lot", "ascending"), ("y", "ascending")])
    )
