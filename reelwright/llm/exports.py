"""Export the full texts, token ids and pairs that ``queries`` summarizes as digests or groups."""

from pyspark.sql import DataFrame, SparkSession

from reelwright.llm.dedup import jaccard, substrings
from reelwright.llm.queries import (
    END_OF_DOCUMENT_ID,
    SEQUENCE_TOKENS,
    read_corpus_table,
)
from reelwright.llm.tokens import bpe, packing
from reelwright.llm.tokens.vocabulary import Vocabulary


def near_copy_pairs(
    spark: SparkSession, folder: str, threshold: float = 0.8, words_per_shingle: int = 5
) -> DataFrame:
    """Export pairs of distinct shingle sets whose Jaccard similarity meets the threshold."""
    documents = read_corpus_table(spark, folder, "documents")
    return jaccard.find_similar_sets(documents, threshold, words_per_shingle).pairs


def texts_without_repeats(
    spark: SparkSession, folder: str, window: int = 20
) -> DataFrame:
    """Export every text with duplicate passages removed, along with the removed word ranges."""
    documents = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    return substrings.remove_duplicate_passages(documents, window)


def token_ids(
    spark: SparkSession, folder: str, tokenizer: str | None = None
) -> DataFrame:
    """Export the token ids of every document."""
    encoded = bpe.encode(
        read_corpus_table(spark, folder, "documents"), Vocabulary.load(tokenizer)
    )
    return encoded.select("doc_id", "n_tokens", "token_ids")


def training_sequences(
    spark: SparkSession,
    folder: str,
    tokenizer: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT_ID,
) -> DataFrame:
    """Export one row of packed token ids per training sequence, with its documents' offsets."""
    documents = read_corpus_table(spark, folder, "documents")
    pieces = packing.split_into_pieces(
        documents, Vocabulary.load(tokenizer), capacity, end_id
    )
    return packing.assemble_sequences(packing.pack_pieces(pieces, capacity))
