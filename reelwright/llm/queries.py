"""Queries that run each corpus operator on its full table with production settings.

The operators return texts, ids and spans. These queries reduce large outputs to digests, so that
two runs or two releases of a corpus can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.llm.dedup import exact, jaccard, substrings
from reelwright.llm.filters import language, toxicity
from reelwright.llm.pages.differencing import extract_main_text
from reelwright.llm.search.posting_lists import find_nearest_neighbors
from reelwright.llm.tokens import attribution, bpe, packing
from reelwright.llm.tokens.vocabulary import Vocabulary

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2
TOXICITY_THRESHOLD = 0.3
QUERY_SAMPLE_INTERVAL = 20


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` in ``folder`` with all its columns."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out() -> Column:
    """Return a predicate for the deterministic 25% holdout set that is excluded from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, and locate its offending sentences."""
    documents = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_corpus_table(spark, folder, "labels").where(~held_out())
    model = toxicity.train(toxicity.attach_labels(documents, labels))
    return toxicity.score(
        documents, model, sentence_threshold=TOXICITY_THRESHOLD
    ).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "offending",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document."""
    documents = read_corpus_table(spark, folder, "documents")
    predictions = language.detect_language(
        documents, language.train(documents.where(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "code_bits"
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Map every document to the one that is retained from its group of exact duplicates."""
    return exact.deduplicate(read_corpus_table(spark, folder, "documents"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicates connected by a five-word shingle Jaccard similarity of at least 0.8."""
    return jaccard.find_near_duplicate_groups(
        read_corpus_table(spark, folder, "documents")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate passages of 20 or more words, and return a digest of the remaining words."""
    documents = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return substrings.remove_duplicate_passages(documents).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the article text of every crawled page."""
    return extract_main_text(read_corpus_table(spark, folder, "pages"))


def embedding_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the approximate top 20 neighbors by inner product for every 20th embedding."""
    embeddings = read_corpus_table(spark, folder, "embeddings")
    return find_nearest_neighbors(
        embeddings, is_query=F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0
    )


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of its token ids and decoded text."""
    vocabulary = Vocabulary.load(tokenizer)
    encoded = bpe.encode(
        read_corpus_table(spark, folder, "documents"), vocabulary, packed=True
    )
    return bpe.decode(encoded, vocabulary).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts(
    spark: SparkSession, folder: str, tokenizer: str | None = None
) -> DataFrame:
    """Count every document's tokens and attribute them to its lines."""
    documents = read_corpus_table(spark, folder, "documents")
    counts = attribution.count_tokens(documents, Vocabulary.load(tokenizer))
    return counts.select("doc_id", "n_tokens", "n_unattributed", "section_tokens")


def packed_sequences(
    spark: SparkSession, folder: str, tokenizer: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens, and return each piece's placement."""
    documents = read_corpus_table(spark, folder, "documents")
    pieces = build_checksummed_pieces(documents, tokenizer).drop("token_ids")
    return packing.pack_pieces(pieces, SEQUENCE_TOKENS)


def build_checksummed_pieces(
    documents: DataFrame, tokenizer: str | None = None
) -> DataFrame:
    """Split ``documents`` into pieces that fit in a sequence, with token ids and their checksum."""
    vocabulary = Vocabulary.load(tokenizer)
    pieces = packing.split_into_pieces(
        documents, vocabulary, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pieces.withColumn("ids_crc32", F.crc32("token_ids"))
