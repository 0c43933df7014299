"""Five-stage pipeline that converts crawled documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)`` that processes the full output of the previous
stage. All stages except the last preserve their input columns. The second stage drops documents
with a null id and deduplicates rows by id. Every stage returns an empty table for empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.llm.cli import main
from reelwright.llm.dedup import exact, jaccard, substrings
from reelwright.llm.filters import language
from reelwright.llm.queries import (
    SEQUENCE_TOKENS,
    build_checksummed_pieces,
    read_corpus_table,
)
from reelwright.llm.tables import deduplicate_by_key, checkpoint_rows
from reelwright.llm.tokens.packing import pack_pieces
from reelwright.sources.workspace import ScratchTables, compute_once

# The top language must be at least as likely as all others combined, including unknown ones.
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has no confident language match.

    The model is trained on documents with a ``lang`` label. If there are none, language detection
    is skipped and only documents without letters are dropped.
    """
    model = language.train(docs)
    if not model.languages:
        return docs.where(language.has_letter("text"))
    scored = language.detect_language(
        docs.select("text", F.struct("*").alias("document")), model
    )
    return scored.where(F.col("score") >= MIN_LANGUAGE_SCORE).select("document.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the largest id; null and empty texts are treated as equal."""
    return _filter_documents(docs, exact.deduplicate(docs).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id per group; all blank texts are retained."""
    return _filter_documents(
        docs, jaccard.find_near_duplicate_groups(docs).where("doc_id = component_id")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of long passages, and drop documents that lose every word."""
    with_metadata = docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("others")
    )
    cleaned = substrings.remove_duplicate_passages(with_metadata).where(
        "n_removed = 0 OR n_removed < n_words"
    )
    updated_columns = {
        "text": F.col("text"),
        "n_chars": F.length("text").cast("bigint"),
    }
    return cleaned.select(
        [
            updated_columns.get(name, F.col("others")[name]).alias(name)
            for name in docs.columns
        ]
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document piece with its token ids and its position in a packed sequence."""
    return pack_pieces(build_checksummed_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, stage_folder: str | None = None) -> DataFrame:
    """Run all stages on the documents table, checkpointing the output of each stage.

    Checkpoints are written to the shared folder and deleted once the next stage completes, so at
    most two exist at a time. If ``stage_folder`` is set, they are retained there instead, and an
    interrupted run resumes after its last completed stage. Use a new folder for each new input.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_output_scratch = ScratchTables(spark)
    for name, stage in STAGES:
        run_stage = partial(stage, spark, docs, sf_dir)
        stage_scratch = ScratchTables(spark)
        output_scratch = ScratchTables(spark)
        with stage_scratch:
            if stage_folder:
                docs = compute_once(spark, f"{stage_folder}/{name}", run_stage)
            else:
                stage_output = run_stage()
                with output_scratch:
                    docs = checkpoint_rows(stage_output)
        stage_scratch.discard()
        previous_output_scratch.discard()
        previous_output_scratch = output_scratch
    return docs


def _filter_documents(docs: DataFrame, retained_docs: DataFrame) -> DataFrame:
    filtered = deduplicate_by_key(docs, "doc_id").join(
        retained_docs.select("doc_id"), "doc_id", "left_semi"
    )
    return filtered.to(docs.schema.toNullable())


if __name__ == "__main__":
    main([run])
