"""Transformations from crawled documents to review rows, and their target tables.

A long review is crawled as two documents, a summary with its timestamp and a detail with its text,
which join on the numeric value of their ids. A short review is a single document.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.functions.ids import extract_media_id, parse_numeric_id
from reelwright.sources.warehouse import DayTable, Warehouse

REVIEW_KINDS = ("long", "short")
REVIEW_COLUMNS = "review_id bigint, media_id bigint, comment_detail string"


def get_or_create_review_tables(warehouse: Warehouse) -> dict[str, DayTable]:
    """Return the ORC table for each review kind, creating it if it does not exist."""
    return {
        kind: DayTable(warehouse, f"{kind}_comments", REVIEW_COLUMNS)
        for kind in REVIEW_KINDS
    }


def with_join_key(documents: DataFrame) -> DataFrame:
    """Add ``number``, the join key for summaries and details; null if ``_id`` cannot be parsed."""
    return documents.withColumn("number", parse_numeric_id(F.col("_id")))


def long_reviews(details: DataFrame) -> DataFrame:
    """Add the ``number`` join key to detail documents and parse ``media_id`` as a number."""
    return with_join_key(details).withColumn(
        "media_id", parse_numeric_id(F.col("media_id"))
    )


def short_reviews(documents: DataFrame) -> DataFrame:
    """Extract ``media_id`` from ``_id`` and rename ``content`` to ``comment_detail``."""
    media_id = extract_media_id(F.col("_id"), F.col("review_id"))
    return documents.withColumn("media_id", media_id).withColumnRenamed(
        "content", "comment_detail"
    )
