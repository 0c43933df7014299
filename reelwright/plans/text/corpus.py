"""Corpus readers and word count helpers shared by the text jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.operators.ranking import top_k
from reelwright.operators.sizing import ensure_min_partitions
from reelwright.operators.text.segmentation import Lexicon
from reelwright.plans.ingest.reviews import long_reviews, short_reviews
from reelwright.sources.inputs import Source, read_table

_READERS = {
    "long": ("review_details", long_reviews),
    "short": ("short_reviews", short_reviews),
}


def load_lexicon(
    spark: SparkSession, source: Source, with_stop_words: bool = True
) -> Lexicon:
    """Load the site's lexicon, including its stop words by default."""
    stop_words = read_table(spark, source, "stop_words") if with_stop_words else None
    return Lexicon(read_table(spark, source, "lexicon"), stop_words)


def read_review_texts(spark: SparkSession, source: Source, kind: str) -> DataFrame:
    """Read the crawled reviews of the given kind, with the review body in the ``text`` column."""
    table_name, parse_reviews = _READERS[kind]
    reviews = parse_reviews(
        ensure_min_partitions(read_table(spark, source, table_name))
    )
    return reviews.withColumnRenamed("comment_detail", "text")


def count_words(texts: DataFrame, lexicon: Lexicon, key: str) -> DataFrame:
    """Count content word occurrences per non-null key, returning ``key, word, word_num``."""
    valid_texts = texts.select(key, "text").where(
        F.col(key).isNotNull() & F.col("text").isNotNull()
    )
    return (
        lexicon.content_words(valid_texts)
        .groupBy(key, "word")
        .agg(F.count("*").alias("word_num"))
    )


def rank_top_words(word_counts: DataFrame, key: str, k: int) -> DataFrame:
    """Return the ``k`` most frequent words per key with their ``rank``.

    Ties are broken by word in ascending order.
    """
    return top_k(word_counts, key, [F.desc("word_num"), "word"], k)


def get_top_words(word_counts: DataFrame, key: str, k: int) -> DataFrame:
    """Return the result of ``rank_top_words`` without the ``rank`` column."""
    return rank_top_words(word_counts, key, k).drop("rank")
