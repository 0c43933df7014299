"""TF-IDF features for tag lists. Each row with a tag list is one document, regardless of its id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.functions.lists import split_tags, term_frequencies
from reelwright.operators.ranking import global_top_k
from reelwright.operators.similarity.sparse import SparseVectors
from reelwright.operators.skew import join_aggregate
from reelwright.operators.terms import (
    FEATURE_COUNT,
    count_terms,
    idf,
    with_feature_index,
)
from reelwright.sources.inputs import Source, read_table
from reelwright.sources.warehouse import TableStore, publish
from reelwright.sources.workspace import materialize


def read_tag_lists(
    spark: SparkSession, source: Source, keep_trailing: bool = True
) -> DataFrame:
    """Return ``id, terms`` for every row with a non-null tag list."""
    tagged_items = read_table(spark, source, "item_tags").where(
        F.col("metadata").isNotNull()
    )
    return tagged_items.select(
        "id", split_tags(F.col("metadata"), keep_trailing).alias("terms")
    )


def deduplicate_tag_lists(tag_lists: DataFrame) -> DataFrame:
    """Deduplicate by id and sorted tag list so that identical rows are compared only once.

    Drops null ids and adds a ``variant`` hash to distinguish tag lists with the same id.
    """
    sorted_lists = tag_lists.where(F.col("id").isNotNull()).withColumn(
        "terms", F.sort_array("terms")
    )
    return sorted_lists.distinct().withColumn("variant", F.xxhash64("terms"))


def with_row_numbers(tag_lists: DataFrame) -> DataFrame:
    """Drop null ids, sort each tag list and add a unique ``row_no`` to distinguish duplicates."""
    sorted_lists = tag_lists.where(F.col("id").isNotNull()).withColumn(
        "terms", F.sort_array("terms")
    )
    return materialize(
        sorted_lists.withColumn("row_no", F.monotonically_increasing_id())
    )


def build_tag_vectors(tag_lists: DataFrame, corpus: DataFrame) -> SparseVectors:
    """Build TF-IDF vectors using document frequencies from ``corpus``.

    Expects the output of ``deduplicate_tag_lists`` or ``with_row_numbers``.
    """
    return _compute_tf_idf(
        tag_lists, count_terms(corpus), corpus.count(), keep_unknown_tags=True
    )


def build_tag_vectors_from_vocabulary(
    tag_lists: DataFrame, vocabulary: DataFrame, doc_count: int
) -> SparseVectors:
    """Build TF-IDF vectors from a ``term, doc_freq`` vocabulary, ignoring out-of-vocabulary tags.

    Expects the output of ``deduplicate_tag_lists`` or ``with_row_numbers``.
    """
    return _compute_tf_idf(tag_lists, vocabulary, doc_count, keep_unknown_tags=False)


def build_vocabulary(
    tag_lists: DataFrame, size: int = FEATURE_COUNT
) -> tuple[DataFrame, int]:
    """Return a vocabulary of the ``size`` most frequent tags and the document count.

    The vocabulary has columns ``term, occurrences, doc_freq``.
    """
    doc_count, total_occurrences = tag_lists.agg(
        F.count("*"), F.sum(F.size("terms"))
    ).first()
    vocabulary = count_terms(tag_lists)
    if doc_count and total_occurrences > size:
        vocabulary = _get_most_frequent_terms(vocabulary, size)
    return vocabulary, doc_count


def tag_vocabulary(
    spark: SparkSession,
    source: Source,
    *,
    size: int = FEATURE_COUNT,
    serving: TableStore | None = None,
) -> DataFrame:
    """Publish the tag vocabulary with its counts and inverse document frequencies.

    Overwrites and returns ``tag_vocabulary``: ``tag, tag_index, tag_count, doc_freq, idf`` for the
    ``size`` most frequent tags, indexed from 0 with ties broken by tag in ascending order.
    """
    tag_lists = read_tag_lists(spark, source)
    vocabulary = _get_most_frequent_terms(count_terms(tag_lists), size).select(
        F.col("term").alias("tag"),
        F.col("position").cast("int").alias("tag_index"),
        F.col("occurrences").alias("tag_count"),
        "doc_freq",
        idf(F.col("doc_freq"), tag_lists.count()).alias("idf"),
    )
    return publish(vocabulary, "tag_vocabulary", serving)


def item_tag_weights(spark: SparkSession, source: Source) -> DataFrame:
    """Export each row's TF-IDF features in long format, with every tag's hashed feature index.

    Returns ``id, tag, feature_index, tf, weight``. Tags keep separate weights on hash collisions.
    """
    tag_lists = read_tag_lists(spark, source)
    frequencies = F.inline(term_frequencies(F.col("terms")))
    term_counts = tag_lists.where(F.col("id").isNotNull()).select("id", frequencies)
    return join_aggregate(
        term_counts, with_feature_index(count_terms(tag_lists)), "term"
    ).select(
        "id",
        F.col("term").alias("tag"),
        "feature_index",
        "tf",
        (F.col("tf") * idf(F.col("doc_freq"), tag_lists.count())).alias("weight"),
    )


def _get_most_frequent_terms(term_counts: DataFrame, size: int) -> DataFrame:
    return global_top_k(term_counts, [F.desc("occurrences"), "term"], size)


def _compute_tf_idf(
    tag_lists: DataFrame, vocabulary: DataFrame, doc_count: int, keep_unknown_tags: bool
) -> SparseVectors:
    term_counts = tag_lists.select("*", F.inline(term_frequencies(F.col("terms"))))
    join_type = "left" if keep_unknown_tags else "inner"
    doc_freq = F.zeroifnull("doc_freq")
    weights = join_aggregate(
        term_counts, vocabulary.select("term", "doc_freq"), "term", join_type
    ).withColumns(
        {"doc_freq": doc_freq, "weight": F.col("tf") * idf(doc_freq, doc_count)}
    )
    return SparseVectors.of(weights.drop("terms", "tf"))
