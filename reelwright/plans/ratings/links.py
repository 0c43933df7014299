"""Referential integrity checks from ratings to users, reviews and the catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.operators.combine import union_labelled
from reelwright.operators.skew import join_aggregate
from reelwright.plans.ratings.prepare import read_raw_ratings
from reelwright.sources.inputs import Source, read_table

_REVIEW_COLLECTIONS = {
    "long_ratings": "review_details",
    "short_ratings": "short_reviews",
}


def audit_rating_links(spark: SparkSession, source: Source) -> DataFrame:
    """Count ratings with a null user id, no matching review or no matching catalogue entry.

    Downstream models, word statistics and media lists silently drop these rows, so an increase
    indicates a failing crawl. Returns ``rating_table, row_count, without_user, without_review,
    without_listing``.
    """
    review_ids = {
        table: read_table(spark, source, collection).select("review_id")
        for table, collection in _REVIEW_COLLECTIONS.items()
    }
    reference_keys = {
        "review": union_labelled(review_ids, "table"),
        "listing": read_table(spark, source, "catalog_main").select("media_id"),
    }
    ratings = read_raw_ratings(spark, source)
    for name, keys in reference_keys.items():
        lookup = keys.distinct().withColumn(name, F.lit(True))
        ratings = join_aggregate(ratings, lookup, keys.columns, "left")
    return ratings.groupBy(F.col("table").alias("rating_table")).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.isnull("mid")).alias("without_user"),
        *(
            F.count_if(F.isnull(name)).alias(f"without_{name}")
            for name in reference_keys
        ),
    )
