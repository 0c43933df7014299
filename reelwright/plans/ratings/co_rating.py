"""Item-based collaborative filtering: media are similar if the same users rate them alike."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.operators.similarity.cooccurrence import top_k_by_basket_cosine
from reelwright.operators.voting import recommend_from_neighbors
from reelwright.plans.defaults import TOP_K
from reelwright.plans.ratings.prepare import read_ratings
from reelwright.sources.inputs import Source
from reelwright.sources.workspace import materialize


def similar_media_by_co_rating(
    spark: SparkSession, source: Source, *, k: int = TOP_K
) -> DataFrame:
    """Find each media item's ``k`` nearest neighbors by cosine similarity of rating vectors.

    No model is trained, and all users are included regardless of their rating count. Returns
    ``media_id, compare_media_id, cos_sim, co_raters, rank``.
    """
    neighbors = top_k_by_basket_cosine(_read_mean_user_scores(spark, source), k)
    return neighbors.toDF(
        "media_id", "compare_media_id", "cos_sim", "co_raters", "rank"
    )


def recommend_by_co_rating(
    spark: SparkSession, source: Source, *, k: int = TOP_K
) -> DataFrame:
    """Recommend unrated media to each user from the nearest neighbors of the media they rated.

    Each rated item contributes the user's score, weighted by cosine similarity, to its neighbors.
    Returns ``mid, media_id, strength, rank``.
    """
    mean_scores = _read_mean_user_scores(spark, source)
    history = mean_scores.withColumnRenamed("basket", "user")
    recommendations = recommend_from_neighbors(
        history, top_k_by_basket_cosine(mean_scores, k), k
    )
    return recommendations.toDF("mid", "media_id", "strength", "rank")


def _read_mean_user_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean score per user and media item as ``basket`` (the user), ``id, weight``."""
    mean_scores = (
        read_ratings(spark, source).groupBy("mid", "media_id").agg(F.avg("score"))
    )
    return materialize(mean_scores.toDF("basket", "id", "weight"))
