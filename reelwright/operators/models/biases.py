"""Fit media and user bias terms to ``media_id, mid, score`` ratings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwright.operators.combine import union_labelled
from reelwright.operators.sizing import task_count
from reelwright.operators.skew import join_aggregate
from reelwright.sources.workspace import materialize

RATINGS_PER_TASK = 5_000_000
# Users with more ratings than this are hot keys and are never shuffled to a single task.
PROLIFIC_RATINGS = 20_000


def fit_biases(ratings: DataFrame, num_iterations: int, damping: float) -> DataFrame:
    """Fit media and user biases alternately and return ``side, id, rating_count, bias``.

    Regular users are partitioned once and their biases are computed within each partition, so an
    iteration shuffles only per-media sums. The few hot users use an aggregation and a join instead.
    """
    rating_count, global_mean = ratings.agg(F.count("*"), F.avg("score")).first()
    residual = F.col("score") - F.lit(global_mean).cast("double") - F.col("bias")

    def build_bias_columns(total: Column, count: Column) -> list[Column]:
        return [count.alias("rating_count"), (total / (count + damping)).alias("bias")]

    def compute_biases(df: DataFrame, key: str) -> DataFrame:
        return df.groupBy(key).agg(*build_bias_columns(F.sum(residual), F.count("*")))

    hot_users = materialize(
        ratings.groupBy("mid").count().where(F.col("count") > PROLIFIC_RATINGS)
    )
    hot_ratings = (
        None
        if hot_users.isEmpty()
        else materialize(ratings.join(hot_users, "mid", "left_semi"))
    )
    num_partitions = task_count(ratings.sparkSession, rating_count / RATINGS_PER_TASK)
    regular_ratings = ratings.join(hot_users, "mid", "left_anti").repartition(
        num_partitions, "mid"
    )
    regular_ratings = regular_ratings.sortWithinPartitions("mid").persist()
    user_window = Window.partitionBy("mid")
    user_bias_columns = build_bias_columns(
        F.sum(residual).over(user_window), F.count("*").over(user_window)
    )

    def with_user_bias(media_biases: DataFrame) -> DataFrame:
        df = regular_ratings.join(media_biases, "media_id").select(
            *ratings.columns, *user_bias_columns
        )
        if hot_ratings is None:
            return df
        hot_user_biases = compute_biases(
            hot_ratings.join(media_biases, "media_id"), "mid"
        )
        return df.unionByName(join_aggregate(hot_ratings, hot_user_biases, "mid"))

    try:
        media_biases = materialize(
            compute_biases(ratings.withColumn("bias", F.lit(0.0)), "media_id")
        )
        for _ in range(num_iterations - 1):
            media_biases = materialize(
                compute_biases(with_user_bias(media_biases), "media_id")
            )
    finally:
        regular_ratings.unpersist()
    biases_by_side = {
        "media": media_biases,
        "user": compute_biases(ratings.join(media_biases, "media_id"), "mid"),
    }
    renamed = {
        side: df.toDF("id", "rating_count", "bias")
        for side, df in biases_by_side.items()
    }
    return union_labelled(renamed, "side")
