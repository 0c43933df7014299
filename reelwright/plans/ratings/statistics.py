"""Rating averages, rankings and distinct rater counts that require no trained model."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.functions.dates import to_local_date
from reelwright.operators.combine import union_all
from reelwright.operators.models.biases import fit_biases
from reelwright.operators.ranking import top_k
from reelwright.plans.catalog.listings import read_media_genres
from reelwright.plans.defaults import RUN_DATE, TOP_K
from reelwright.plans.ratings.prepare import (
    is_recent,
    aggregate_media_scores,
    read_raw_ratings,
    read_ratings,
)
from reelwright.sources.inputs import Source
from reelwright.sources.warehouse import Warehouse
from reelwright.sources.workspace import materialize

# 2^13 registers per sketch, for a standard error of about 1.2%.
SKETCH_BITS = 13


def top_rated_media_per_type(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = RUN_DATE,
    k: int = TOP_K,
    min_ratings: int = 5,
) -> DataFrame:
    """Rank the top-rated media in each genre as a fallback for cold-start users.

    Media need at least ``min_ratings`` ratings, and ties are broken by higher rating count.
    Returns ``type_name, media_id, rating_count, mean_score, rank``.
    """
    media_scores = aggregate_media_scores(read_ratings(spark, source)).where(
        F.col("rating_count") >= min_ratings
    )
    candidates = read_media_genres(spark, source, run_date).join(
        media_scores, "media_id"
    )
    order_by = [F.desc("mean_score"), F.desc("rating_count"), "media_id"]
    return top_k(
        candidates.select("type_name", *media_scores.columns), "type_name", order_by, k
    )


def rating_baseline_rmse(
    spark: SparkSession, source: Source, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute the RMSE of the mean-rating baselines that a trained model should outperform.

    Ratings since the start of yesterday form the test set; older ratings form the training set.
    Returns ``model, test_count, rmse`` for the global, per-media and per-user means.

    A group's MSE is the variance of its test scores plus the squared difference between its test
    and training means, so one aggregation evaluates all three models without a join.
    """
    group_keys = {
        "global_mean": F.lit(0),
        "media_mean": F.col("media_id"),
        "user_mean": F.col("mid"),
    }
    test_score = F.when(is_recent(run_date), F.col("score"))
    train_score = F.when(~is_recent(run_date), F.col("score"))
    mse = F.var_pop(test_score) + F.pow(F.avg(test_score) - F.avg(train_score), 2)
    group_errors = (
        read_ratings(spark, source, "ctime")
        .withColumns(group_keys)
        .unpivot(["score", "ctime"], list(group_keys), "model", "key")
        .groupBy("model", "key")
        .agg(F.count(test_score).alias("tests"), mse.alias("mean_error"))
        .where(F.col("mean_error").isNotNull())
    )
    all_models = spark.range(1).select(
        F.explode(F.lit(list(group_keys))).alias("model")
    )
    return (
        union_all([group_errors, all_models])
        .groupBy("model")
        .agg(
            F.zeroifnull(F.sum("tests")).alias("test_count"),
            F.sqrt(F.sum(F.col("tests") * F.col("mean_error")) / F.sum("tests")).alias(
                "rmse"
            ),
        )
    )


def rating_biases(
    spark: SparkSession, source: Source, *, sweeps: int = 10, damping: float = 10.0
) -> DataFrame:
    """Estimate media and user rating biases by alternating damped mean updates.

    Each bias is the sum of the residuals (score minus the global mean and the other side's bias)
    divided by ``rating_count + damping``. Returns ``side, id, rating_count, bias``.
    """
    return fit_biases(materialize(read_ratings(spark, source)), sweeps, damping)


def distinct_raters_approx(
    spark: SparkSession, source: Source, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Estimate the distinct rater count per media and overall (null ``media_id``).

    One HyperLogLog sketch per media and day is stored in ``daily_rater_sketches``, so sketches can
    later be merged over any date range. Returns ``media_id, row_count, raters``.
    """
    daily_sketches = (
        read_raw_ratings(spark, source)
        .where(F.col("media_id").isNotNull() & F.col("mid").isNotNull())
        .groupBy("media_id", to_local_date(F.col("ctime")).alias("day"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("mid", SKETCH_BITS).alias("sketch"),
        )
    )
    stored_sketches = (warehouse or Warehouse.scratch(spark)).replace(
        "daily_rater_sketches", daily_sketches
    )
    return stored_sketches.rollup("media_id").agg(
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("raters"),
    )
