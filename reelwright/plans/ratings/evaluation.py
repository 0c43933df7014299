"""Evaluation of the factor model on held-out ratings."""

from collections.abc import Sequence
from datetime import date
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.functions.scores import rmse
from reelwright.operators.combine import union_all, union_labelled
from reelwright.operators.models.factorization import FactorModel, RatingMatrix
from reelwright.operators.sizing import run_concurrently
from reelwright.operators.skew import semi_join
from reelwright.plans.defaults import RUN_DATE, SEED, TOP_K
from reelwright.plans.ratings.factors import report_error
from reelwright.plans.ratings.prepare import (
    MIN_LIKED_SCORE,
    is_recent,
    read_ratings,
    split_ratings,
)
from reelwright.sources.inputs import Source
from reelwright.sources.warehouse import TableStore
from reelwright.sources.workspace import materialize


def als_holdout_predictions(
    spark: SparkSession,
    source: Source,
    *,
    seed: int = SEED,
    serving: TableStore | None = None,
) -> DataFrame:
    """Train on 80% of the ratings, predict all ratings and report the error on the holdout set.

    Returns ``media_id, mid, score, subset, prediction``; the prediction is null where the user or
    the media has no training rating. The error is published as ``als_holdout_error``.
    """
    ratings = materialize(split_ratings(spark, source, seed=seed))
    model = RatingMatrix(ratings.where(F.col("subset") == "train")).fit(seed=seed)
    predictions = model.predict(ratings)
    report_error(
        predictions.where(F.col("subset") == "test"), "als_holdout_error", serving
    )
    return predictions


def als_tuning(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = RUN_DATE,
    factor_counts: Sequence[int] = (5, 10),
    reg_percents: Sequence[int] = (1, 10, 100),
    seed: int = SEED,
) -> DataFrame:
    """Grid-search rank and regularization, testing on ratings since the day before the run.

    Returns ``factor_count, reg_percent, test_count, train_rmse, test_rmse, best`` for every
    combination. ``best`` marks the lowest test RMSE, with ties going to the simpler model.
    """
    ratings = materialize(read_ratings(spark, source, "ctime"))
    is_test = is_recent(run_date)
    matrix = RatingMatrix(ratings.where(~is_test))

    def evaluate(params: tuple[int, int]) -> DataFrame:
        factor_count, reg_percent = params
        model = matrix.fit(
            rank=factor_count, regularization=reg_percent / 100, seed=seed
        )
        train_pred, test_pred = (
            F.when(mask, F.col("prediction")) for mask in (~is_test, is_test)
        )
        metrics = model.predict(ratings).agg(
            F.lit(factor_count).alias("factor_count"),
            F.lit(reg_percent).alias("reg_percent"),
            F.count(test_pred).alias("test_count"),
            rmse(F.col("score"), train_pred).alias("train_rmse"),
            rmse(F.col("score"), test_pred).alias("test_rmse"),
        )
        return materialize(metrics)

    results = union_all(
        run_concurrently(evaluate, product(factor_counts, reg_percents)).values()
    )
    sort_key = F.struct("test_rmse", "factor_count", "reg_percent")
    return results.withColumn("best", sort_key == results.agg(F.min(sort_key)).scalar())


def recommendation_hit_rate(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = RUN_DATE,
    k: int = TOP_K,
    seed: int = SEED,
) -> DataFrame:
    """Count each recommender's top-k hits: recommended media that the user later liked.

    Compares the factor model with a popularity baseline. Both train only on ratings from before
    the previous day and recommend media that the user has not rated. Returns one row of
    ``user_count, target_count, popular_hits, als_hits``.
    """
    ratings = materialize(read_ratings(spark, source, "ctime"))
    train = ratings.where(~is_recent(run_date))
    keys = ["mid", "media_id"]
    has_recent_like = F.max(is_recent(run_date) & (F.col("score") >= MIN_LIKED_SCORE))
    candidates = ratings.groupBy(keys).agg(
        (has_recent_like & F.min(is_recent(run_date))).alias("is_target")
    )
    targets = materialize(
        semi_join(candidates.where("is_target").select(keys), train, "mid")
    )
    trainers = {
        "popular": lambda: _build_popularity_model(train),
        "als": lambda: RatingMatrix(train).fit(seed=seed),
    }
    recs_by_model = run_concurrently(
        lambda name: trainers[name]().top_media(k, targets, train), trainers
    )
    ranked_targets = targets
    for name, recs in recs_by_model.items():
        ranked_targets = ranked_targets.join(
            recs.select(*keys, F.col("rank").alias(name)), keys, "left"
        )
    return ranked_targets.agg(
        F.count_distinct("mid").alias("user_count"),
        F.count("*").alias("target_count"),
        *(F.count(name).alias(f"{name}_hits") for name in recs_by_model),
    )


def _build_popularity_model(ratings: DataFrame) -> FactorModel:
    """Build a rank-one baseline that scores each media item by its rating count for every user."""
    count = F.count("*")
    sides = {
        "user": ratings.groupBy("mid").agg(count, F.array(F.lit(1.0))),
        "media": ratings.groupBy("media_id").agg(count, F.array(count.cast("double"))),
    }
    factors = {
        side: df.toDF("id", "rating_count", "features") for side, df in sides.items()
    }
    return FactorModel(materialize(union_labelled(factors, "side")))
