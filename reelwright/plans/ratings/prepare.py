"""Preparation of a unified ratings table from long and short review scores."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.functions.dates import previous_day, day_start_seconds
from reelwright.functions.sampling import deterministic_uniform
from reelwright.operators.combine import union_labelled
from reelwright.operators.ranking import top_k
from reelwright.plans.defaults import SEED
from reelwright.sources.inputs import Source, read_table
from reelwright.sources.warehouse import KeyedTable, Warehouse

RATING_TABLES = ("long_ratings", "short_ratings")
RATING_COLUMNS = ["media_id", "mid", "score"]
# Minimum score for a rating to count as a like.
MIN_LIKED_SCORE = 8
TEST_FRACTION = 0.2

_LATEST_SCHEMA = "mid bigint, media_id bigint, score int, ctime int, review_id bigint"
_RECENCY_COLUMNS = ("ctime", "review_id", "score")


def read_raw_ratings(spark: SparkSession, source: Source) -> DataFrame:
    """Union both raw rating tables, adding the source table name as ``table``."""
    tables = {name: read_table(spark, source, name) for name in RATING_TABLES}
    return union_labelled(tables, "table")


def deduplicate_ratings(ratings: DataFrame, *extra_columns: str) -> DataFrame:
    """Select distinct ``media_id, mid, score`` plus ``extra_columns``, dropping rows with nulls."""
    return ratings.select(*RATING_COLUMNS, *extra_columns).dropna().distinct()


def read_ratings(spark: SparkSession, source: Source, *extra_columns: str) -> DataFrame:
    """Read and deduplicate both rating tables, keeping all of a user's distinct scores per item."""
    return deduplicate_ratings(read_raw_ratings(spark, source), *extra_columns)


def is_recent(run_date: date) -> Column:
    """Return whether a rating was created since the start of the day before ``run_date``."""
    return F.col("ctime") >= day_start_seconds(previous_day(run_date))


def with_train_test_split(
    ratings: DataFrame, test_share: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``subset`` ('train' or 'test') from a hash of the rating, for a deterministic split."""
    random_value = deterministic_uniform(seed, *RATING_COLUMNS)
    return ratings.withColumn(
        "subset", F.when(random_value < test_share, "test").otherwise("train")
    )


def aggregate_media_scores(ratings: DataFrame) -> DataFrame:
    """Compute ``rating_count`` and ``mean_score`` per media item."""
    return ratings.groupBy("media_id").agg(
        F.count("*").alias("rating_count"), F.avg("score").alias("mean_score")
    )


def union_ratings(spark: SparkSession, source: Source) -> DataFrame:
    """Union and deduplicate the ratings with a non-null user id, flagging their source tables.

    Returns ``media_id, mid, score, in_long, in_short``. Rows with a null media id or score are kept.
    """
    return (
        read_raw_ratings(spark, source)
        .where(F.col("mid").isNotNull())
        .groupBy(RATING_COLUMNS)
        .agg(
            F.max(F.col("table") == "long_ratings").alias("in_long"),
            F.max(F.col("table") == "short_ratings").alias("in_short"),
        )
    )


def split_ratings(
    spark: SparkSession,
    source: Source,
    *,
    test_share: float = TEST_FRACTION,
    seed: int = SEED
) -> DataFrame:
    """Split the ratings into reproducible random training and test sets.

    Returns ``media_id, mid, score, subset``. Row order and partitioning do not affect the split.
    """
    return with_train_test_split(read_ratings(spark, source), test_share, seed)


def merge_latest_ratings(batch: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert a batch into ``latest_ratings``, keyed by user and media item, and return the table.

    The latest rating per key is kept, so the merge is idempotent and independent of batch order.
    """
    keys = ["mid", "media_id"]
    table = KeyedTable(warehouse, "latest_ratings", _LATEST_SCHEMA, keys)

    def keep_latest(old: Column, new: Column) -> Column:
        old_recency, new_recency = (
            F.struct(*(row[name] for name in _RECENCY_COLUMNS)) for row in (old, new)
        )
        return F.when(new_recency > old_recency, new).otherwise(old)

    table.merge(
        top_k(
            batch.dropna(subset=RATING_COLUMNS),
            keys,
            [*map(F.desc, _RECENCY_COLUMNS)],
            1,
        ),
        keep_latest,
    )
    return table.read()


def upsert_latest_ratings(
    spark: SparkSession, source: Source, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert both rating tables, merging the long ratings twice to simulate a retry.

    Returns the table ``latest_ratings``: ``mid, media_id, score, ctime, review_id``.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    long_ratings, short_ratings = (
        read_table(spark, source, name) for name in RATING_TABLES
    )
    merge_latest_ratings(short_ratings, warehouse)
    merge_latest_ratings(long_ratings, warehouse)
    return merge_latest_ratings(long_ratings, warehouse)
