"""Streaming queries that incrementally maintain keyed warehouse tables.

Running aggregates are held in Spark's state store, and each micro-batch upserts only those that
changed. Every upsert is idempotent, so a batch can safely be retried after a failure.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelwright.functions.dates import SECONDS_PER_DAY, to_epoch_seconds, to_local_date
from reelwright.operators.combine import union_all
from reelwright.operators.text.segmentation import Lexicon
from reelwright.plans.catalog.listings import is_complete_portal_row
from reelwright.plans.defaults import TOP_K
from reelwright.plans.ingest.reviews import long_reviews, short_reviews
from reelwright.plans.ratings.prepare import (
    RATING_TABLES,
    deduplicate_ratings,
    aggregate_media_scores,
)
from reelwright.plans.text.corpus import rank_top_words, get_top_words, count_words
from reelwright.sources.warehouse import KeyedTable, TableSpec
from reelwright.sources.workspace import temporary_table
from reelwright.streaming.inbox import Inbox

WORD_CLOUD = TableSpec(
    "streamed_word_cloud", "media_id bigint, word string, word_num bigint, rank int"
)
REVIEW_COUNTS = TableSpec(
    "daily_review_counts",
    "media_id bigint, day date, review_count bigint, late_count bigint",
)
RATING_SUMMARY = TableSpec(
    "rating_summary", "media_id bigint, rating_count bigint, mean_score double"
)
PORTAL_STATE = TableSpec(
    "portal_state",
    """season_id string, id bigint, title string, region string, views bigint, score double,
    create_date date, first_seen date""",
)


def start_word_cloud(
    inbox: Inbox, *, lexicon: Lexicon, k: int = TOP_K
) -> StreamingQuery:
    """Maintain the ``k`` most frequent words in each media's long reviews.

    Counts never decrease, so the new top k can be derived from the previous top k and the counts
    updated in a batch. Only the word clouds of media in that batch are written.
    """
    table = KeyedTable(
        inbox.warehouse, *WORD_CLOUD, keys=["media_id", "rank"]
    ).declare()
    texts_df = long_reviews(inbox.read("review_details")).withColumnRenamed(
        "comment_detail", "text"
    )

    def upsert_batch(batch_df: DataFrame) -> None:
        with temporary_table(
            get_top_words(batch_df, "media_id", k), inbox.warehouse.spark
        ) as updates_df:
            existing_df = (
                table.read().join(updates_df, "media_id", "left_semi").drop("rank")
            )
            grouped_candidates = updates_df.unionByName(existing_df).groupBy(
                "media_id", "word"
            )
            latest_counts_df = grouped_candidates.agg(
                F.max("word_num").alias("word_num")
            )
            table.merge(rank_top_words(latest_counts_df, "media_id", k))

    return _start_batch_sink(
        count_words(texts_df, lexicon, "media_id"), upsert_batch, inbox, WORD_CLOUD
    )


def start_daily_review_counts(inbox: Inbox) -> StreamingQuery:
    """Maintain counts per media and day of all short reviews and those crawled over a day late."""
    table = KeyedTable(
        inbox.warehouse, *REVIEW_COUNTS, keys=["media_id", "day"]
    ).declare()
    is_late = to_epoch_seconds(F.col("crawled_at")) - F.col("ctime") > SECONDS_PER_DAY
    counts_df = (
        short_reviews(inbox.read("short_reviews"))
        .dropna(subset=["media_id", "ctime"])
        .groupBy("media_id", to_local_date(F.col("ctime")).alias("day"))
        .agg(
            F.count("*").alias("review_count"), F.count_if(is_late).alias("late_count")
        )
    )
    return _start_batch_sink(counts_df, table.merge, inbox, REVIEW_COUNTS)


def start_rating_summary(inbox: Inbox) -> StreamingQuery:
    """Maintain each media's rating count and mean score, deduplicating across both feeds."""
    table = KeyedTable(inbox.warehouse, *RATING_SUMMARY, keys=["media_id"]).declare()
    ratings_df = deduplicate_ratings(union_all(map(inbox.read, RATING_TABLES)))
    return _start_batch_sink(
        aggregate_media_scores(ratings_df), table.merge, inbox, RATING_SUMMARY
    )


def start_portal_state(inbox: Inbox) -> StreamingQuery:
    """Maintain the latest crawl record and first-seen date for each portal season."""
    table = KeyedTable(inbox.warehouse, *PORTAL_STATE, keys=["season_id"]).declare()
    portal_df = inbox.read("catalog_portal").dropna(subset=["season_id", "create_date"])
    crawl_record = F.struct("create_date", "id", "title", "region", "views", "score")

    def merge_records(old: Column, new: Column) -> Column:
        old_version, new_version = (
            F.struct(row["create_date"], row["id"]) for row in (old, new)
        )
        latest_record = F.when(new_version > old_version, new).otherwise(old)
        return latest_record.withField(
            "first_seen", F.least(old["first_seen"], new["first_seen"])
        )

    def upsert_batch(batch_df: DataFrame) -> None:
        seasons_df = batch_df.groupBy("season_id").agg(
            F.max(crawl_record).alias("crawl"), F.min("create_date").alias("first_seen")
        )
        table.merge(
            seasons_df.select("season_id", "crawl.*", "first_seen"), merge_records
        )

    return _start_batch_sink(
        portal_df.where(is_complete_portal_row()), upsert_batch, inbox, PORTAL_STATE
    )


def _start_batch_sink(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame], None],
    inbox: Inbox,
    spec: TableSpec,
) -> StreamingQuery:
    return inbox.start_batches(
        stream_df, lambda batch_df, _: write_batch(batch_df), spec.name
    )
