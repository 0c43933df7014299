"""Replay stored tables through the streaming queries, to test them or rebuild their output.

Rows arrive in random order over three micro-batches, with a query restart partway through.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelwright.functions.dates import day_start_seconds
from reelwright.operators.sizing import split_count
from reelwright.plans.defaults import SEED, TOP_K
from reelwright.plans.ratings.prepare import RATING_TABLES
from reelwright.plans.text.corpus import load_lexicon
from reelwright.sources.inputs import Source, read_table
from reelwright.sources.warehouse import Warehouse
from reelwright.sources.workspace import new_scratch_path
from reelwright.streaming import loads, summaries
from reelwright.streaming.inbox import Inbox

# Number of micro-batches before and after the restart.
BATCHES_PER_START = (2, 1)


def replay(
    spark: SparkSession,
    source: Source,
    tables: Sequence[str],
    start_query: Callable[[Inbox], StreamingQuery],
) -> Warehouse:
    """Replay entire tables through a streaming query and return its scratch warehouse."""
    source_dfs = {table: read_table(spark, source, table) for table in tables}
    files_per_batch = max(1, *map(split_count, source_dfs.values()))
    inbox = Inbox(
        new_scratch_path(spark),
        Warehouse.scratch(spark),
        files_per_batch=files_per_batch,
    )
    split_weights = [float(num_batches) for num_batches in BATCHES_PER_START]
    splits_by_table = {
        table: df.randomSplit(split_weights, SEED) for table, df in source_dfs.items()
    }
    for run_index, num_batches in enumerate(BATCHES_PER_START):
        for table, splits in splits_by_table.items():
            split_df = splits[run_index].repartition(num_batches * files_per_batch)
            split_df.write.parquet(inbox.path(table), mode="append")
        start_query(inbox).awaitTermination()
    return inbox.warehouse


def stream_ingest_short_reviews(spark: SparkSession, source: Source) -> DataFrame:
    """Stream the short reviews into a day-partitioned table with exactly-once semantics.

    Returns ``_id, review_id, media_id, comment_detail, day``.
    """
    warehouse = replay(spark, source, ["short_reviews"], loads.start_short_review_load)
    return loads.read_sink_table(warehouse, loads.SHORT_REVIEWS)


def stream_ingest_long_reviews(
    spark: SparkSession, source: Source, *, since: date = date(2018, 11, 19)
) -> DataFrame:
    """Stream long review texts and summaries, and load each review once both have arrived.

    Summaries written before ``since`` are ignored. Returns ``_id, review_id, media_id,
    comment_detail``.
    """
    start_query = partial(
        loads.start_long_review_load, cutoff_ms=day_start_seconds(since) * 1000
    )
    warehouse = replay(
        spark, source, ["review_summaries", "review_details"], start_query
    )
    return loads.read_sink_table(warehouse, loads.LONG_REVIEWS)


def stream_word_cloud(
    spark: SparkSession, source: Source, *, k: int = TOP_K
) -> DataFrame:
    """Stream the long reviews and incrementally update each media's word cloud.

    Returns ``media_id, word, word_num`` as of the last batch.
    """
    start_query = partial(
        summaries.start_word_cloud, lexicon=load_lexicon(spark, source), k=k
    )
    warehouse = replay(spark, source, ["review_details"], start_query)
    return warehouse.read(summaries.WORD_CLOUD.name).drop("rank")


def stream_daily_review_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Stream the short reviews and count them per media and day, including late arrivals.

    Returns ``media_id, day, review_count, late_count``. A review is late if it was crawled more
    than a day after it was written.
    """
    warehouse = replay(
        spark, source, ["short_reviews"], summaries.start_daily_review_counts
    )
    return warehouse.read(summaries.REVIEW_COUNTS.name)


def stream_rating_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Stream both rating feeds and incrementally update each media's rating count and mean score.

    Returns ``media_id, rating_count, mean_score``. Duplicate ratings are counted once.
    """
    warehouse = replay(spark, source, RATING_TABLES, summaries.start_rating_summary)
    return warehouse.read(summaries.RATING_SUMMARY.name)


def stream_catalog_upsert(spark: SparkSession, source: Source) -> DataFrame:
    """Stream the portal's crawl records and upsert each season's current state.

    Returns one row per ``season_id`` with the values from its latest crawl and its
    ``first_seen`` date.
    """
    warehouse = replay(spark, source, ["catalog_portal"], summaries.start_portal_state)
    return warehouse.read(summaries.PORTAL_STATE.name)
