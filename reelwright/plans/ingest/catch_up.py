"""Incremental daily load by arrival time, so that late-arriving reviews are not lost."""

import logging
from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.functions.dates import SITE_TIMEZONE, previous_day, utc_timestamp
from reelwright.operators.combine import union_labelled
from reelwright.plans.defaults import RUN_DATE
from reelwright.plans.ingest.reviews import (
    REVIEW_KINDS,
    REVIEW_COLUMNS,
    long_reviews,
    short_reviews,
    with_join_key,
)
from reelwright.sources.inputs import Source, read_table
from reelwright.sources.warehouse import DayTable, Warehouse
from reelwright.sources.workspace import materialize

logger = logging.getLogger(__name__)

# Start time of the daily load, in the site's time zone.
LOAD_TIME = time(3, tzinfo=SITE_TIMEZONE)
_COLUMNS = f"_id string, {REVIEW_COLUMNS}, undated boolean"


def load_arrived_reviews(
    spark: SparkSession,
    source: Source,
    *,
    run_time: datetime,
    warehouse: Warehouse,
    kinds: Sequence[str] = REVIEW_KINDS,
) -> DataFrame:
    """Load every review that was crawled before ``run_time`` and is not loaded yet.

    For each kind, overwrites the previous day's partition and then records the run in a ledger.
    An interrupted run is safe to retry: completed kinds are skipped and an incomplete one is
    rewritten. New reviews are selected by a crawl time watermark; those without a crawl time are
    marked ``undated`` and deduplicated against the loaded ids. Returns the rows of both tables.
    """
    run_time = run_time.replace(tzinfo=run_time.tzinfo or SITE_TIMEZONE).astimezone(
        SITE_TIMEZONE
    )
    day = previous_day(run_time.date())
    ledger = warehouse.ledger("review_loads")
    tables = {
        kind: DayTable(warehouse, f"{kind}_comments_by_arrival", _COLUMNS)
        for kind in REVIEW_KINDS
    }
    for kind in kinds:
        completed_runs = [
            datetime.fromisoformat(run) for _, run in ledger.entries(kind, None)
        ]
        if any(run >= run_time for run in completed_runs):
            logger.info("The %s reviews up to %s are already loaded", kind, run_time)
            continue
        watermark = max(
            (run for run in completed_runs if run.date() < run_time.date()),
            default=None,
        )
        loaded = tables[kind].read().where(F.col("day") < day)
        # An interrupted run that was never retried leaves a partition with no ledger entry.
        is_unrecorded = F.col("day") >= watermark.date() if watermark else F.lit(True)
        ids_to_skip = materialize(
            loaded.where(F.col("undated") | is_unrecorded).select("_id")
        )
        pending = _read_arrived_reviews(spark, source, kind, watermark, run_time).join(
            ids_to_skip, "_id", "left_anti"
        )
        tables[kind].replace_partitions(pending.withColumn("day", F.lit(day)))
        ledger.record(kind, run_time.isoformat())
    reviews_by_kind = {
        kind: table.read().drop("undated") for kind, table in tables.items()
    }
    return union_labelled(reviews_by_kind, "kind")


def ingest_reviews_with_restart(
    spark: SparkSession, source: Source, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Simulate failure recovery with three daily loads, interrupting and retrying the second.

    Runs ``load_arrived_reviews`` into a new warehouse. Returns ``kind, _id, review_id, media_id,
    comment_detail, day``, with each document exactly once, as in an uninterrupted run.
    """
    warehouse = Warehouse.scratch(spark)

    def run_daily_load(days_ago: int, kinds: Sequence[str] = REVIEW_KINDS) -> DataFrame:
        run_time = datetime.combine(run_date - timedelta(days=days_ago), LOAD_TIME)
        return load_arrived_reviews(
            spark, source, run_time=run_time, warehouse=warehouse, kinds=kinds
        )

    run_daily_load(days_ago=2)
    run_daily_load(days_ago=1, kinds=REVIEW_KINDS[:1])
    run_daily_load(days_ago=1)
    return run_daily_load(days_ago=0)


def _read_arrived_reviews(
    spark: SparkSession,
    source: Source,
    kind: str,
    since: datetime | None,
    until: datetime,
) -> DataFrame:
    """Read reviews that became complete in ``[since, until)``, and ``undated`` ones that may have."""

    def or_undated(condition: Column) -> Column:
        return condition | F.col("crawled_at").isNull()

    def read_before_cutoff(collection: str) -> DataFrame:
        documents = read_table(spark, source, collection)
        return documents.where(or_undated(F.col("crawled_at") < utc_timestamp(until)))

    is_undated = F.col("crawled_at").isNull()
    is_new = (
        or_undated(F.col("crawled_at") >= utc_timestamp(since))
        if since
        else F.lit(True)
    )
    if kind == "short":
        return short_reviews(
            read_before_cutoff("short_reviews").where(is_new)
        ).withColumn("undated", is_undated)
    # For duplicate summaries, the earliest one determines the arrival time.
    summaries = with_join_key(read_before_cutoff("review_summaries")).groupBy("number")
    summaries = summaries.agg(
        F.min(is_new).alias("late"), F.max(is_undated).alias("unknown")
    )
    details = long_reviews(read_before_cutoff("review_details"))
    # Select reviews using only their ids to avoid shuffling the review text of earlier days.
    completed_ids = (
        details.join(summaries, "number")
        .where(is_new | F.col("late"))
        .select("_id", (is_undated | F.col("unknown")).alias("undated"))
    )
    return details.join(materialize(completed_ids), "_id")
