"""Data quality checks for the crawled collections and the daily load."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.functions.dates import (
    is_at_or_after,
    previous_day,
    to_epoch_seconds,
    to_local_date,
)
from reelwright.functions.ids import extract_media_id, parse_numeric_id
from reelwright.operators.combine import union_labelled
from reelwright.operators.sizing import ensure_min_partitions, run_concurrently
from reelwright.plans.defaults import RUN_DATE
from reelwright.plans.ingest.catch_up import LOAD_TIME
from reelwright.plans.ingest.reviews import with_join_key
from reelwright.sources.inputs import Files, Source, read_table
from reelwright.sources.warehouse import Warehouse
from reelwright.sources.workspace import materialize, new_scratch_path

COLLECTIONS = ("review_summaries", "review_details", "short_reviews")


def orphan_review_details(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = RUN_DATE,
    cutoff_ms: int = 0,
) -> DataFrame:
    """Find long review details that are never loaded because they have no matching summary.

    Summaries from before the cutoff are ignored; those with a null ``ctime`` are kept. Returns
    ``_id, review_id, media_id`` as crawled, and the ``day`` that the run loads.
    """
    is_eligible = is_at_or_after(F.col("ctime"), cutoff_ms) | F.col("ctime").isNull()
    summaries = with_join_key(
        read_table(spark, source, "review_summaries").where(is_eligible)
    )
    return (
        with_join_key(read_table(spark, source, "review_details"))
        .join(summaries, "number", "left_anti")
        .select(
            "_id", "review_id", "media_id", F.lit(previous_day(run_date)).alias("day")
        )
    )


def audit_daily_ingest(
    spark: SparkSession, source: Source, *, run_date: date = RUN_DATE, runs: int = 29
) -> DataFrame:
    """Count short reviews missed or duplicated by the last ``runs`` cutoff-based daily loads.

    A review is loaded by every run from the first one after its crawl to the one on the day after
    it was written, so the load count is a date difference. Returns ``day, missed, loaded_once,
    loaded_repeatedly``, grouped by review creation date.
    """
    review_day = to_local_date(F.col("ctime"))
    crawl_day = to_local_date(
        to_epoch_seconds(F.col("crawled_at")) - LOAD_TIME.hour * 3_600
    )
    first_run = F.greatest(
        F.date_add(crawl_day, 1), F.lit(run_date - timedelta(days=runs - 1))
    )
    last_run = F.least(F.date_add(review_day, 1), F.lit(run_date))
    load_count = F.col("loads")
    return (
        read_table(spark, source, "short_reviews")
        .where(F.col("ctime").isNotNull() & F.col("crawled_at").isNotNull())
        .select(
            review_day.alias("day"),
            (F.datediff(last_run, first_run) + 1).alias("loads"),
        )
        .groupBy("day")
        .agg(
            F.count_if(load_count < 1).alias("missed"),
            F.count_if(load_count == 1).alias("loaded_once"),
            F.count_if(load_count > 1).alias("loaded_repeatedly"),
        )
    )


def quarantine_documents(
    spark: SparkSession, source: Source, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write valid documents to per-collection tables and invalid ones to a quarantine table.

    The quarantine table has one row per document and failed check, with the document as JSON.
    Returns its ``collection, _id, problem``.
    """
    warehouse = warehouse or Warehouse.scratch(spark)

    def validate_collection(collection: str) -> DataFrame:
        documents = read_table(spark, source, collection)
        checked = _with_failed_checks(collection, documents)
        accepted = checked.where(F.size("problems") == 0).select(documents.columns)
        warehouse.replace(f"accepted_{collection}", accepted)
        return checked.select(
            "_id",
            F.explode("problems").alias("problem"),
            F.to_json(F.struct(documents.columns)).alias("document"),
        )

    quarantined = union_labelled(
        run_concurrently(validate_collection, COLLECTIONS), "collection"
    )
    return warehouse.replace("quarantined_documents", quarantined).drop("document")


def validate_review_documents(
    spark: SparkSession, source: Source, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Snapshot the collections as JSON Lines and quarantine the snapshot's invalid documents.

    The checks read each collection several times; a snapshot keeps those reads consistent while
    the crawler is writing. Returns ``collection, _id, problem``, where the problem is bad_id,
    repeated_id, bad_media_id, no_review_id, no_text or bad_ctime.
    """
    snapshot = Files(spark, new_scratch_path(spark), "json")
    collections = {
        name: ensure_min_partitions(read_table(spark, source, name))
        for name in COLLECTIONS
    }
    run_concurrently(lambda name: snapshot.write(name, collections[name]), collections)
    return quarantine_documents(spark, snapshot, warehouse=warehouse)


def _with_failed_checks(collection: str, documents: DataFrame) -> DataFrame:
    """Add ``problems``, the names of the checks that a document fails."""
    document_id = F.col("_id")
    review_id = F.col("review_id")
    column_checks = {
        "media_id": ("bad_media_id", parse_numeric_id(F.col("media_id")).isNull()),
        "review_id": ("no_review_id", review_id.isNull()),
        "comment_detail": ("no_text", F.col("comment_detail").isNull()),
        "content": ("no_text", F.col("content").isNull()),
        "ctime": ("bad_ctime", F.zeroifnull("ctime") <= 0),
    }
    checks = dict(
        check for column, check in column_checks.items() if column in documents.columns
    )
    if collection == "short_reviews":
        has_media_id = extract_media_id(document_id, review_id).isNotNull()
        has_suffix = document_id.endswith(review_id.cast("string"))
        checks["bad_id"] = review_id.isNotNull() & ~(has_media_id & has_suffix)
    else:
        documents = with_join_key(documents)
        # Materialize so Spark can broadcast a small result instead of shuffling the review text.
        duplicate_keys = materialize(
            documents.groupBy("number").count().where(F.col("count") > 1)
        )
        documents = documents.join(duplicate_keys, "number", "left")
        checks |= {
            "bad_id": F.col("number").isNull(),
            "repeated_id": F.col("count").isNotNull(),
        }
    failed_checks = F.array(
        *(F.when(condition, name) for name, condition in checks.items())
    )
    return documents.withColumn("problems", F.array_compact(failed_checks))
