"""Streaming loads that append crawled reviews to the warehouse with exactly-once semantics.

The sinks are plain ORC tables in the catalog. Each micro-batch writes to its own partitions, so a
batch retried after a failure overwrites its rows instead of duplicating them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelwright.functions.dates import is_at_or_after, to_local_date
from reelwright.operators.combine import union_all
from reelwright.plans.ingest.reviews import (
    REVIEW_COLUMNS,
    long_reviews,
    short_reviews,
    with_join_key,
)
from reelwright.sources.warehouse import (
    PartitionedTable,
    SnapshotTable,
    TableSpec,
    Warehouse,
)
from reelwright.streaming.inbox import Inbox

SHORT_REVIEWS = TableSpec(
    "streamed_short_comments", f"_id string, {REVIEW_COLUMNS}, day date"
)
LONG_REVIEWS = TableSpec("streamed_long_comments", f"_id string, {REVIEW_COLUMNS}")
PENDING_LONG_REVIEWS = TableSpec(
    "waiting_long_comments", f"number bigint, {LONG_REVIEWS.schema}"
)


def start_short_review_load(inbox: Inbox) -> StreamingQuery:
    """Start a stream that appends short reviews to an ORC table partitioned by review date."""
    sink_table = _open_sink_table(inbox.warehouse, SHORT_REVIEWS)
    reviews_df = short_reviews(inbox.read("short_reviews")).withColumn(
        "day", to_local_date(F.col("ctime"))
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        rebalanced_df = batch_df.hint("rebalance", "day")
        sink_table.replace_partitions(
            rebalanced_df.withColumn("batch_no", F.lit(batch_id))
        )

    return inbox.start(
        reviews_df.writeStream.foreachBatch(write_batch), SHORT_REVIEWS.name
    )


def start_long_review_load(inbox: Inbox, *, cutoff_ms: int = 0) -> StreamingQuery:
    """Append each long review once its text and a summary dated at or after the cutoff arrive.

    The state store holds only one flag per id, indicating whether a summary has arrived. Texts
    that arrive before their summary are buffered in a pending table until they are loaded. A
    stream-stream join without a watermark would instead keep every text in state indefinitely.
    """
    pending_table = SnapshotTable(inbox.warehouse, *PENDING_LONG_REVIEWS)
    sink_table = _open_sink_table(inbox.warehouse, LONG_REVIEWS)
    summaries_df = inbox.read("review_summaries").where(
        is_at_or_after(F.col("ctime"), cutoff_ms)
    )
    texts_df = long_reviews(inbox.read("review_details")).select(
        PENDING_LONG_REVIEWS.columns
    )
    summary_keys_df = with_join_key(summaries_df).select(
        "number", F.lit(True).alias("summarized")
    )
    flags_df = union_all([summary_keys_df, texts_df.select("number")]).groupBy("number")
    flags_df = flags_df.agg(F.max("summarized").alias("summarized"))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The pending table is committed last, so a batch that failed before then is rerun in full.
        if pending_table.has_batch(str(batch_id)):
            return
        ready_keys_df = batch_df.where("summarized").select("number")
        new_texts_df = batch_df.where(F.col("_id").isNotNull()).drop("summarized")
        pending_df = new_texts_df.unionByName(pending_table.read())
        matched_df = pending_df.join(ready_keys_df, "number", "left_semi")
        sink_table.replace_partitions(
            matched_df.withColumn("batch_no", F.lit(batch_id))
        )
        pending_table.replace(
            pending_df.join(ready_keys_df, "number", "left_anti").hint("rebalance"),
            str(batch_id),
        )

    stream_df = union_all([texts_df, flags_df]).where(F.col("number").isNotNull())
    return inbox.start_batches(stream_df, write_batch, LONG_REVIEWS.name)


def read_sink_table(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    """Return the rows that a stream has appended to its sink table so far."""
    return _open_sink_table(warehouse, spec).read().select(spec.columns)


def _open_sink_table(warehouse: Warehouse, spec: TableSpec) -> PartitionedTable:
    partition_cols = "day, batch_no" if "day" in spec.columns else "batch_no"
    return PartitionedTable(
        warehouse, spec.name, f"{spec.schema}, batch_no bigint", partition_cols
    )
