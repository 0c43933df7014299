"""Helpers for streaming files from a landing zone and starting checkpointed queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reelwright.sources.schemas import SCHEMAS
from reelwright.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Inbox:
    """A directory of incoming files, with one subdirectory per table, and its target warehouse.

    With a trigger ``interval`` such as "1 minute", queries run until stopped. Without one, they
    process all available data and terminate, so a scheduler can restart them later.
    """

    folder: str
    warehouse: Warehouse
    format: str = "parquet"
    files_per_batch: int = 1000
    interval: str | None = None

    def path(self, table: str) -> str:
        """Return the landing directory for a table."""
        return f"{self.folder}/{table}"

    def read(self, table: str) -> DataFrame:
        """Read a table's incoming files as a stream, using its declared schema."""
        return self.warehouse.spark.readStream.load(
            self.path(table),
            self.format,
            SCHEMAS[table],
            maxFilesPerTrigger=self.files_per_batch,
        )

    def start(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        """Start a query, or resume it from its checkpoint in the warehouse."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint_dir = f"{self.warehouse.folder}/checkpoints/{name}"
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", checkpoint_dir)
            .start()
        )

    def start_batches(
        self, df: DataFrame, handler: Callable[[DataFrame, int], None], name: str
    ) -> StreamingQuery:
        """Start an update-mode query that calls ``handler`` on each non-empty micro-batch.

        After a failure, a batch may be replayed with the same batch id.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            try:
                # count() evaluates the entire batch once, which commits the streaming state.
                if batch_df.persist().count():
                    handler(batch_df, batch_id)
            finally:
                batch_df.unpersist()

        return self.start(
            df.writeStream.outputMode("update").foreachBatch(process_batch), name
        )
