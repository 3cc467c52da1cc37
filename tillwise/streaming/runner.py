"""Shared streaming utilities: a Parquet file source and idempotent micro-batch upserts."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillwise.sources import files
from tillwise.sources.upserts import Delivery, UpsertFolder

BatchHandler = Callable[[UpsertFolder, Delivery, DataFrame], None]


@dataclass(frozen=True)
class Inbox:
    """A streaming source that reads Parquet files from a directory.

    With an ``interval`` such as ``"1 minute"``, the query keeps polling for new files. Without one,
    it processes the available files, ``files_per_batch`` at a time, and then stops.
    """

    folder: str
    files_per_batch: int | None = None
    interval: str | None = None

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the source directory as a streaming DataFrame."""
        read_options = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        return (
            spark.readStream.schema(schema).options(**read_options).parquet(self.folder)
        )

    def start(self, writer: DataStreamWriter, output: str) -> StreamingQuery:
        """Start the query, storing its checkpoint under ``output`` so the two stay in sync."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint_path = files.join(output, "_progress")
        return (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )


def start_upsert_stream(
    stream_df: DataFrame,
    source: Inbox,
    output: str,
    batch_handler: BatchHandler,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that upserts each micro-batch of ``stream_df`` into the tables in ``output``.

    On restart, Spark may replay the last batch; it is skipped if it was already committed.
    """
    store = UpsertFolder(stream_df.sparkSession, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        delivery = Delivery("stream", batch_id)
        if not store.has_applied(delivery):
            batch_handler(store, delivery, batch_df)
        elif mode != "append":
            # Force evaluation with a no-op write so the aggregation still commits its state.
            batch_df.write.save(format="noop", mode="overwrite")

    return source.start(
        stream_df.writeStream.outputMode(mode).foreachBatch(process_batch), output
    )
