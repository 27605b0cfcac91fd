"""Run Structured Streaming queries that write to live tables."""

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


class LiveTable(Protocol):
    """A stored table updated by micro-batches. Applying a batch must be idempotent."""

    folder: str

    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Transform the input stream into the rows passed to `apply`."""
        return stream_df

    def apply(self, batch_df: DataFrame, batch_id: int) -> None: ...

    def read(self) -> DataFrame: ...


def start_streaming_query(
    stream_df: DataFrame, table: LiveTable, interval: str | None = None
) -> StreamingQuery:
    """Start a query that updates the table, resuming from any checkpoint in its folder.

    With a trigger `interval` such as "1 minute", the query runs until it is stopped. Without one,
    it terminates after processing all data that was available when it started.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        table.changes(stream_df)
        .writeStream.outputMode("update")
        .foreachBatch(table.apply)
        .option("checkpointLocation", f"{table.folder}/_progress")
        .trigger(**trigger)
        .start()
    )


def process_available_batches(stream_df: DataFrame, table: LiveTable) -> DataFrame:
    """Process all available data and return the updated table."""
    query = start_streaming_query(stream_df, table)
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return table.read()
