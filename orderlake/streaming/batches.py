"""Run a function on each micro-batch of a stream, with a run id that is stable across replays."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def for_each_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, str], object],
    checkpoint: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls `handler(batch_df, run_id)` on each micro-batch.

    If the query stops before committing a batch, Spark replays it with the same rows and `run_id`.
    Run ids differ between checkpoints. Without a trigger `interval` such as "5 minutes", the query
    processes all available data and stops, which suits an hourly schedule.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if query_id is None:
            raise RuntimeError(
                "Spark did not say which streaming query this batch belongs to."
            )
        handler(batch_df, f"stream-{query_id}-{batch_id:010d}")

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    return writer.foreachBatch(handle_batch).trigger(**trigger).start()
