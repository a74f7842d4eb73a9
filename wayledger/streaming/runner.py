"""A runner for streaming queries that write to stored tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def run_stream(
    df: DataFrame,
    target: str,
    write_batch: Callable[[DataFrame, str], None],
    every: str | None,
) -> None:
    """Call `write_batch` with each micro-batch and its label until the stream ends or is stopped.

    On restart, Spark replays the uncommitted batch with the same rows and label. Stored tables skip
    labels they have already committed, which gives end-to-end exactly-once semantics.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{target}/checkpoint")
        .foreachBatch(
            lambda batch_df, batch_id: write_batch(batch_df, f"batch_{batch_id}")
        )
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
