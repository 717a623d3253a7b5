"""Helpers for running streaming queries with ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch and its ID to ``process_batch``, checkpointing to ``<path>/_progress``.

    With a ``trigger_interval`` such as ``"1 minute"`` the query runs until stopped; otherwise it processes the
    available data and terminates. After a crash Spark replays the last micro-batch with the same ID, so
    ``process_batch`` must be idempotent.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", f"{path}/_progress").start()


def delivery_name(batch_id: int) -> str:
    """Return the name that identifies a micro-batch in a table's journal."""
    return f"batch {batch_id}"
