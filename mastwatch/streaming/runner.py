"""Helpers for starting streaming queries that write micro-batches to a warehouse."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from mastwatch.session import cached, checkpoint_reliably
from mastwatch.sources.warehouse import Warehouse

# Handles one micro-batch. The idempotency token is stable across retries of that batch.
BatchHandler = Callable[[DataFrame, str], object]

# A processing-time interval, or AVAILABLE_NOW to process all available data and then stop.
Trigger = timedelta | Literal["until drained"]
AVAILABLE_NOW = "until drained"
ZERO_INTERVAL = timedelta(0)


def start(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    handler: BatchHandler,
    trigger: Trigger = ZERO_INTERVAL,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``handler`` on every micro-batch, checkpointing under ``name`` in the warehouse.

    A stateful query is pinned to the ``spark.sql.shuffle.partitions`` value from its first run.
    """
    checkpoint_path = (warehouse.root / "checkpoints" / name).path

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Batch IDs reset with a new checkpoint, so include the query ID to keep tokens unique.
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if output_mode == "update":
            # Spark commits state as the batch is read. Materialise it, since a retried write would skip the read.
            batch = checkpoint_reliably(batch)
        handler(batch, f"{name}.{query_id[:8]}.{batch_id}")

    writer = stream.writeStream.queryName(checkpoint_path).option(
        "checkpointLocation", checkpoint_path
    )
    if trigger == AVAILABLE_NOW:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{trigger.total_seconds():f} seconds")
    return writer.outputMode(output_mode).foreachBatch(process_batch).start()


def with_cached_batch(handler: BatchHandler) -> BatchHandler:
    """Wrap ``handler`` to cache each micro-batch, so repeated reads do not recompute it."""

    def wrapper(batch: DataFrame, token: str) -> None:
        with cached(batch):
            handler(batch, token)

    return wrapper
