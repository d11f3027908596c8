"""Helpers for starting streaming queries that store their checkpoints in a warehouse."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfwatch.schemas import Table
from shelfwatch.storage.warehouse import Warehouse


def start(
    writer: DataStreamWriter, warehouse: Warehouse, name: str, interval: str | None
) -> StreamingQuery:
    """Start a query triggered every ``interval`` (e.g. "5 minutes"), or ``availableNow`` if unset."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint_dir = warehouse.path("_streams", name)
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def start_merge_sink(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    merge_batch: Callable[[DataFrame], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``merge_batch``.

    Spark may replay the last batch after a restart. For exactly-once results, ``merge_batch`` must
    write in a single transaction and be idempotent, ignoring rows it has already processed.
    """
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: merge_batch(batch_df)
    )
    return start(writer, warehouse, name, interval)


def start_snapshot_sink(
    aggregate_df: DataFrame, warehouse: Warehouse, table: Table, interval: str | None
) -> StreamingQuery:
    """Overwrite ``table`` with a small streaming aggregate's full result after each micro-batch."""

    def write_snapshot(batch_df: DataFrame, _: int) -> None:
        with warehouse.load() as txn:
            txn.rewrite(table, batch_df)

    warehouse.create_missing(table)
    writer = aggregate_df.writeStream.outputMode("complete").foreachBatch(
        write_snapshot
    )
    return start(writer, warehouse, table.name, interval)
