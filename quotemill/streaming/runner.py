"""Shared helpers for running streaming queries and writing their output."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from quotemill.operators.skew import join_summary
from quotemill.sources.table import Table
from quotemill.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Pace:
    """Trigger settings for a stream. By default, it processes all available files in one batch and stops.

    Set ``every`` to an interval such as ``"5 minutes"`` to poll for new files until the stream is stopped.
    """

    files_per_batch: int | None = None
    every: str | None = None


AVAILABLE_NOW = Pace()


def run_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    batch_handler: Callable[[DataFrame, int], None],
    pace: Pace,
) -> None:
    """Call ``batch_handler`` on each micro-batch, resuming from the checkpoint for ``name``.

    An interrupted batch is replayed on restart, so handlers must be idempotent.
    """
    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", warehouse.checkpoint_folder(name)
    )
    query = writer.trigger(**trigger).foreachBatch(batch_handler).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def replace_groups(
    table: Table,
    updates: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    partitions: Collection[str] | None = None,
) -> None:
    """Replace the rows of ``groups`` in ``table`` with ``updates``. Groups with no new rows are deleted."""
    merged = updates.unionByName(
        join_summary(
            table.read(partitions), groups, keys, spread_by="*", how="left_anti"
        )
    )
    if partitions is None:
        table.replace(merged)
    else:
        table.replace_periods(merged, partitions)
