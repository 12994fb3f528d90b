"""Streaming monitors for feed quality and run durations.

Duplicates and matching start or end events can arrive arbitrarily late, so state can never expire. Unbounded state
does not belong in the executors' state stores. It is stored in date-partitioned tables instead, and each micro-batch
reads only the affected partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from quotemill.functions.sql import aliased_columns, with_columns
from quotemill.operators.quality import GATE_COUNTS
from quotemill.operators.runs import RUN_KEY, run_durations, timed_events
from quotemill.operators.skew import join_summary
from quotemill.session import checkpoint
from quotemill.sources.files import stream_table
from quotemill.sources.warehouse import (
    FEED_QUALITY,
    RUN_DURATIONS,
    SEEN_EXTRACTS,
    SEEN_RUN_EVENTS,
    Warehouse,
)
from quotemill.streaming.runner import AVAILABLE_NOW, Pace, replace_groups, run_stream


def _run_incremental_aggregation(
    warehouse: Warehouse,
    events: DataFrame,
    pace: Pace,
    *,
    seen_name: str,
    identity: str,
    group: Sequence[str],
    summarise: Callable[[DataFrame], DataFrame],
    published_name: str,
) -> DataFrame:
    """Append deduplicated events to a state table and re-aggregate the groups affected by each micro-batch."""

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        state_table = warehouse.table(seen_name)
        batch = checkpoint(batch.distinct())
        if partitions := state_table.partitioning.count(batch):
            state_table.append(
                batch.join(state_table.read(partitions), identity, "left_anti"),
                partitions,
            )
            affected_groups = batch.select(*group).distinct()
            output_table = warehouse.table(published_name)
            summaries = summarise(
                join_summary(
                    state_table.read(partitions),
                    affected_groups,
                    group,
                    spread_by=identity,
                    how="left_semi",
                )
            )
            replace_groups(
                output_table,
                summaries,
                affected_groups,
                group,
                partitions if output_table.partitioning else None,
            )

    run_stream(events, warehouse, published_name, process_batch, pace)
    return warehouse.read(published_name)


def _aggregate_daily_quality(extracts: DataFrame) -> DataFrame:
    return with_columns(
        extracts.groupBy("fetch_date").agg(*aliased_columns(**GATE_COUNTS)),
        passed="null_close_count = 0",
    )


def stream_quality_windows(
    warehouse: Warehouse, landing: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Maintain daily quality gate counts. Each extract is counted once, under its fetch date."""
    extracts = stream_table(
        warehouse.spark, landing, "price_extracts", pace.files_per_batch
    )
    return _run_incremental_aggregation(
        warehouse,
        extracts.selectExpr(
            "extract_id", "date(fetched_at) AS fetch_date", "ticker", "close", "volume"
        ),
        pace,
        seen_name=SEEN_EXTRACTS,
        identity="extract_id",
        group=["fetch_date"],
        summarise=_aggregate_daily_quality,
        published_name=FEED_QUALITY,
    )


def stream_run_durations(
    warehouse: Warehouse, landing: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Maintain each attempt's outcome and duration. An attempt is reported as timed out until its end event arrives."""
    return _run_incremental_aggregation(
        warehouse,
        timed_events(
            stream_table(warehouse.spark, landing, "run_logs", pace.files_per_batch)
        ),
        pace,
        seen_name=SEEN_RUN_EVENTS,
        identity="id",
        group=RUN_KEY,
        summarise=run_durations,
        published_name=RUN_DURATIONS,
    )
