"""Queries over the append-only run log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from quotemill.functions.sql import aliased_columns, with_columns
from quotemill.operators.ordering import sort_into_range_partitions

RUN_KEY = ("job_name", "execution_date")
TIME_LIMIT_SECONDS = 3600


def run_outcomes(log_df: DataFrame) -> DataFrame:
    """Return attempt counts, final status, and the latest record count and error per job and execution date."""

    def build_latest_expr(column: str, condition: str = "true") -> str:
        return f"max_by({column}, struct(created_at, id)) FILTER (WHERE {condition})"

    return log_df.groupBy(*RUN_KEY).agg(
        *aliased_columns(
            attempts="count_if(status = 'RUNNING')",
            failures="count_if(status = 'FAILED')",
            successes="count_if(status = 'SUCCESS')",
            final_status=build_latest_expr("status"),
            records_processed=build_latest_expr(
                "bigint(records_processed)", "status = 'SUCCESS'"
            ),
            last_error=build_latest_expr("error_message", "status = 'FAILED'"),
        )
    )


def timed_events(log_df: DataFrame) -> DataFrame:
    """Return the attempt start and end events that have a non-null timestamp."""
    events = log_df.filter(
        "created_at IS NOT NULL AND status IN ('RUNNING', 'SUCCESS', 'FAILED')"
    )
    return events.select("id", *RUN_KEY, "status", "created_at")


def run_durations(
    events: DataFrame, timeout_seconds: int = TIME_LIMIT_SECONDS
) -> DataFrame:
    """Match each start event to the first end event at or after it for the same job and date, within the timeout.

    This as-of join uses windows instead of generating start/end pairs. Events are sorted into evenly sized range
    partitions, so a skewed job is spread over many tasks, even if all its rows share a timestamp. Each start uses the
    next end event in its own partition, falling back to the earliest one in any later partition.
    """
    grouped_ends = events.filter("status <> 'RUNNING'").groupBy(*RUN_KEY, "created_at")
    ends_df = grouped_ends.agg(
        *aliased_columns(ending="min(struct(created_at, id, status))")
    )
    combined_df = (
        events.filter("status = 'RUNNING'")
        .drop("status")
        .unionByName(ends_df, allowMissingColumns=True)
    )
    partitioned_df = sort_into_range_partitions(
        combined_df, [*RUN_KEY, "created_at", asc_nulls_last("id")]
    )
    partition_keys = [*RUN_KEY, "_slice"]

    def build_next_end_expr(order_by: str, partition_by: Sequence[str]) -> str:
        frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return f"min(ending) OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {order_by} DESC {frame})"

    partition_ends_df = partitioned_df.groupBy(*partition_keys).agg(
        *aliased_columns(ending="min(ending)")
    )
    fallback_ends_df = partition_ends_df.selectExpr(
        *partition_keys, f"{build_next_end_expr('_slice', RUN_KEY)} AS later"
    )
    starts_df = with_columns(
        partitioned_df, ending=build_next_end_expr("_row", partition_keys)
    ).filter("id IS NOT NULL")
    matched_df = with_columns(
        starts_df.join(fallback_ends_df, partition_keys),
        ending="coalesce(ending, later)",
    )

    duration_expr = (
        "((ending.created_at - created_at) div INTERVAL '0.000001' SECOND) / 1e6"
    )
    within_timeout = f"{duration_expr} <= {timeout_seconds:d}"
    return matched_df.selectExpr(
        "id AS start_id",
        *RUN_KEY,
        "created_at AS start_time",
        f"if({within_timeout}, ending.status, 'TIMED_OUT') AS outcome",
        f"if({within_timeout}, {duration_expr}, NULL) AS duration_seconds",
    )
