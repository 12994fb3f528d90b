"""The append-only run log."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from quotemill.functions.sql import literal
from quotemill.operators.constraints import apply_defaults
from quotemill.sources.table import Table
from quotemill.sources.warehouse import RUN_LOG, Warehouse

# Job name recorded in the run log for quote response loads.
LOAD_JOB = "stock_data_extraction"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how the tables store timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def append_entries(warehouse: Warehouse, entries_df: DataFrame) -> DataFrame:
    """Append entries with generated ids and the current timestamp, and return the written rows.

    ``entries_df`` must contain at most one row per job and execution date.
    """
    run_log, now = warehouse.table(RUN_LOG), utc_now()
    run_log.append(
        apply_defaults(
            entries_df,
            run_log.schema,
            now,
            (literal(uuid.uuid4().hex), "execution_date", "job_name"),
        )
    )
    return run_log.read().filter(f"created_at = {literal(now)}")


def _append_one(run_log: Table, values: Mapping[str, object]) -> None:
    select_list = ", ".join(
        f"{literal(value)} AS {name}" for name, value in values.items()
    )
    run_log.append(
        apply_defaults(
            run_log.spark.sql(f"SELECT {select_list}"), run_log.schema, utc_now()
        )
    )


def append_entry(warehouse: Warehouse, **values: object) -> None:
    """Append one entry with the given column values."""
    _append_one(warehouse.table(RUN_LOG), values)


def append_batch_entry(
    warehouse: Warehouse, stream_name: str, batch_id: int, **values: object
) -> None:
    """Log a streaming micro-batch idempotently.

    The batch id is stored in the commit metadata, so a replay is detected without scanning the log.
    """
    run_log = warehouse.table(RUN_LOG)
    if run_log.notes.get(stream_name) != batch_id:
        run_log.notes[stream_name] = batch_id
        _append_one(run_log, {"job_name": stream_name, **values})


@dataclass
class JobAttempt:
    """Metrics to log for a job attempt. Setting ``error`` marks the attempt as failed without raising."""

    records: int = 0
    tickers: int | None = None
    error: str | None = None


@contextmanager
def logged_attempt(
    warehouse: Warehouse, job_name: str, execution_date: date
) -> Iterator[JobAttempt]:
    """Log ``RUNNING``, run the block, then log ``SUCCESS`` with its counts or ``FAILED`` with its error."""
    run_fields = {
        "job_name": job_name,
        "execution_date": execution_date,
        "started_at": utc_now(),
    }
    append_entry(warehouse, **run_fields, status="RUNNING", records_processed=0)
    attempt = JobAttempt()

    def log_completion() -> None:
        append_entry(
            warehouse,
            **run_fields,
            status="SUCCESS" if attempt.error is None else "FAILED",
            records_processed=attempt.records,
            tickers_processed=attempt.tickers,
            error_message=attempt.error,
            completed_at=utc_now(),
        )

    try:
        yield attempt
    except Exception as error:
        attempt.error = f"{type(error).__name__}: {error}"
        log_completion()
        raise
    log_completion()
