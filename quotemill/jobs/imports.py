"""Jobs that migrate an existing database into a warehouse without silently dropping rows or duplicating keys."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame

from quotemill.functions.sql import case_when, aliased_columns, struct, with_columns
from quotemill.jobs.checks import QualityFailure
from quotemill.jobs.runlog import utc_now
from quotemill.operators.constraints import (
    apply_defaults,
    get_constraints,
    get_rejected_rows,
    with_known_ticker,
)
from quotemill.operators.merge import BAR_IDENTITY, exclude_keys
from quotemill.operators.quality import check_unique
from quotemill.operators.skew import join_summary
from quotemill.session import checkpoint
from quotemill.sources.files import scan_table
from quotemill.sources.warehouse import (
    BASE_TABLES,
    INDICES,
    METADATA,
    PRICES,
    RUN_LOG,
    Warehouse,
    quarantine_table_name,
)

# The dimension must be loaded first, because the price table's foreign key is checked against its stored rows.
_PRIMARY_KEYS = {
    METADATA: ("ticker",),
    PRICES: BAR_IDENTITY,
    INDICES: ("date", "index_name"),
    RUN_LOG: ("id",),
}

# Maximum number of violations to include in an error message.
_MAX_ERROR_EXAMPLES = 5


def _raise_on_violations(violations_df: DataFrame, message: str) -> None:
    if examples := violations_df.take(_MAX_ERROR_EXAMPLES):
        raise QualityFailure(
            f"{message}: {[row.asDict() for row in examples]}", examples
        )


def _validate_rows(table_name: str, df: DataFrame) -> None:
    _raise_on_violations(
        get_rejected_rows(df, table_name).groupBy("reason").count(),
        f"{table_name} cannot hold some rows",
    )
    if set(_PRIMARY_KEYS[table_name]) <= set(df.columns):
        _raise_on_violations(
            check_unique(df, _PRIMARY_KEYS[table_name]),
            f"the rows for {table_name} repeat keys, such as",
        )


def import_rows(
    warehouse: Warehouse, table_name: str, df: DataFrame, now: datetime | None = None
) -> None:
    """Append rows to a base table, applying defaults for omitted columns and skipping rows that already exist.

    The whole import fails if any row violates a constraint, has a duplicate key, or conflicts with an existing row.
    """
    df, table, primary_key = (
        checkpoint(df),
        warehouse.table(table_name),
        _PRIMARY_KEYS[table_name],
    )
    _validate_rows(table_name, df)
    filled_df = apply_defaults(df, table.schema, now or utc_now(), primary_key)
    values_struct = struct(column for column in table.schema if column in df.columns)
    incoming_df = filled_df.selectExpr(*primary_key, f"{values_struct} AS offered")
    existing_df = table.read().selectExpr(*primary_key, f"{values_struct} AS held")
    _raise_on_violations(
        incoming_df.join(existing_df, list(primary_key))
        .filter("offered <> held")
        .select(*primary_key),
        f"{table_name} holds other values for",
    )
    table.append(exclude_keys(filled_df, existing_df, primary_key))


def adopt_in_place(
    warehouse: Warehouse, source: str, tables: Collection[str] = BASE_TABLES
) -> None:
    """Initialize base tables from existing Parquet data without copying it.

    Rows cannot be quarantined in place, so any violation fails the whole operation.
    """
    for table_name in tables:
        _validate_rows(table_name, scan_table(warehouse.spark, source, table_name))
    warehouse.adopt(source, *tables)


def _with_rejection_reason(
    df: DataFrame, table_name: str, dimension_df: DataFrame | None
) -> DataFrame:
    """Add a rejection ``reason`` column, null for valid rows. Only rows with duplicate keys are ranked."""
    primary_key = _PRIMARY_KEYS[table_name]
    arrival_column = "_arrival"
    constraints = get_constraints(table_name, df.columns)
    conditions = {
        reason: " OR ".join(
            constraint.broken
            for constraint in constraints
            if constraint.violation == violation
        )
        for reason, violation in (
            ("too_long", "too_long"),
            ("missing_value", "not_null"),
        )
    }
    annotated_df = with_columns(
        df,
        _arrival=struct(["created_at IS NULL AS undated", "created_at", df.columns[0]]),
    )
    duplicates_df = join_summary(
        annotated_df,
        check_unique(df, primary_key),
        primary_key,
        spread_by=arrival_column,
        how="left_semi",
    )
    annotated_df = join_summary(
        annotated_df,
        duplicates_df.groupBy(*primary_key).agg(
            *aliased_columns(_first=f"min({arrival_column})")
        ),
        primary_key,
        arrival_column,
        "left",
    )
    if dimension_df is not None:
        annotated_df, conditions["unknown_ticker"] = (
            with_known_ticker(annotated_df, dimension_df),
            "NOT is_known",
        )
    conditions["duplicate_key"] = f"{arrival_column} > _first"
    return annotated_df.selectExpr(*df.columns, f"{case_when(conditions)} AS reason")


def adopt_warehouse(
    warehouse: Warehouse,
    source: str,
    foreign_key: bool = False,
    tables: Collection[str] = BASE_TABLES,
) -> None:
    """Copy base tables into a new warehouse and quarantine invalid rows (see `quarantine_table_name`).

    The rejection reasons are ``too_long`` (oversized string), ``missing_value``, ``unknown_ticker`` (only if
    ``foreign_key`` is set) and ``duplicate_key``. Deduplication keeps the earliest row by creation time, then id. Each
    table is committed after its quarantine table and records its source, so an interrupted run can resume.
    """
    for table_name in (
        table_name for table_name in _PRIMARY_KEYS if table_name in tables
    ):
        table = warehouse.table(table_name)
        if table.notes.get("adopted_from") == source:
            continue
        if not table.read().isEmpty():
            raise FileExistsError(
                f"{table_name} has rows already; import into it instead"
            )
        dimension_df = (
            warehouse.read(METADATA) if foreign_key and table_name == PRICES else None
        )
        checked_df = _with_rejection_reason(
            scan_table(warehouse.spark, source, table_name), table_name, dimension_df
        )
        valid_df = checked_df.filter("reason IS NULL")
        _raise_on_violations(
            check_unique(valid_df, _PRIMARY_KEYS[table_name]),
            f"nothing tells apart the rows for {table_name} with",
        )
        warehouse.table(quarantine_table_name(table_name)).replace(
            checked_df.filter("reason IS NOT NULL")
        )
        table.notes["adopted_from"] = source
        table.replace(apply_defaults(valid_df, table.schema, utc_now()))
