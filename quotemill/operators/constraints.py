"""Database-style constraints that Parquet does not enforce: required columns, lengths, ranges and defaults."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from quotemill.functions.sql import (
    case_when,
    literal,
    name_based_uuid,
    explode_variants,
    with_columns,
)
from quotemill.sources.schemas import (
    PRICE_TYPE,
    PRICE_COLUMNS,
    REQUIRED_COLUMNS,
    SCHEMAS,
    MAX_TEXT_LENGTHS,
    Schema,
)

# The smallest absolute value that overflows decimal(12,4) when rounded to four decimal places.
PRICE_OVERFLOW = "99999999.99995D"


@dataclass(frozen=True)
class Constraint:
    """A column constraint: its violation name and a SQL predicate, ``broken``, that is true when it is violated."""

    column: str
    violation: str
    broken: str


def with_known_ticker(df: DataFrame, dimension: DataFrame) -> DataFrame:
    """Add an ``is_known`` flag for tickers present in the dimension, enabling the optional foreign key check."""
    joined = df.join(
        dimension.selectExpr("ticker", "true AS is_known"), "ticker", "left"
    )
    return joined.selectExpr(*df.columns, "is_known IS NOT NULL AS is_known")


def get_constraints(table: str, columns: list[str]) -> list[Constraint]:
    """Return the constraints of ``table`` that apply to ``columns``. The foreign key, if any, comes last."""
    schema, constraints = SCHEMAS[table], []
    for column in (name for name in schema if name in columns):
        if column in REQUIRED_COLUMNS[table]:
            constraints.append(Constraint(column, "not_null", f"{column} IS NULL"))
        if column in MAX_TEXT_LENGTHS:
            constraints.append(
                Constraint(
                    column, "too_long", f"length({column}) > {MAX_TEXT_LENGTHS[column]}"
                )
            )
        if schema[column] == PRICE_TYPE:
            # Spark orders NaN above infinity.
            abs_value = f"abs(double({column}))"
            infinity = "double('Infinity')"
            constraints.append(
                Constraint(column, "not_finite", f"{abs_value} >= {infinity}")
            )
            constraints.append(
                Constraint(
                    column,
                    "out_of_range",
                    f"{abs_value} >= {PRICE_OVERFLOW} AND {abs_value} < {infinity}",
                )
            )
    if "is_known" in columns:
        constraints.append(Constraint("ticker", "unknown", "NOT is_known"))
    return constraints


def _violates_any(constraints: list[Constraint]) -> str:
    return f"({' OR '.join(rule.broken for rule in constraints)}) IS TRUE"


def filter_valid_rows(df: DataFrame, table: str) -> DataFrame:
    """Return the rows that satisfy all constraints of ``table``."""
    return df.filter(f"NOT ({_violates_any(get_constraints(table, df.columns))})")


def first_violation(df: DataFrame, table: str) -> str:
    """An expression for the first rule of ``table`` that a row breaks, such as ``date: not_null``; null if none."""
    return case_when(
        {
            f"{rule.column}: {rule.violation}": rule.broken
            for rule in get_constraints(table, df.columns)
        }
    )


def get_rejected_rows(df: DataFrame, table: str) -> DataFrame:
    """Return the rows that violate a constraint of ``table``, with the first violation as ``reason``."""
    invalid_rows = df.filter(_violates_any(get_constraints(table, df.columns)))
    return with_columns(invalid_rows, reason=first_violation(df, table))


def check_schema_contract(
    df: DataFrame, table: str, report_columns: list[str]
) -> DataFrame:
    """Return each distinct constraint violation: the row's ``report_columns``, the column and the violation name."""
    constraints = get_constraints(table, df.columns)
    checks_expr = explode_variants(
        {
            "column_name": literal(rule.column),
            "violation": literal(rule.violation),
            "broken": rule.broken,
        }
        for rule in constraints
    )
    return (
        df.filter(_violates_any(constraints))
        .selectExpr(*report_columns, checks_expr)
        .filter("broken")
        .drop("broken")
        .distinct()
    )


def round_to_storage_precision(bars: DataFrame) -> DataFrame:
    """Round valid prices to the price table's precision, half away from zero from their shortest decimal form."""
    price_columns = (column for column in PRICE_COLUMNS if column in bars.columns)
    return with_columns(
        bars,
        **{column: f"try_cast({column} AS {PRICE_TYPE})" for column in price_columns},
    )


def apply_defaults(
    df: DataFrame, schema: Schema, now: datetime, id_exprs: tuple[str, ...] = ()
) -> DataFrame:
    """Conform ``df`` to ``schema``, filling missing columns with defaults. Existing nulls are preserved.

    A missing ``id`` defaults to a UUID, derived from ``id_exprs`` if given and random otherwise. Audit timestamps
    default to ``now``, ``is_active`` to true, and all other columns to null.
    """
    column_exprs = {
        "id": name_based_uuid(*id_exprs) if id_exprs else "uuid()",
        "created_at": literal(now),
        "updated_at": literal(now),
        "is_active": "true",
        **{column: f"`{column}`" for column in df.columns},
    }
    return df.selectExpr(
        *(
            f"CAST({column_exprs.get(name, 'NULL')} AS {data_type}) AS `{name}`"
            for name, data_type in schema.items()
        )
    )
