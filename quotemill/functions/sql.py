"""General helpers for writing columns as Spark SQL expressions.

Formulas are SQL strings throughout the library: they read like their definitions, and each reaches the JVM in one
Py4J call, whereas the ``Column`` API needs several calls per operator.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def literal(value: object) -> str:
    """Render a Python value as an SQL literal. Datetimes become ``TIMESTAMP_NTZ`` with no time zone conversion."""
    if value is None:
        return "NULL"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat()}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            + "'"
        )
    if isinstance(value, float):
        return f"({float(value)!r}D)"
    return str(value)


def aliased_columns(**expressions: str) -> list[Column]:
    """Build columns for ``select`` or ``agg``, aliasing each expression to its keyword."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def with_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns in a single projection."""
    return df.withColumns(
        {name: expr(expression) for name, expression in expressions.items()}
    )


def case_when(rules: Mapping[str, str], otherwise: str | None = None) -> str:
    """Build a CASE expression that returns the label of the first matching rule. A null condition does not match."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}" for label, condition in rules.items()
    )
    return f"CASE {branches} ELSE {literal(otherwise)} END"


def struct(columns: Iterable[str]) -> str:
    """Build a struct expression. Structs compare field by field; nulls sort first and compare equal."""
    return f"struct({', '.join(columns)})"


def explode_variants(variants: Iterable[Mapping[str, object]]) -> str:
    """Build an ``inline`` expression that emits one row per variant. Each variant maps column names to expressions."""
    structs = (
        struct(f"{expression} AS {name}" for name, expression in variant.items())
        for variant in variants
    )
    return f"inline(array({', '.join(structs)}))"


def name_based_uuid(*keys: str) -> str:
    """Build a deterministic version 3 UUID from non-null key expressions.

    Unlike a random UUID, it is stable across task retries and job reruns.
    """
    digest = f"md5(concat_ws('/', {', '.join(f'string({key})' for key in keys)}))"
    return f"regexp_replace({digest}, '(.{{8}})(.{{4}}).(.{{3}}).(.{{3}})(.{{12}})', '$1-$2-3$3-8$4-$5')"
