"""Data quality: the quality gate for the marts, declarative checks, and reports of failing rows.

Each ``check_`` function returns the violations, so an empty result means that the check passes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame

from quotemill.functions.sql import (
    case_when,
    literal,
    aliased_columns,
    explode_variants,
    with_columns,
)
from quotemill.operators.staging import active_instruments, clean_bars, filter_since
from quotemill.sources.schemas import BAR_VALUE_COLUMNS
from quotemill.sources.warehouse import (
    INDICES,
    METADATA,
    PRICES,
    STAGED_METADATA,
    STAGED_PRICES,
)

GATE_DAYS = 7
# Maximum number of duplicate hashes to inline in a query. Above this, fall back to comparing all values in full.
MAX_DUPLICATE_HASHES = 1000

GATE_COUNTS = {
    "record_count": "count(*)",
    "ticker_count": "count(DISTINCT ticker)",
    "null_close_count": "count_if(close IS NULL)",
    "zero_volume_count": "count_if(volume = 0)",
}


def quality_gate(raw_df: DataFrame, run_date: date, days: int = GATE_DAYS) -> DataFrame:
    """Return a one-row gate result for the marts. It passes if recent bars exist and none has a null close.

    The zero-volume count is informational and never fails the gate.
    """
    counts_df = filter_since(raw_df, run_date, days).agg(
        *aliased_columns(**GATE_COUNTS)
    )
    reason_expr = case_when(
        {"no_data": "record_count = 0", "null_close": "null_close_count > 0"}
    )
    return counts_df.selectExpr(
        f"{literal(run_date)} AS run_date",
        "*",
        f"{reason_expr} IS NULL AS passed",
        f"{reason_expr} AS reason",
    )


def _is_null(column: str) -> str:
    return f"{column} IS NULL"


def _is_below(column: str, min_value: float, inclusive: bool) -> str:
    return f"{column} {'<' if inclusive else '<='} {min_value}"


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Return rows where ``column`` is null."""
    return df.filter(_is_null(column))


def check_range(
    df: DataFrame, column: str, min_value: float, inclusive: bool = True
) -> DataFrame:
    """Return rows below ``min_value``, plus those equal to it if ``inclusive`` is false. Nulls pass the check."""
    return df.filter(_is_below(column, min_value, inclusive))


def check_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``row_count``. Keys containing a null are ignored."""
    return (
        df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(*aliased_columns(row_count="count(*)"))
        .filter("row_count > 1")
    )


def check_relationship(
    child_df: DataFrame, parent_df: DataFrame, key: str
) -> DataFrame:
    """Return child rows whose non-null ``key`` has no match in the parent."""
    return child_df.filter(f"{key} IS NOT NULL").join(
        parent_df.select(key), key, "left_anti"
    )


@dataclass(frozen=True)
class Check:
    """A check on one column: a row-level predicate (``failing``), a foreign key (``parent``), or else uniqueness.

    ``long_values`` hints that a unique column's values are much longer than their hashes. It affects only the query
    plan, never the results.
    """

    table: str
    column: str
    name: str
    failing: str | None = None
    parent: str | None = None
    long_values: bool = False

    @property
    def label(self) -> dict[str, str]:
        return {
            "table_name": literal(self.table),
            "column_name": literal(self.column),
            "check_name": literal(self.name),
        }

    def violations(self, relations: Mapping[str, DataFrame]) -> DataFrame:
        df = relations[self.table]
        if self.failing:
            return df.filter(self.failing)
        if self.parent:
            return check_relationship(df, relations[self.parent], self.column)
        return check_unique(df, [self.column])


def not_null(table: str, *columns: str) -> list[Check]:
    """Declare a not-null check for each of ``columns``."""
    return [
        Check(table, column, "not_null", failing=_is_null(column)) for column in columns
    ]


def at_least(table: str, column: str, min_value: float, inclusive: bool) -> Check:
    """Declare a lower bound on a column."""
    return Check(
        table, column, "accepted_range", failing=_is_below(column, min_value, inclusive)
    )


DECLARED_CHECKS = (
    *not_null(PRICES, "id", "ticker", "date", "close"),
    Check(PRICES, "id", "unique", long_values=True),
    *not_null(METADATA, "ticker"),
    Check(METADATA, "ticker", "unique"),
    *not_null(STAGED_PRICES, "ticker", "date", "close"),
    Check(STAGED_PRICES, "ticker", "relationships", parent=STAGED_METADATA),
    at_least(STAGED_PRICES, "close", 0, inclusive=False),
    at_least(STAGED_PRICES, "volume", 0, inclusive=True),
    *not_null(STAGED_METADATA, "ticker"),
    Check(STAGED_METADATA, "ticker", "unique"),
)


def checked_relations(
    raw_df: DataFrame, metadata_df: DataFrame
) -> dict[str, DataFrame]:
    """Return the two base tables and their staged versions, keyed by the table names used in the checks."""
    return {
        PRICES: raw_df,
        METADATA: metadata_df,
        STAGED_PRICES: clean_bars(raw_df),
        STAGED_METADATA: active_instruments(metadata_df),
    }


def _duplicate_candidates_expr(df: DataFrame, column: str) -> str:
    """Build an expression that nulls out values of ``column`` whose unique hash rules them out as duplicates.

    Finding the duplicate hashes scans the column once and shuffles eight bytes per value.
    """
    hash_expr = f"xxhash64({column})"
    # Both the partial and final aggregation run after this shuffle, so use twice the usual partitions. An explicit
    # count also stops AQE from coalescing them based on their small byte size, which would put more keys in each.
    num_partitions = 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hashes_df = (
        df.filter(f"{column} IS NOT NULL")
        .selectExpr(f"{hash_expr} AS hash")
        .repartition(num_partitions, "hash")
    )
    duplicate_hashes = [
        f"{row.hash}L"
        for row in check_unique(hashes_df, ["hash"]).take(MAX_DUPLICATE_HASHES + 1)
    ]
    if len(duplicate_hashes) > MAX_DUPLICATE_HASHES:
        return column
    return (
        f"if({hash_expr} IN ({', '.join(duplicate_hashes) or 'NULL'}), {column}, NULL)"
    )


def _count_failures(
    relations: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Count failures for checks on one relation in a single scan. At most one may be a key check."""
    df = relations[checks[0].table]
    count_exprs = {
        f"failures_{i}": f"count_if({check.failing or 'true'})"
        for i, check in enumerate(checks)
    }
    for name, check in zip(list(count_exprs), checks):
        if not check.failing:
            # Pre-aggregate by key so that the shuffle and join process keys instead of individual rows.
            key_expr = (
                _duplicate_candidates_expr(df, check.column)
                if check.long_values and not check.parent
                else check.column
            )
            df = df.groupBy(*aliased_columns(**{check.column: key_expr})).agg(
                *aliased_columns(**count_exprs)
            )
            count_exprs = {alias: f"sum({alias})" for alias in count_exprs}
            if check.parent:
                parent_keys_df = (
                    relations[check.parent]
                    .selectExpr(check.column, "true AS known")
                    .distinct()
                )
                df = df.join(parent_keys_df, check.column, "left")
                count_exprs[
                    name
                ] += f" FILTER (WHERE {check.column} IS NOT NULL AND known IS NULL)"
            else:
                count_exprs[name] = (
                    f"count_if({check.column} IS NOT NULL AND {name} > 1)"
                )
    result_exprs = (
        {**check.label, "failures": f"coalesce({name}, 0)"}
        for name, check in zip(count_exprs, checks)
    )
    return df.agg(*aliased_columns(**count_exprs)).selectExpr(
        explode_variants(result_exprs)
    )


def quality_report(
    relations: Mapping[str, DataFrame], checks: Sequence[Check] = DECLARED_CHECKS
) -> DataFrame:
    """Return one row per check with its failure count. Every check runs, even if others fail.

    Each key check needs its own scan, and a relation's row-level checks share the first of those scans. Checks with
    ``long_values`` compare hashes first, which runs eagerly when this function is called.
    """
    check_batches: list[list[Check]] = []
    for table in dict.fromkeys(check.table for check in checks):
        row_checks = [
            check for check in checks if check.table == table and check.failing
        ]
        key_checks = [
            check for check in checks if check.table == table and not check.failing
        ]
        check_batches += [
            row_checks + key_checks[:1],
            *([check] for check in key_checks[1:]),
        ]
    report_df = reduce(
        DataFrame.union, (_count_failures(relations, batch) for batch in check_batches)
    )
    return with_columns(report_df, passed="failures = 0")


def check_failures(
    relations: Mapping[str, DataFrame], checks: Sequence[Check] = DECLARED_CHECKS
) -> DataFrame:
    """Return the bars that fail row-level or relationship checks on prices, once per failed check."""
    output_columns = ("ticker", "date", "close", "volume")
    failure_dfs = []
    for table in (PRICES, STAGED_PRICES):
        if row_checks := [
            check for check in checks if check.table == table and check.failing
        ]:
            invalid_df = relations[table].filter(
                " OR ".join(check.failing for check in row_checks)
            )
            results_expr = explode_variants(
                {**check.label, "fails": check.failing} for check in row_checks
            )
            failure_dfs.append(
                invalid_df.selectExpr(*output_columns, results_expr).filter("fails")
            )
        for check in checks:
            if check.table == table and check.parent:
                failure_dfs.append(
                    with_columns(check.violations(relations), **check.label)
                )
    return reduce(
        DataFrame.union,
        (
            df.selectExpr("check_name", "column_name", *output_columns)
            for df in failure_dfs
        ),
    )


def _find_duplicate_keys(
    df: DataFrame, table: str, series_column: str, value_columns: Sequence[str]
) -> DataFrame:
    conflict_expr = " OR ".join(
        f"min({column}) < max({column}) OR count({column}) NOT IN (0, count(*))"
        for column in value_columns
    )
    key_counts_df = df.groupBy(*aliased_columns(series_name=series_column), "date").agg(
        *aliased_columns(
            row_count="count(*)",
            surplus_rows="count(*) - 1",
            conflicting=f"({conflict_expr}) IS TRUE",
        )
    )
    total_exprs = (
        "coalesce(sum(row_count), 0)",
        "coalesce(sum(surplus_rows), 0)",
        "any(conflicting) IS TRUE",
    )
    report_df = key_counts_df.filter("row_count > 1").union(
        key_counts_df.selectExpr("string(NULL)", "date(NULL)", *total_exprs)
    )
    return report_df.selectExpr(f"{literal(table)} AS table_name", "*")


def stored_key_check(raw_df: DataFrame, indices_df: DataFrame) -> DataFrame:
    """Return duplicate (ticker, date) and (index_name, date) keys, which would distort any window frame over them.

    A key is ``conflicting`` if its rows differ in any value. Each table also gets a total row with null name and date.
    """
    price_duplicates_df = _find_duplicate_keys(
        raw_df, PRICES, "ticker", BAR_VALUE_COLUMNS
    )
    return price_duplicates_df.union(
        _find_duplicate_keys(
            indices_df, INDICES, "index_name", ("close_price", "volume")
        )
    )


def _bars_per_ticker(raw_df: DataFrame) -> DataFrame:
    return raw_df.groupBy("ticker").agg(
        *aliased_columns(
            bar_count="count(*)", first_date="min(date)", last_date="max(date)"
        )
    )


def bar_counts(raw_df: DataFrame) -> DataFrame:
    """Return the bar count and date range per ticker, plus a total row (null ticker) that reuses the same shuffle."""
    ticker_counts_df = _bars_per_ticker(raw_df)
    total_df = ticker_counts_df.selectExpr(
        "string(NULL)",
        "coalesce(sum(bar_count), 0)",
        "min(first_date)",
        "max(last_date)",
    )
    return ticker_counts_df.union(total_df)


def orphan_tickers(raw_df: DataFrame, metadata_df: DataFrame) -> DataFrame:
    """Return tickers that have bars but no metadata row, which would violate a foreign key constraint."""
    return check_relationship(_bars_per_ticker(raw_df), metadata_df, "ticker")
