"""Merge incoming rows into stored tables.

A *delivery* is a bar versioned by the ``fetched_at`` and ``delivery_id`` of its source extract or response; the
greater pair is the newer version. Deliveries are deduplicated by key before the join with the target table, so a ticker
fetched by every loader does not skew the join.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame

from quotemill.functions.sql import case_when, literal, name_based_uuid, struct
from quotemill.operators.constraints import (
    filter_valid_rows,
    round_to_storage_precision,
)
from quotemill.operators.ordering import get_latest_per_key, get_earliest_per_key
from quotemill.sources.schemas import BAR_KEY, BAR_VALUE_COLUMNS, PRICE_COLUMNS

VERSION = ("fetched_at", "delivery_id")
# Columns used to derive a new bar's id. The fixed-width date comes first, so distinct keys never give the same string.
BAR_IDENTITY = ("date", "ticker")


def to_deliveries(bars: DataFrame, id_column: str, *extra_columns: str) -> DataFrame:
    """Convert fetched bars to deliveries, using ``id_column`` to break ties on ``fetched_at``."""
    return bars.selectExpr(
        *BAR_KEY,
        *BAR_VALUE_COLUMNS,
        "fetched_at",
        f"{id_column} AS delivery_id",
        *extra_columns,
    )


def extracts_to_deliveries(extracts: DataFrame) -> DataFrame:
    """Convert valid extracts to deliveries. Prices stay doubles to defer rounding until after deduplication."""
    return to_deliveries(filter_valid_rows(extracts, "raw_stock_prices"), "extract_id")


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest version of each bar, with prices rounded to storage precision."""
    return round_to_storage_precision(get_latest_per_key(deliveries, BAR_KEY, VERSION))


def combine_batches(**batches: DataFrame) -> DataFrame:
    """Union all batches in the eight-column load schema, with each batch's name as ``origin``."""
    price_exprs = [f"double({column}) AS {column}" for column in PRICE_COLUMNS]
    projected_dfs = (
        bars.selectExpr(
            *BAR_KEY, *price_exprs, "volume", f"{literal(origin)} AS origin"
        )
        for origin, bars in batches.items()
    )
    return reduce(DataFrame.union, projected_dfs)


def upsert_bars(
    target_df: DataFrame, source_df: DataFrame, commit: int, now: datetime
) -> DataFrame:
    """Upsert ``source_df``, which must have one delivery per key, into ``target_df`` as the table's ``commit``.

    A delivery overwrites all six values, including nulls, only if it is newer than the stored version.
    This makes loads idempotent and order-independent. Existing keys keep their id and creation time.
    """
    is_insert = "stored.id IS NULL"
    is_newer = " > ".join(
        struct(f"{side}.{column}" for column in VERSION)
        for side in ("offered", "stored")
    )
    return (
        target_df.alias("stored")
        .join(source_df.alias("offered"), list(BAR_KEY), "full")
        .selectExpr(
            f"coalesce(stored.id, {name_based_uuid(*BAR_IDENTITY)}) AS id",
            *BAR_KEY,
            *(
                f"if({is_newer}, offered.{column}, stored.{column}) AS {column}"
                for column in (*BAR_VALUE_COLUMNS, *VERSION)
            ),
            f"if({is_insert}, {literal(now)}, stored.created_at) AS created_at",
            f"if({is_insert}, {commit}L, stored.inserted_in) AS inserted_in",
            f"if({is_newer}, {commit}L, stored.written_in) AS written_in",
        )
    )


def find_missing_rows(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Return the first source row by ``order_by`` for each key missing from ``target_df``."""
    return get_earliest_per_key(source_df, keys, order_by).join(
        target_df, list(keys), "left_anti"
    )


def insert_missing(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Append rows for keys missing from ``target_df``. The first write wins; existing rows are never updated."""
    return target_df.unionByName(
        find_missing_rows(target_df, source_df, keys, order_by).select(
            *target_df.columns
        )
    )


def exclude_keys(
    df: DataFrame, excluded_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``excluded_df``."""
    return df.join(excluded_df.select(*keys), list(keys), "left_anti").select(
        *df.columns
    )


def load_outcomes(prices: DataFrame, since_commit: int) -> DataFrame:
    """Label each bar as inserted, updated or kept by the loads after ``since_commit``, using its lineage columns."""
    outcome = case_when(
        {
            "inserted": f"inserted_in > {since_commit}",
            "updated": f"written_in > {since_commit}",
        },
        "kept",
    )
    existing_id = f"if(inserted_in > {since_commit}, NULL, id)"
    return prices.selectExpr(
        *BAR_KEY,
        *BAR_VALUE_COLUMNS,
        "created_at",
        f"{existing_id} AS kept_id",
        f"{outcome} AS outcome",
    )


def diff_rows(old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows that differ between two table versions, with a ``change_type``. Deleted rows show their old values."""
    value_columns = [column for column in new_df.columns if column not in keys]
    before_df = old_df.selectExpr(*keys, f"{struct(value_columns)} AS _old")
    after_df = new_df.selectExpr(*keys, f"{struct(value_columns)} AS _new")
    change_type = case_when(
        {"inserted": "_old IS NULL", "deleted": "_new IS NULL"}, "updated"
    )
    changed_df = before_df.join(after_df, list(keys), "full").filter(
        "NOT (_old <=> _new)"
    )
    diff_df = changed_df.selectExpr(
        *keys, "coalesce(_new, _old) AS _row", f"{change_type} AS change_type"
    )
    return diff_df.selectExpr(*keys, "_row.*", "change_type")
