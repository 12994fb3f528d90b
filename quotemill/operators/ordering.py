"""Sorting and ranking without moving an entire table or group into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import row_number

from quotemill.functions.sql import aliased_columns, struct, with_columns
from quotemill.operators.skew import join_summary
from quotemill.session import checkpoint


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values per key, using partial aggregation before the shuffle."""
    return _pick_per_key(df, keys, order_by, "max")


def get_earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the smallest ``order_by`` values per key."""
    return _pick_per_key(df, keys, order_by, "min")


def _pick_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_fn: str
) -> DataFrame:
    value_columns = [
        column for column in df.columns if column not in (*keys, *order_by)
    ]
    deduplicated_df = df.groupBy(*keys).agg(
        *aliased_columns(_row=f"{agg_fn}({struct([*order_by, *value_columns])})")
    )
    return deduplicated_df.selectExpr(
        *(column if column in keys else f"_row.{column}" for column in df.columns)
    )


def get_top_n(df: DataFrame, order_by: Sequence[Column], count: int) -> DataFrame:
    """Return the top ``count`` rows with their rank as ``place``. Each task emits only its local top ``count``."""
    top_df = df.orderBy(*order_by).limit(count)
    return top_df.withColumn(
        "place", row_number().over(Window.orderBy(*order_by)).cast("bigint")
    )


def sort_into_range_partitions(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and sort. ``_slice`` is the partition id, and ``_row`` is consecutive within each partition.

    The result is checkpointed so the range boundaries stay fixed across passes. Sampling them means ``df`` is read twice.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return checkpoint(
        with_columns(
            sorted_df,
            _slice="spark_partition_id()",
            _row="monotonically_increasing_id()",
        )
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str = "place"
) -> tuple[DataFrame, int]:
    """Return ``df`` with a 1-based global row number, and the total row count. ``order_by`` must have no ties.

    Only each sorted partition's size and first id are collected, to compute its row number offset.
    """
    sorted_df = sort_into_range_partitions(df, order_by)
    partition_stats = sorted(
        sorted_df.groupBy("_slice")
        .agg(*aliased_columns(size="count(*)", start="min(_row)"))
        .collect()
    )
    offsets = [0] * (partition_stats[-1]["_slice"] + 1 if partition_stats else 1)
    total_rows = 0
    for partition_id, row_count, first_row_id in partition_stats:
        offsets[partition_id] = total_rows + 1 - first_row_id
        total_rows += row_count
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[_slice]"
    return (
        sorted_df.selectExpr(*df.columns, f"_row + {offset_expr} AS {output_column}"),
        total_rows,
    )


def with_group_row_number(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_column: str = "place",
) -> DataFrame:
    """Add a 1-based row number per group, for groups too large for a window. Group keys must not be null."""
    sorted_df = sort_into_range_partitions(df, [*group_keys, *order_by])
    slice_keys = [*group_keys, "_slice"]
    stats_df = sorted_df.groupBy(*slice_keys).agg(
        *aliased_columns(_size="count(*)", _start="min(_row)")
    )
    preceding_count = f"sum(_size) OVER (PARTITION BY {', '.join(group_keys)} ORDER BY _slice) - _size"
    offsets_df = stats_df.selectExpr(
        *slice_keys, f"{preceding_count} + 1 - _start AS _shift"
    )
    return join_summary(
        sorted_df, offsets_df, slice_keys, spread_by="_slice"
    ).selectExpr(*df.columns, f"_row + _shift AS {output_column}")
