"""DataFrame transformations shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    expr,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from quotemill.functions.sql import aliased_columns, with_columns
from quotemill.operators.ordering import with_global_row_number
from quotemill.operators.skew import broadcast_if_small
from quotemill.session import Materializer, is_small

# Maximum filter size for `bloom_filter_join`, in 64-bit words. The false positive rate is about 10% at 10 million keys.
FILTER_WORDS = 1 << 20


def wrap_with_row_id(df: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Add a unique ``row`` number in id order and nest the input columns in the struct ``doc``.

    Nesting prevents name collisions between input and working columns. Unique, non-null ids are reused as row numbers,
    which costs one pass over that column. Otherwise the table is sorted once, with duplicate ids ordered by a content
    hash and null ids last.
    """
    wrapped_df = df.select(
        col(id_column).cast("bigint").alias("id"), struct("*").alias("doc")
    )
    if wrapped_df.groupBy("id").count().filter("id IS NULL OR count > 1").count() == 0:
        return wrapped_df.withColumnRenamed("id", "row")
    indexed_df, _ = with_global_row_number(
        wrapped_df, [asc_nulls_last("id"), xxhash64(to_json("doc"))], "row"
    )
    return indexed_df.select("row", "doc")


def unwrap_doc(df: DataFrame, /, **updates: str) -> DataFrame:
    """Flatten the struct ``doc``, adding or replacing fields with ``updates``, which are SQL expressions on ``df``."""
    doc = col("doc")
    for name, expression in updates.items():
        doc = doc.withField(name, expr(expression))
    return df.select(doc.alias("doc")).select("doc.*")


def lookup_join(
    df: DataFrame, table: DataFrame, join_keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a materialized ``table``, broadcasting it if its measured size allows. Keys must not be skewed."""
    return df.join(broadcast_if_small(table), join_keys, how)


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: list[str],
    size: str,
    how: str = "inner",
    spread_by: str = "row",
) -> DataFrame:
    """Run a `lookup_join` that salts hot keys to handle skew.

    ``lookup_df`` has one row per key, with a ``size`` column that grows with that key's row count. If it is too large
    to broadcast, each key is salted in proportion to its size relative to an average partition. There are fewer hot
    keys than partitions, and only those keys are broadcast.
    """
    if is_small(lookup_df):
        return df.join(broadcast(lookup_df), join_keys, how)
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_size = (
        1 + lookup_df.selectExpr(f"coalesce(sum({size}), 0)").first()[0] // n_partitions
    )
    hot_keys = lookup_df.filter(f"{size} >= {partition_size}").selectExpr(
        *join_keys, f"1 + {size} DIV {partition_size} AS salts"
    )
    with_salt_counts = df.join(broadcast(hot_keys), join_keys, "left")
    salted_df = with_columns(
        with_salt_counts, salt=f"pmod(xxhash64({spread_by}), coalesce(salts, 1))"
    ).drop("salts")
    replicated_df = with_columns(
        lookup_df, salt=f"explode(sequence(0, {size} DIV {partition_size}))"
    )
    return salted_df.join(replicated_df, [*join_keys, "salt"], how).drop("salt")


def bloom_filter_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Run a selective `lookup_join`, where few rows of ``df`` match. Join key types must be the same on both sides.

    If the join needs a shuffle, a bounded-size Bloom filter first removes most non-matching rows from ``df``.
    """
    if is_small(lookup_df):
        return df.join(broadcast(lookup_df), join_keys)
    key_hash = f"xxhash64({', '.join(join_keys)})"
    word_index = f"pmod({key_hash}, {FILTER_WORDS})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (52, 58)
    )
    bloom_filter = lookup_df.groupBy(*aliased_columns(filter_word=word_index)).agg(
        *aliased_columns(filter_bits=f"bit_or({bitmask})")
    )
    might_contain = expr(
        f"{word_index} = filter_word AND (filter_bits | {bitmask}) = filter_bits"
    )
    return df.join(broadcast(bloom_filter), might_contain, "left_semi").join(
        lookup_df, join_keys
    )


def with_running_total(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value: str,
    output_column: str,
    store: Materializer,
) -> DataFrame:
    """Add the cumulative sum of ``value`` within each group, including the current row. Group keys must not be null.

    Rows are range-partitioned, so a group of any size is distributed evenly. Each partition computes a local running
    total and adds the totals of the preceding partitions. ``order_by`` must have no ties.
    """
    partitioned_df = store(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "slice", spark_partition_id()
        )
    )
    partition_keys = [*group_by, "slice"]
    partition_totals = partitioned_df.groupBy(*partition_keys).agg(
        F.sum(value).alias("total")
    )
    preceding_total = F.sum("total").over(
        Window.partitionBy(*group_by).orderBy("slice")
    ) - col("total")
    offsets = store(
        partition_totals.select(*partition_keys, preceding_total.alias("earlier"))
    )
    window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_total = col("earlier") + F.sum(value).over(window)
    return lookup_join(partitioned_df, offsets, partition_keys).select(
        *df.columns, running_total.alias(output_column)
    )
