"""Helpers for joins on skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from quotemill.functions.sql import with_columns
from quotemill.session import checkpoint, is_small


def salt(df: DataFrame, spread_by: str) -> str:
    """Build a salt expression that spreads a key's rows over all shuffle partitions, deterministic on task retry."""
    return f"pmod(xxhash64({spread_by}), {int(df.sparkSession.conf.get('spark.sql.shuffle.partitions'))})"


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a table or checkpoint if its measured size allows. Spark lacks checkpoint size stats."""
    return broadcast(materialized_df) if is_small(materialized_df) else materialized_df


def join_summary(
    df: DataFrame,
    summary_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``summary_df``, which has one row per key, without sending all of a skewed key's rows to one task.

    Spark cannot reliably estimate an aggregate's size, so the summary is materialized first and broadcast if its
    measured size allows. Otherwise each key is salted by ``spread_by``, and its summary row is replicated for each salt
    value present. Join keys that include ``spread_by`` are already well distributed and need no salting.
    """
    if is_small(df):
        return df.join(summary_df, list(join_keys), how)
    summary_df = checkpoint(summary_df)
    if is_small(summary_df):
        return df.join(broadcast(summary_df), list(join_keys), how)
    if spread_by in join_keys:
        return df.join(summary_df, list(join_keys), how)
    salted_df = with_columns(df, _salt=salt(df, spread_by))
    replicated_summary_df = (
        salted_df.select(*join_keys, "_salt")
        .distinct()
        .join(summary_df, list(join_keys))
    )
    return salted_df.join(replicated_summary_df, [*join_keys, "_salt"], how).drop(
        "_salt"
    )
