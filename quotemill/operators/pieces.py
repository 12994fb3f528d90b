"""Partitioning that lets joins on ticker and the subsequent month-partitioned write share a single shuffle."""

from __future__ import annotations

import math
from collections.abc import Iterable
from itertools import accumulate

from pyspark.sql import DataFrame

from quotemill.functions.sql import with_columns
from quotemill.session import advisory_partition_bytes
from quotemill.sources.table import BY_MONTH

BUCKET_COLUMN = "_piece"


def _month_lookup_expr(month_values: Iterable[tuple[str, int]]) -> str:
    """Return a SQL expression that looks up the value for a row's month."""
    entries = ", ".join(f"DATE '{month}', {value}" for month, value in month_values)
    return f"CAST(map({entries}) AS map<date, int>)[{BY_MONTH.period}]"


class MonthPartitioner:
    """Hashes each month of ``df`` by ticker into enough buckets to meet Spark's advisory partition size.

    Only per-month row counts are collected. Dates must not be null; ``row_bytes`` is the in-memory size of a row.
    """

    def __init__(self, df: DataFrame, row_bytes: int):
        target_bytes = advisory_partition_bytes(df.sparkSession)
        row_counts = BY_MONTH.count(df)
        bucket_counts = {
            month: math.ceil(row_counts[month] * row_bytes / target_bytes)
            for month in sorted(row_counts)
        }
        offsets = zip(bucket_counts, accumulate(bucket_counts.values(), initial=0))
        self._piece = f"{_month_lookup_expr(offsets)} + int(pmod(xxhash64(ticker), {_month_lookup_expr(bucket_counts.items())}))"
        self._partitions = max(sum(bucket_counts.values()), 1)

    def deal(self, df: DataFrame) -> DataFrame:
        """Add `BUCKET_COLUMN` (null for months with no buckets) and repartition to one partition per bucket.

        Co-partitioned DataFrames need no further shuffle for a join or window whose keys include `BUCKET_COLUMN`.
        """
        return with_columns(df, **{BUCKET_COLUMN: self._piece}).repartitionById(
            self._partitions, BUCKET_COLUMN
        )
