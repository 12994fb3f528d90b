"""Exact correlations between tickers in the same industry.

Exact results require scoring every pair, but the pairs need not be materialized as rows. Each industry is hashed into
blocks, each packed into one row. Each pair of blocks (a *tile*) is scored in one task with chunked matrix products. The
task emits only each ticker's top peers, or just enough edges to keep components connected. A large industry therefore
increases the number of tasks, not their size.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from quotemill.functions import kernels
from quotemill.functions.sql import aliased_columns, with_columns
from quotemill.operators.components import connected_components
from quotemill.operators.copies import split_duplicate_series, restore_duplicate_tickers
from quotemill.operators.returns import MIN_RETURNS, return_series
from quotemill.operators.skew import join_summary
from quotemill.session import checkpoint

BLOCK_TICKERS = 8192
LINK_CORRELATION = 0.8


def _series_by_industry(
    bars: DataFrame, instruments: DataFrame, min_common_days: int
) -> DataFrame:
    industries_df = instruments.filter("industry IS NOT NULL").select(
        "ticker", "industry"
    )
    return checkpoint(
        return_series(bars, min_returns=min_common_days).join(industries_df, "ticker")
    )


def _group_by_block_pair(series_df: DataFrame, block_tickers: int) -> GroupedData:
    block_counts_df = series_df.groupBy("industry").agg(
        *aliased_columns(blocks=f"ceil(count(*) / {block_tickers:d})")
    )
    joined_df = join_summary(
        series_df, block_counts_df, ["industry"], spread_by="ticker"
    )
    blocked_df = with_columns(joined_df, block="pmod(xxhash64(ticker), blocks)")
    packed_df = blocked_df.groupBy("industry", "blocks", "block").agg(
        *aliased_columns(series="collect_list(struct(ticker, ages, returns))")
    )
    replicated_df = packed_df.selectExpr(
        "*", "explode(sequence(0, blocks - 1)) AS other"
    )
    block_pairs_df = with_columns(
        replicated_df,
        low_block="least(block, other)",
        high_block="greatest(block, other)",
    )
    return block_pairs_df.groupBy("industry", "low_block", "high_block")


def correlated_peers(
    bars: DataFrame,
    instruments: DataFrame,
    count: int = 5,
    min_common_days: int = MIN_RETURNS,
    block_tickers: int = BLOCK_TICKERS,
) -> DataFrame:
    """Return each instrument's ``count`` most correlated industry peers, over each pair's overlapping recent dates."""

    def find_top_peers(blocks: pa.Table) -> pa.Table:
        return kernels.find_top_peers_in_tile(blocks, min_common_days, count)

    series_df, duplicates_df = split_duplicate_series(
        _series_by_industry(bars, instruments, min_common_days), keep=count + 1
    )
    candidates_df = _group_by_block_pair(series_df, block_tickers).applyInArrow(
        find_top_peers,
        "ticker string, peer string, common_days long, correlation double, score double",
    )
    ranked_df = with_columns(
        candidates_df,
        place="row_number() OVER (PARTITION BY ticker ORDER BY score DESC, peer)",
    )
    output_columns = (
        "ticker",
        "peer",
        "bigint(place) AS place",
        "common_days",
        "correlation",
    )
    return restore_duplicate_tickers(
        ranked_df.filter(f"place <= {count:d}").selectExpr(*output_columns),
        duplicates_df,
    )


def comovement_groups(
    bars: DataFrame,
    instruments: DataFrame,
    threshold: float = LINK_CORRELATION,
    min_common_days: int = MIN_RETURNS,
    block_tickers: int = BLOCK_TICKERS,
) -> DataFrame:
    """Group instruments into connected components of highly correlated peers, each labelled by its smallest ticker."""

    def find_spanning_edges(blocks: pa.Table) -> pa.Table:
        return kernels.find_spanning_edges_in_tile(blocks, min_common_days, threshold)

    series_df, duplicates_df = split_duplicate_series(
        _series_by_industry(bars, instruments, min_common_days), keep=1
    )
    edges_df = _group_by_block_pair(series_df, block_tickers).applyInArrow(
        find_spanning_edges, "node string, parent string"
    )
    components_df = connected_components(
        edges_df.union(duplicates_df)
    ).withColumnRenamed("node", "ticker")
    sizes_df = components_df.groupBy(*aliased_columns(group_ticker="parent")).agg(
        *aliased_columns(others="count(*)")
    )
    membership_df = instruments.join(components_df, "ticker", "left").selectExpr(
        "ticker", "coalesce(parent, ticker) AS group_ticker"
    )
    joined_df = join_summary(
        membership_df, sizes_df, ["group_ticker"], spread_by="ticker", how="left"
    )
    return joined_df.selectExpr(
        "ticker", "group_ticker", "1 + coalesce(others, 0) AS group_size"
    )
