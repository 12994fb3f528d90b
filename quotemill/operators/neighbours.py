"""Approximate nearest neighbours by correlation, across the whole market.

Uses locality-sensitive hashing (Andoni et al., "Practical and Optimal LSH for Angular Distance", 2015). Each hashing
round (the ``deal`` column) sorts tickers by random projections so that similar ones tend to be adjacent, splits them
into bounded-size buckets, and compares the tickers in each bucket exactly. Rounds repeat until the neighbour lists
converge.

There is no fitting or sampling. The number of rounds depends on the data and is determined from all neighbour lists: if
few of their pairs were seen only once, few better pairs remain unseen. Strongly structured data needs only a few rounds.
Pure noise is the worst case, where the number of rounds grows roughly with the square root of the ticker count.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame

from quotemill.functions import kernels
from quotemill.functions.sql import aliased_columns, with_columns
from quotemill.operators.copies import split_duplicate_series, restore_duplicate_tickers
from quotemill.operators.returns import ReturnPanel
from quotemill.session import checkpoint

BUCKET_SIZE = 512
INITIAL_ROUNDS = 4
# Approximate number of hashed rows (one per ticker and round) that each task sorts and compares.
ROWS_PER_TASK = 32_768


def _find_bucket_candidates(
    panel: ReturnPanel, deals: range, count: int, bucket_members: int
) -> DataFrame:
    """Return each ticker's ``count`` nearest neighbours within its bucket, for each hashing round in ``deals``."""
    num_cells = math.ceil(panel.members / bucket_members)
    hashed_df = panel.map(
        partial(kernels.deal_by_projections, deals=deals, cells=num_cells),
        "deal long, cell long, signs long, ticker string, unit array<double>",
    )
    sort_keys = ("deal", "cell", "signs", "ticker")
    partitioned_df = hashed_df.repartitionByRange(
        math.ceil(panel.members * len(deals) / ROWS_PER_TASK) or 1, *sort_keys
    )
    return partitioned_df.sortWithinPartitions(*sort_keys).mapInArrow(
        partial(kernels.nearest_in_buckets, count=count, bucket_members=bucket_members),
        "ticker string, peer string, correlation double",
    )


def _select_top_candidates(candidates_df: DataFrame, count: int) -> DataFrame:
    by_pair = candidates_df.repartition("ticker").groupBy("ticker", "peer")
    pairs_df = by_pair.agg(
        *aliased_columns(correlation="max(correlation)", meetings="sum(meetings)")
    )
    ranked_df = with_columns(
        pairs_df,
        place="row_number() OVER (PARTITION BY ticker ORDER BY correlation DESC, peer)",
    )
    return ranked_df.filter(f"place <= {count:d}")


def _estimate_recall(top_df: DataFrame, expected_rows: int) -> float:
    """Estimate the recall of the neighbour lists, using Chao's estimator for the number of unseen pairs."""
    row_count, singletons, doubletons = top_df.selectExpr(
        "count(*)", "count_if(meetings = 1)", "count_if(meetings = 2)"
    ).first()
    if row_count < expected_rows:
        return 0.0
    return (row_count + 1) / (
        row_count + 1 + singletons * (singletons - 1) / (2 * doubletons + 2)
    )


def approx_similar_tickers(
    panel: ReturnPanel,
    count: int = 5,
    recall: float = 0.9,
    bucket_members: int = BUCKET_SIZE,
) -> DataFrame:
    """Find each ticker's ``count`` approximate nearest neighbours by correlation, targeting the given ``recall``.

    The returned correlations are exact to nine decimal places.
    """
    if not (0 < recall < 1 and bucket_members > 4 * count):
        raise ValueError(
            "recall must lie between 0 and 1, and a bucket must hold more than four times the peers"
        )
    series_df, duplicates_df = split_duplicate_series(panel.series, keep=count + 1)
    panel = ReturnPanel(series_df, panel.ages, series_df.count())
    rounds, top_df = range(INITIAL_ROUNDS), None
    while (
        top_df is None
        or _estimate_recall(top_df, panel.members * min(count, panel.members - 1))
        < recall
    ):
        candidates_df = with_columns(
            _find_bucket_candidates(panel, rounds, count, bucket_members), meetings="1L"
        )
        top_df = checkpoint(
            _select_top_candidates(
                (
                    candidates_df
                    if top_df is None
                    else candidates_df.union(top_df.drop("place"))
                ),
                count,
            )
        )
        rounds = range(rounds.stop, rounds.stop + max(INITIAL_ROUNDS, rounds.stop // 2))
    return restore_duplicate_tickers(
        top_df.selectExpr("ticker", "bigint(place) AS place", "peer", "correlation"),
        duplicates_df,
    )
