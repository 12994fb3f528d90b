"""Deduplicate tickers with identical return series, such as multiple listings of the same fund.

Pairwise comparison within a large group of duplicates is quadratic and redundant. Ties are broken by ticker, so no
ticker's top ``n`` matches include more than the first ``n`` other duplicates, and every later duplicate has the same
matches as duplicate ``n + 1``. A search can therefore exclude the later duplicates and still be exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from quotemill.functions.sql import aliased_columns, struct, with_columns
from quotemill.operators.skew import join_summary
from quotemill.session import checkpoint


def split_duplicate_series(series: DataFrame, keep: int) -> tuple[DataFrame, DataFrame]:
    """Retain the first ``keep`` rows of each group of rows that differ only in ``ticker``.

    Returns the retained rows and a mapping from each dropped ``ticker`` to its group's representative (``stand_in``),
    which is the last ticker retained.
    """
    content_struct = struct(column for column in series.columns if column != "ticker")
    hashed = checkpoint(
        with_columns(series, _content=f"sha2(to_json({content_struct}), 256)")
    )
    # Spark pushes the row_number limit below the shuffle, so each task drops its excess rows before shuffling.
    ranked = with_columns(
        hashed, _copy="row_number() OVER (PARTITION BY _content ORDER BY ticker)"
    )
    retained = checkpoint(ranked.filter(f"_copy <= {keep:d}"))
    representatives = retained.filter(f"_copy = {keep:d}").selectExpr(
        "_content", "ticker AS stand_in"
    )
    ticker_mapping = join_summary(
        hashed.select("ticker", "_content"),
        representatives,
        ["_content"],
        spread_by="ticker",
    )
    return retained.select(*series.columns), ticker_mapping.filter(
        "ticker > stand_in"
    ).select("ticker", "stand_in")


def restore_duplicate_tickers(matches: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Add each dropped duplicate ticker back to ``matches`` by copying its representative's small set of rows."""
    matches = checkpoint(matches)
    match_struct = struct(column for column in matches.columns if column != "ticker")
    match_arrays = matches.groupBy(*aliased_columns(stand_in="ticker")).agg(
        *aliased_columns(found=f"collect_list({match_struct})")
    )
    duplicate_matches = join_summary(
        duplicates, match_arrays, ["stand_in"], spread_by="ticker"
    )
    return matches.unionByName(duplicate_matches.selectExpr("ticker", "inline(found)"))
