"""Test that approximate aggregations match exact results within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from quotemill.operators import feed, market
from quotemill.plans.catalog import QUERIES
from tests.support import compute_expected, collect_rows


def assert_quantile(estimate, values, quantile, rank_error):
    values = sorted(values)
    assert estimate in values
    assert bisect_left(values, estimate) <= (quantile + rank_error) * len(values) + 1
    assert bisect_right(values, estimate) >= (quantile - rank_error) * len(values) - 1


def test_return_quantiles(spark, folder):
    sector_by_ticker = {
        row["ticker"]: row["sector"]
        for row in collect_rows(compute_expected(folder, "active_instruments"))
    }
    returns_by_sector_month = defaultdict(list)
    for row in collect_rows(compute_expected(folder, "staged_prices")):
        if row["daily_return_pct"] is not None:
            sector = sector_by_ticker.get(row["ticker"])
            returns_by_sector_month[
                "Unknown" if sector is None else sector, row["date"].replace(day=1)
            ].append(row["daily_return_pct"])

    result = collect_rows(QUERIES["approx_return_quantiles"](spark, folder))
    assert len(result) == len(returns_by_sector_month)
    for row in result:
        values = returns_by_sector_month[row["sector"], row["month_start"]]
        assert row["observations"] == len(values)
        for name, quantile in market.RETURN_QUANTILES.items():
            assert_quantile(row[name], values, quantile, 0.002)


def assert_cutoffs(result, indicators):
    volatilities_by_date = defaultdict(list)
    for row in collect_rows(indicators):
        volatilities_by_date[row["date"]].append(row["volatility_30d"] or 0)
    result = collect_rows(result)
    assert len(result) == len(volatilities_by_date)
    for row in result:
        values = volatilities_by_date[row["date"]]
        assert_quantile(row["median_volatility"], values, 0.5, 0.01)
        assert_quantile(row["high_risk_cutoff"], values, 0.75, 0.01)
        assert (row["ticker_count"], row["high_risk_count"]) == (
            len(values),
            sum(v > row["high_risk_cutoff"] for v in values),
        )


def test_volatility_cutoffs(spark, folder):
    assert_cutoffs(
        QUERIES["approx_volatility_cutoffs"](spark, folder),
        compute_expected(folder, "technical_indicators"),
    )


def test_volatility_cutoffs_after_sketch_compression(spark):
    indicators_df = spark.range(0, 100_000, 1, 16).selectExpr(
        "DATE '2024-06-27' AS date", "exp(randn(1)) AS volatility_30d"
    )
    assert_cutoffs(market.approx_volatility_cutoffs(indicators_df), indicators_df)


def test_feed_coverage(spark, folder):
    extracts = [
        row
        for row in collect_rows(pq.read_table(f"{folder}/price_extracts.parquet"))
        if None not in (row["ticker"], row["date"])
    ]
    result = collect_rows(QUERIES["approx_feed_coverage"](spark, folder), "fetch_date")
    assert [row["fetch_date"] for row in result] == sorted(
        {row["fetched_at"].date() for row in extracts}
    )
    for row in result:
        keys = [
            (e["ticker"], e["date"])
            for e in extracts
            if 0 <= (row["fetch_date"] - e["fetched_at"].date()).days <= 7
        ]
        assert (row["row_count"], row["approx_tickers"], row["approx_bars"]) == (
            len(keys),
            len(dict(keys)),
            len(set(keys)),
        )


def test_high_cardinality_coverage_is_within_tolerance_and_ignores_duplicates(spark):
    extracts_df = spark.range(400_000).selectExpr(
        "string(id div 4) AS ticker",
        "date_add('2024-06-20', int(id % 4)) AS date",
        "timestampadd(DAY, id % 2, TIMESTAMP_NTZ '2024-06-26') AS fetched_at",
    )
    with_duplicates_df = extracts_df.union(
        extracts_df.filter("ticker LIKE '%7'")
    ).repartition(13)
    coverage, coverage_with_duplicates = (
        collect_rows(feed.approx_feed_coverage(df).drop("row_count"), "fetch_date")
        for df in (extracts_df, with_duplicates_df)
    )
    assert coverage == coverage_with_duplicates
    assert [(row["approx_tickers"], row["approx_bars"]) for row in coverage] == [
        pytest.approx((100_000, 200_000), rel=0.03),
        pytest.approx((100_000, 400_000), rel=0.03),
    ]


def test_detects_heavy_hitters_in_long_tailed_distribution(spark):
    ticker_expr = "if(id % 3 = 0, 'HOT', if(id > 196900, 'LATE', if(id % 250 = 1, 'WARM', string(id))))"
    result = collect_rows(
        feed.approx_heavy_tickers(
            spark.range(200_000).selectExpr(f"{ticker_expr} AS ticker")
        ),
        "ticker",
    )
    assert [tuple(row.values()) for row in result] == [
        ("HOT", 66_667, 200_000),
        ("LATE", 2066, 200_000),
    ]
