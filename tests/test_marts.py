from datetime import date

import pytest

from quotemill.operators import pages, performance, reports
from quotemill.operators.indicators import fct_technical_indicators
from quotemill.operators.portfolio import (
    fct_portfolio_analytics,
    period_metrics,
    portfolio_history,
    trailing_period,
)
from quotemill.operators.staging import active_instruments, stg_stock_prices
from quotemill.plans import inputs
from quotemill.sources.schemas import WAREHOUSE_SCHEMAS
from quotemill.sources.warehouse import PORTFOLIO
from tests.support import (
    RUN_DATE,
    assert_same_rows,
    bar,
    column,
    make_df,
    make_price_history,
    instrument,
    collect_rows,
    weekdays,
)


def daily_mart(spark, bars, metadata=(), as_of=RUN_DATE):
    indicators = fct_technical_indicators(
        stg_stock_prices(make_df(spark, "raw_stock_prices", bars)), as_of
    )
    return performance.fct_daily_performance(
        indicators, active_instruments(make_df(spark, "stock_metadata", metadata))
    )


def rows_by_ticker(df):
    return {row["ticker"]: row for row in collect_rows(df)}


def test_marts_match_hand_calculated_values(spark):
    days = [
        date(2023, 12, 28),
        date(2023, 12, 29),
        date(2024, 1, 2),
        date(2024, 1, 3),
        date(2024, 1, 4),
    ]
    values = zip(
        days,
        [100, 100, 102, 101, 105],
        [100, 102, 101, 105, 99],
        [1000, 2000, 1000, 6000, 0],
    )
    bars = [
        bar("A", day, close, open=open_price, volume=volume)
        for day, open_price, close, volume in values
    ]
    daily = daily_mart(spark, bars, [instrument("A")], as_of=days[-1])

    expected = {
        "daily_return_pct": [0, 2, -0.98, 3.96, -5.71],
        "sma_20": [100, 101, 101, 102, 101.4],
        "volatility_30d": [None, 1.41, 1.52, 2.19, 3.64],
        "rsi_14": [100, 100, 66.67, 85.71, 46.15],
        "volume_ratio": [1, 1.33, 0.75, 2.4, 0],
        "ytd_return_pct": [0, 2, 0, 3.96, -1.98],
        "trading_signal": ["Hold", "Hold", "Hold", "Strong Buy Signal", "Hold"],
    }
    rows = collect_rows(daily, "date")
    assert {name: [row[name] for row in rows] for name in expected} == expected

    portfolio = fct_portfolio_analytics(daily)
    expected = {
        "current_price": 99,
        "sharpe_ratio": -0.67,
        "win_rate_pct": 40,
        "avg_volume_30d": 2000,
        "return_90d": None,
    }
    expected |= {
        "performance_grade": "F",
        "risk_category": "Low Risk",
        "recommendation": "Hold",
        "excess_return_1d": 0,
    }
    assert collect_rows(portfolio.select(*expected)) == [expected]
    assert portfolio.dtypes == list(WAREHOUSE_SCHEMAS[PORTFOLIO].items())


def test_gain_rank_puts_null_returns_first_and_breaks_ties_by_ticker(spark):
    bars = (
        make_price_history("UP", [100, 105])
        + make_price_history("ALSO", [20, 21])
        + make_price_history("NEW", [7])
    )
    run_date_df = daily_mart(spark, bars).filter(f"date = '{RUN_DATE}'")
    assert column(run_date_df, "ticker", "daily_gain_rank") == ["NEW", "ALSO", "UP"]


def indicator_rows(spark, rows):
    """Build an indicator DataFrame from (ticker, date, close, volume) rows, with all other columns null."""
    metric_cols = (
        "daily_return_pct",
        "pct_change_1d",
        "pct_change_20d",
        "volatility_30d",
        "rsi_14",
        "volume_ratio",
    )
    return spark.createDataFrame(
        rows, "ticker string, date date, close double, volume bigint"
    ).selectExpr(
        "*",
        *(
            f"double(NULL) AS {name}"
            for name in (*metric_cols, "sma_20", "sma_50", "macd")
        ),
        *(f"string(NULL) AS {name}" for name in ("trend_signal", "rsi_signal")),
    )


@pytest.mark.parametrize("first_day", [date.min, date(2024, 3, 5), date(2025, 1, 1)])
def test_daily_mart_handles_null_keys_duplicate_keys_and_missing_months(
    spark, first_day
):
    december = date(2023, 12, 29)
    january = date(2024, 1, 31)
    monday = date(2024, 3, 4)
    tuesday = date(2024, 3, 5)
    rows = [
        ("GAP", december, 5.0, 1),
        ("GAP", january, 10.0, 1),
        ("GAP", monday, 11.0, 1),
        ("GAP", tuesday, 12.0, 1),
    ]
    rows += [
        ("", january, None, 2),
        ("", tuesday, 3.0, 2),
        *[("TWICE", tuesday, 4.0, 3)] * 2,
    ]
    rows += [(None, tuesday, 1.0, 4), ("GAP", None, 1.0, 1)]
    metadata = [
        instrument("GAP"),
        instrument("", company_name="One"),
        instrument("", company_name="Other"),
    ]
    daily = performance.fct_daily_performance(
        indicator_rows(spark, rows),
        make_df(spark, "stock_metadata", metadata),
        first_day,
    )

    expected = [
        *(
            ("", day, name, rank, None)
            for day, rank in ((january, 1), (tuesday, 4))
            for name in ("One", "Other")
        ),
        ("GAP", december, "GAP Works", 1, 0),
        ("GAP", january, "GAP Works", 2, 0),
        ("GAP", monday, "GAP Works", 1, 10),
        ("GAP", tuesday, "GAP Works", 5, 20),
        *[("TWICE", tuesday, None, 2, 0)] * 2,
    ]
    actual = daily.select(
        "ticker", "date", "company_name", "volume_rank", "ytd_return_pct"
    )
    assert sorted(actual.collect()) == [row for row in expected if row[1] >= first_day]


@pytest.mark.parametrize(
    "rank",
    [performance.daily_gain_rank, performance.volume_rank, performance.volatility_rank],
)
def test_standalone_rank_matches_daily_mart(spark, awkward, rank):
    columns = ["ticker", "date", rank.__name__]
    ranked_df = rank(inputs.build_indicators(spark, awkward, RUN_DATE))
    assert_same_rows(
        ranked_df.select(columns),
        inputs.build_daily_mart(spark, awkward, RUN_DATE).select(columns),
    )


def test_portfolio_retains_stale_and_inactive_tickers(spark):
    rising = [bar("UP", day, 101 + n, open=100) for n, day in enumerate(weekdays(70))]
    stale = [{**row, "ticker": "STALE"} for row in rising[:-1]]
    expired = make_price_history("GONE", [1, 2], date(2024, 3, 28))
    metadata = [
        instrument("UP"),
        instrument("STALE"),
        instrument("OFF", is_active=False),
    ]
    rows = rows_by_ticker(
        fct_portfolio_analytics(
            daily_mart(
                spark,
                rising + stale + expired + make_price_history("OFF", [5, 6]),
                metadata,
            )
        )
    )

    assert set(rows) == {"UP", "STALE", "OFF"}
    ratings = [
        rows["STALE"][name]
        for name in (
            "current_price",
            "performance_grade",
            "risk_category",
            "recommendation",
        )
    ]
    assert ratings == [None, "F", "High Risk", "Hold"]
    assert rows["STALE"]["sharpe_ratio"] is not None
    assert (
        rows["OFF"]["return_1d"],
        rows["OFF"]["sector"],
        rows["OFF"]["sector_return_1d"],
    ) == (20, None, None)
    assert rows["UP"]["max_drawdown_20d"] > 0
    assert rows["UP"]["return_90d"] == 60.38


def test_90_day_return_requires_bar_exactly_90_days_earlier(spark):
    friday = date(2024, 6, 28)
    assert column(
        fct_portfolio_analytics(
            daily_mart(spark, make_price_history("A", range(1, 90), friday))
        ),
        "return_90d",
    ) == [None]


def test_monthly_snapshot_matches_portfolio_mart_as_of_same_date(spark, awkward):
    daily = inputs.build_unranked_daily_mart(spark, awkward, RUN_DATE)
    march_snapshot = portfolio_history(daily).filter("analysis_date = '2024-03-29'")
    assert_same_rows(
        march_snapshot, fct_portfolio_analytics(daily.filter("date <= '2024-03-29'"))
    )


@pytest.mark.parametrize("as_of", [RUN_DATE, date(2026, 5, 15), date(2030, 1, 1)])
def test_metrics_from_bars_match_metrics_from_daily_mart(spark, awkward, as_of):
    """The later as-of dates put the retention cutoff inside the trailing period and after all bars, respectively."""
    expected = period_metrics(
        trailing_period(inputs.build_unranked_daily_mart(spark, awkward, as_of))
    )
    assert_same_rows(inputs.build_ticker_metrics(spark, awkward, as_of), expected)


def test_reports_treat_null_return_as_zero_but_sort_it_last(spark):
    bars = make_price_history("LOSER", [100] * 20 + [96]) + make_price_history(
        "FRESH", [5]
    )
    portfolio = fct_portfolio_analytics(
        daily_mart(spark, bars, [instrument("LOSER"), instrument("FRESH")])
    )
    assert column(portfolio, "sector_return_20d") == [-4, -4]
    assert column(reports.sector_summary(portfolio), "avg_return_20d") == [-2]
    assert column(reports.top_performer(portfolio), "ticker") == ["LOSER"]
    assert column(reports.top_gainers(portfolio), "ticker", "place") == [
        "FRESH",
        "LOSER",
    ]
    assert column(reports.portfolio_leaderboard(portfolio), "mart_place", "place") == [
        2,
        1,
    ]


def test_holdings_report_rounds_half_away_from_zero_without_negative_zero(spark):
    bars = (
        make_price_history("HALF", [1234.505])
        + make_price_history("TINY", [-0.004])
        + make_price_history("RSI", [100, 100.1225, 99.245])
    )
    rows = rows_by_ticker(
        reports.holdings_report(fct_portfolio_analytics(daily_mart(spark, bars)))
    )
    assert (rows["HALF"]["current_price"], rows["TINY"]["current_price"]) == (
        "$1234.51",
        "$0.00",
    )
    assert (
        rows["RSI"]["rsi_14"],
        rows["RSI"]["return_1d"],
        rows["RSI"]["return_20d"],
    ) == ("12.3", "-0.88%", "0.00%")


@pytest.mark.parametrize(
    ("stored", "wanted"),
    [("NULL", ["Medium Risk", "High Risk"]), ("'Low Risk'", [None, "Low Risk"])],
)
def test_fallback_risk_category_applies_only_when_column_is_all_null(
    spark, stored, wanted
):
    mart = spark.sql(
        f"VALUES ('A', NULL, string(NULL)), ('B', 30D, {stored}) AS t(ticker, volatility_30d, risk_category)"
    )
    assert (
        column(reports.fallback_risk_category(mart), "risk_category", "ticker")
        == wanted
    )


@pytest.mark.parametrize("buckets", [1, 2, pages.TICKER_BUCKETS])
@pytest.mark.parametrize("count", [0, 19, 20, 500])
def test_prune_old_months_preserves_last_sessions_per_ticker(spark, count, buckets):
    """June has 19 weekdays up to the run date, so the 20th most recent session falls in May."""
    days = {
        "LONG": weekdays(200),
        "GONE": weekdays(60, date(2023, 2, 1)),
        "RARE": weekdays(400)[::30],
        "TWICE": weekdays(50) * 2,
        "UNDATED": [None],
        "PARTLY": [None, RUN_DATE],
        None: weekdays(70),
    }
    daily = spark.createDataFrame(
        [(ticker, day) for ticker in days for day in days[ticker]],
        "ticker string, date date",
    )
    pruned_df = pages.prune_old_months(daily, count, buckets=buckets)
    assert_same_rows(
        pages.last_sessions(pruned_df, count), pages.last_sessions(daily, count)
    )


def test_indicator_history_fills_missing_columns_with_defaults(spark):
    legacy_mart = spark.sql(
        f"VALUES ('A', DATE '{RUN_DATE}', double(NULL)), ('B', DATE '{RUN_DATE}', 1D) AS t(ticker, date, macd)"
    )
    metadata = make_df(spark, "stock_metadata", [instrument("A"), instrument("B")])
    [row] = collect_rows(
        pages.indicator_history(legacy_mart, metadata, RUN_DATE, ticker="A")
    )
    actual = [
        row[name]
        for name in (
            "ticker",
            "macd",
            "sma_20",
            "rsi_14",
            "trend_signal",
            "volume_direction",
        )
    ]
    assert actual == ["A", 0, 0, 50, "Neutral", "up"]
