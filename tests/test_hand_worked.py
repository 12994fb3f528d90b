"""Boundary cases with hand-computed expected values, independent of any reference implementation."""

from datetime import date, datetime, timedelta

import pytest
from pytest import approx

from quotemill.operators import backtests, reports
from quotemill.plans.catalog import QUERIES
from quotemill.sources.schemas import WAREHOUSE_SCHEMAS, to_ddl
from quotemill.sources.warehouse import PORTFOLIO
from tests.support import (
    RUN_DATE,
    bar,
    make_extract,
    make_price_history,
    create_input_folder,
    instrument,
    make_response,
    weekdays,
)


def june(day):
    return date(2024, 6, day)


def run_date_at_hour(hour):
    return datetime(2024, 6, 27, hour)


def make_trading_calendar(days):
    return [{"index_name": "Broad", "date": day} for day in days]


def values(df, *columns):
    """Collect the given columns (all by default) as tuples, sorted by those columns."""
    columns = columns or df.columns
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_query(name, options=None, **tables):
        return QUERIES[name](
            spark,
            create_input_folder(tmp_path_factory.mktemp("case"), **tables),
            **(options or {})
        )

    return run_query


@pytest.fixture
def portfolio(spark):
    def make_portfolio_df(**columns):
        rows = [
            dict(zip(["ticker", *columns], row))
            for row in zip("ABCDEFGH", *columns.values())
        ]
        return spark.createDataFrame(rows, to_ddl(WAREHOUSE_SCHEMAS[PORTFOLIO]))

    return make_portfolio_df


def test_top_sharpe_ranks_null_above_negative_and_breaks_ties_by_return(portfolio):
    mart = portfolio(
        sharpe_ratio=[-0.1, None, 0.0, 0.0, 2.0], return_20d=[9.0, None, -5.0, 1.0, 0.0]
    )
    assert values(reports.top_sharpe(mart, 4), "place", "ticker") == [
        (1, "E"),
        (2, "D"),
        (3, "C"),
        (4, "B"),
    ]


def test_high_risk_is_strictly_above_interpolated_upper_quartile(portfolio):
    columns = ("place", "ticker", "cutoff")
    assert values(
        reports.high_risk_screen(portfolio(volatility_30d=[None, 2.0, 4.0, 8.0])),
        *columns
    ) == [(1, "D", 5)]
    assert values(
        reports.high_risk_screen(portfolio(volatility_30d=[1.0, 2.0, 3.0, 4.0, 5.0])),
        *columns
    ) == [(1, "E", 4)]


def test_boundary_values_are_assigned_to_lower_quadrant(portfolio):
    mart = portfolio(volatility_30d=[None, 2.0, 9.0], return_20d=[0.01, 0.0, None])
    columns = ("ticker", "median_volatility", "high_volatility", "positive_return")
    assert values(reports.risk_return_quadrants(mart), *columns) == [
        ("A", 2, False, True),
        ("B", 2, False, False),
        ("C", 2, True, False),
    ]


def test_sell_list_includes_strong_sell_and_sorts_null_returns_last(portfolio):
    mart = portfolio(
        recommendation=["Sell", "Strong Sell", "Hold", "Buy"],
        return_20d=[None, -9.0, 1.0, 1.0],
    )
    assert values(
        reports.recommendation_lists(mart),
        "list_name",
        "place",
        "ticker",
        "return_20d",
        "rsi_14",
    ) == [
        ("Buy", 1, "D", 1, 50),
        ("Sell", 1, "B", -9, 50),
        ("Sell", 2, "A", 0, 50),
    ]


def test_risk_distribution_breaks_count_ties_by_name(portfolio):
    mart = portfolio(
        risk_category=["Low Risk", "Medium Risk", "High Risk", "Medium Risk"]
    )
    assert values(reports.risk_distribution(mart)) == [
        ("High Risk", 1, 2),
        ("Low Risk", 1, 3),
        ("Medium Risk", 2, 1),
    ]


def test_latest_prices_includes_null_closes_and_inactive_tickers(run):
    bars = make_price_history("A", [5, None]) + make_price_history("a", [1])
    instruments = [instrument("A", is_active=False), instrument("B")]
    latest = run("latest_prices", raw_stock_prices=bars, stock_metadata=instruments)
    assert values(latest, "ticker", "date", "close") == [("A", RUN_DATE, None)]


def test_gains_use_bars_before_retention_cutoff_but_previous_close_does_not(run):
    result = run(
        "gain_loss",
        raw_stock_prices=make_price_history("A", [10, 16, 13], last=date(2022, 6, 28)),
    )
    assert values(result.drop("ticker")) == [
        (date(2022, 6, 27), 16, None, 6, 0, 3, 0),
        (date(2022, 6, 28), 13, 16, 0, 3, 2, 1),
    ]


def test_recent_performance_covers_90_days_and_ranks_null_change_first(run):
    first_day = date(2024, 3, 29)
    later_day = date(2024, 7, 5)
    bars = [
        *make_price_history("A", [10, 12], first_day),
        bar("B", first_day, 1),
        bar("B", later_day, 2),
    ]
    result = run("recent_performance", raw_stock_prices=bars)
    assert values(result, "place", "ticker", "date", "ytd_return_pct") == [
        (1, "B", later_day, 100),
        (2, "B", first_day, 0),
        (3, "A", first_day, 20),
    ]


def test_last_sessions_limits_by_row_count_and_preserves_volume_ranks(run):
    days = weekdays(91)
    result = run(
        "last_sessions",
        raw_stock_prices=[
            *make_price_history("A", range(1, 92)),
            bar("B", days[0], 1, volume=1),
        ],
    )
    oldest = result.filter("place >= 90 OR ticker = 'B'")
    assert values(oldest, "ticker", "place", "date", "volume_rank") == [
        ("A", 90, days[1], 1),
        ("B", 1, days[0], 2),
    ]


def test_schema_limits_apply_to_code_points_and_rounded_prices(run):
    valid_row = make_extract(1, "Ä" * 10, RUN_DATE, 99999999.99994)
    invalid_row = make_extract(
        2, "A" * 10 + " ", None, 1.0, high=float("nan"), low=-99999999.99995
    )
    result = run(
        "schema_violations", price_extracts=[valid_row, invalid_row, invalid_row]
    )
    assert values(result, "extract_id", "column_name", "violation") == [
        (2, "date", "not_null"),
        (2, "high", "not_finite"),
        (2, "low", "out_of_range"),
        (2, "ticker", "too_long"),
    ]


def test_duplicate_keys_counts_rows_deliveries_batches_and_values_separately(run):
    rows = [
        make_extract(n, "A", RUN_DATE, close, batch_id=n // 3)
        for n, close in enumerate([0.0, -0.0, None, 1.0])
    ]
    result = run(
        "duplicate_keys",
        price_extracts=[*rows, rows[0], *[make_extract(9, None, RUN_DATE, 1.0)] * 2],
    )
    assert values(result) == [("A", RUN_DATE, 5, 4, 2, 3)]


def test_reverting_to_earlier_values_creates_new_version(run):
    rows = [
        make_extract(9 - hour, "A", RUN_DATE, close, hour=hour)
        for hour, close in enumerate([1.0, 1.00004, 2.0, 1.0])
    ]
    result = run("price_revisions", price_extracts=rows * 2)
    assert values(
        result, "version_number", "close", "valid_from", "valid_to", "deliveries"
    ) == [
        (1, 1, run_date_at_hour(0), run_date_at_hour(2), 2),
        (2, 2, run_date_at_hour(2), run_date_at_hour(3), 1),
        (3, 1, run_date_at_hour(3), None, 1),
    ]


def test_reconciliation_uses_latest_extract_and_null_safe_equality(run):
    deliveries = [(june(24), None), (june(25), 5.0), (june(25), 6.0), (june(26), 1.0)]
    rows = [
        make_extract(extract_id, "A", day, close)
        for extract_id, (day, close) in enumerate(deliveries)
    ]
    result = run(
        "reconcile_extracts",
        price_extracts=rows,
        raw_stock_prices=make_price_history("A", [9, None, 5], june(25)),
    )
    assert values(result) == [("A", 1, 1, 1, june(25), june(26))]


def test_refetch_list_includes_tickers_without_valid_response_on_run_date(run):
    yesterday = datetime(2024, 6, 26, 18)
    valid_body = {june(26): 1}
    throttled_body = '{"Note": "wait"}'
    payloads = [
        ("A", throttled_body, yesterday),
        ("A", valid_body, yesterday),
        ("A", throttled_body, run_date_at_hour(1)),
    ]
    payloads += [
        ("B", valid_body, run_date_at_hour(1)),
        ("B", None, run_date_at_hour(2)),
    ]
    responses = [
        make_response(payload_id, *payload)
        for payload_id, payload in enumerate(payloads)
    ]
    result = run(
        "refetch_list",
        quote_payloads=responses,
        stock_metadata=list(map(instrument, "ABC")),
    )
    assert values(result) == [
        ("A", "note", yesterday, 1, None),
        ("C", None, None, 0, None),
    ]


def test_missing_sessions_counts_trading_days_between_clean_bars(run):
    bars = [bar("A", june(17), 1), bar("A", june(20), None), bar("A", june(24), 2)]
    bars += [bar("B", june(18), 1), bar("B", june(20), 1)]
    result = run(
        "missing_sessions",
        raw_stock_prices=bars,
        market_indices=make_trading_calendar(map(june, [17, 18, 20, 21, 24, 25])),
    )
    assert values(result) == [("A", june(18), june(21), 3, 1, 2)]


def test_run_outcome_uses_latest_log_row_without_falling_back_to_earlier_error(run):
    events = [
        ("FAILED", None, "first"),
        ("SUCCESS", run_date_at_hour(1), None),
        ("FAILED", run_date_at_hour(2), None),
        ("RUNNING", run_date_at_hour(2), None),
    ]
    run_key = {"job_name": "load", "execution_date": RUN_DATE}
    log_rows = [
        {
            **run_key,
            "id": str(n),
            "status": status,
            "created_at": created_at,
            "error_message": error,
            "records_processed": n,
        }
        for n, (status, created_at, error) in enumerate(events)
    ]
    assert values(run("run_outcomes", run_logs=log_rows)) == [
        ("load", RUN_DATE, 1, 2, 1, "RUNNING", 1, None)
    ]


def test_weekly_resampling_spans_months_and_preserves_null_first_open(run):
    bars = [
        bar("A", date(2024, 5, 31), 1, open=None),
        bar("A", june(2), 2, volume=None),
        bar("A", june(3), 3),
    ]
    assert values(
        run("resampled_bars", raw_stock_prices=bars),
        "grain",
        "period_start",
        "open",
        "close",
        "volume",
    ) == [
        ("month", date(2024, 5, 1), None, 1, 1000),
        ("month", june(1), 2, 3, 1000),
        ("week", date(2024, 5, 27), None, 2, 1000),
        ("week", june(3), 3, 3, 1000),
    ]


def test_asof_returns_use_last_close_on_or_before_period_start(run):
    bars = [
        bar("A", RUN_DATE - timedelta(days_ago), close)
        for days_ago, close in [(0, 12), (29, 1), (30, 8), (61, 9), (99, 0)]
    ]
    result = values(
        run("asof_returns", raw_stock_prices=bars),
        "lookback_days",
        "base_close",
        "return_pct",
    )
    assert result == [
        (30, 8, 50),
        (60, 9, 33.33),
        (90, 0, None),
        (180, None, None),
        (365, None, None),
    ]


def test_52_week_high_must_exceed_every_close_in_previous_364_days(run):
    prior_closes = [
        ("A", 365, 99),
        ("A", 1, 5),
        ("B", 364, 99),
        ("B", 1, 5),
        ("C", 1, 6),
        ("D", 1, 7),
    ]
    bars = [
        bar(ticker, RUN_DATE - timedelta(days_ago), close)
        for ticker, days_ago, close in prior_closes
    ]
    breadth = run(
        "market_breadth",
        raw_stock_prices=bars + [bar(ticker, RUN_DATE, 6) for ticker in "ABCDE"],
    )
    columns = (
        "date",
        "ticker_count",
        "advancers",
        "decliners",
        "new_highs",
        "new_lows",
        "advance_decline_line",
    )
    assert values(breadth, *columns)[-1] == (RUN_DATE, 5, 2, 1, 1, 1, -1)


def test_sector_index_compounds_mean_of_available_daily_returns(run):
    bars = (
        make_price_history("A", [8, 16, 8])
        + make_price_history("B", [8, 0, 16])
        + make_price_history("C", [1, 9, 99])
    )
    instruments = [
        instrument("A", sector=None),
        instrument("B", sector="Unknown"),
        instrument("C", is_active=None),
    ]
    result = values(
        run("sector_index", raw_stock_prices=bars, stock_metadata=instruments)
    )
    assert result == [
        ("Unknown", june(26), 1, 1, approx(200)),
        ("Unknown", june(27), 2, 0.25, approx(250)),
    ]


def test_forward_returns_require_later_row_and_two_positive_prices(run):
    result = values(
        run(
            "signal_backtest",
            raw_stock_prices=make_price_history("A", [100, 100, 101, 101, 0, 50]),
        )
    )
    assert result == [
        ("Hold", 1, 3, approx(1 / 3), 0, 1, approx(1 / 3)),
        ("Hold", 5, 1, -50, -50, -50, 0),
    ]


def test_trade_exits_on_first_non_bullish_bar(run):
    # The short and long moving averages first differ on bar 21.
    closes = [10] * 20 + [12, 8, 11]
    days = weekdays(23)
    assert values(
        run("trend_trades", raw_stock_prices=make_price_history("A", closes))
    ) == [
        ("A", days[20], 12, days[21], 8, 1, -33.33),
        ("A", days[22], 11, None, None, 1, None),
    ]


def test_trend_strategy_earns_next_bar_return_for_each_held_bar(run):
    result = run(
        "window_sweep", raw_stock_prices=make_price_history("A", [10] * 5 + [12, 15])
    ).filter("long_window = 30")
    assert values(
        result, "short_window", "bars_held", "entries", "growth", "hold_growth"
    ) == [
        (5, 2, 1, approx(1.25), 1.5),
        (10, 0, 0, 1, 1.5),
        (20, 0, 0, 1, 1.5),
    ]


def test_transitions_join_consecutive_months_only(spark):
    ratings = spark.sql(
        """VALUES ('A', DATE '2023-12-29', 'Buy', 10.0), ('A', DATE '2024-01-31', 'Buy', 11.0),
            ('A', DATE '2024-02-29', 'Hold', NULL), ('A', DATE '2024-04-30', 'Sell', 5.0)
        AS t(ticker, analysis_date, recommendation, current_price)"""
    )
    result = values(backtests.recommendation_transitions(ratings))
    assert result == [
        ("Buy", "Buy", 1, 0.5, 1, approx(10)),
        ("Buy", "Hold", 1, 0.5, 0, None),
    ]


def test_max_drawdown_uses_first_deepest_trough_and_last_preceding_peak(run):
    days = weekdays(6)
    result = run(
        "peak_drawdowns",
        raw_stock_prices=make_price_history("A", [10, 10, 5, 10, 5, 7.5])
        + make_price_history("B", [1, 1, 2]),
    )
    assert values(result) == [
        ("A", -50, days[1], days[2], days[3], -25),
        ("B", 0, None, None, None, 0),
    ]


def test_value_at_risk_uses_second_worst_of_21_returns_and_requires_at_least_20(run):
    bars = [
        row
        for flat_days, ticker in enumerate("ABC", 18)
        for row in make_price_history(ticker, [8, 4, *[3] * flat_days])
    ]
    assert values(run("value_at_risk", raw_stock_prices=bars)) == [
        ("B", 20, -0.5, -0.5),
        ("C", 21, -0.25, -0.375),
    ]


def test_beta_is_regression_slope_and_requires_20_paired_returns(run):
    # The index gains 100% or loses 50% on the days the ticker gains 300% or loses 75%.
    levels = {
        "Swinging": [1, 2] * 10 + [1],
        "Flat": [5] * 21,
        "Short": [None] + [1, 2] * 10,
    }
    indices = [
        {"index_name": name, "date": day, "close_price": level}
        for name, history in levels.items()
        for day, level in zip(weekdays(21), history)
    ]
    result = values(
        run(
            "benchmark_beta",
            raw_stock_prices=make_price_history("A", [1, 4] * 10 + [1]),
            market_indices=indices,
        )
    )
    assert result == [
        ("A", "Flat", 20, None, None, None),
        ("A", "Swinging", 20, approx(2.5), approx(0.5), approx(1)),
    ]


def test_daily_load_lookback_is_seven_calendar_days_including_holidays(run):
    # 19 June is a holiday, so five sessions can span eight calendar days.
    bars = [bar("A", june(17), 1), bar("B", june(18), 1), bar("C", june(25), 1)]
    tables = {
        "stock_metadata": list(map(instrument, "ABCD")),
        "market_indices": make_trading_calendar(map(june, [17, 18, 20, 21, 24, 25])),
    }
    result = run(
        "price_freshness", {"as_of": june(26)}, raw_stock_prices=bars, **tables
    )
    assert values(result.drop("last_date")) == [
        ("A", 5, "backfill", False),
        ("B", 4, "daily_load", False),
        ("C", 0, "none", False),
        ("D", None, "backfill", False),
    ]


def test_outage_is_detected_when_trading_calendar_is_also_stale(run):
    nine_weeks_later = {"as_of": RUN_DATE + timedelta(weeks=9)}
    tables = {
        "raw_stock_prices": [bar("A", june(26), 1)],
        "stock_metadata": [instrument("A")],
        "market_indices": make_trading_calendar([june(25), june(26)]),
        "run_logs": [
            {"job_name": "load", "execution_date": june(26), "status": "SUCCESS"}
        ],
    }
    assert values(run("price_freshness", nine_weeks_later, **tables)) == [
        ("A", june(26), 45, "backfill", True)
    ]
    assert values(run("loader_reliability", nine_weeks_later, **tables)) == [
        ("load", 46, 1, 0, 45, 0, june(26), True)
    ]
