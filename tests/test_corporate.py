from datetime import date, timedelta

from pytest import approx

from quotemill.operators import backtests, corporate
from quotemill.plans import inputs
from quotemill.plans.catalog import QUERIES
from tests.support import (
    RUN_DATE,
    assert_same_rows,
    bar,
    column,
    make_df,
    get_test_data_path,
    make_price_history,
    make_corporate_action,
    weekdays,
)


def make_prices_df(spark, *bars, **closes):
    rows = [
        *bars,
        *(
            row
            for ticker, history in closes.items()
            for row in make_price_history(ticker, history)
        ),
    ]
    return make_df(spark, "raw_stock_prices", rows)


def make_corporate_actions_df(spark, *rows):
    return make_df(spark, "corporate_actions", rows)


def test_history_is_back_adjusted_for_inferred_splits_and_reverse_splits(spark):
    adjusted = corporate.split_adjusted_prices(
        make_prices_df(spark, A=[90, 110, 100, 55, 45, 50, 505, 500, 500])
    )
    assert column(adjusted, "restated_close", "date") == approx(
        [450, 550, 500, 550, 450, 500, 505, 500, 500]
    )
    assert column(adjusted, "restated_volume", "date") == approx(
        [200] * 3 + [100] * 3 + [1000] * 3
    )


def test_infer_splits_ignores_crashes_bad_prices_and_unstable_or_unconfirmed_jumps(
    spark,
):
    crash = make_price_history("CRASH", [100, 100, 100, 52, 52, 52])
    crash[3]["open"] = 100
    bars = make_prices_df(
        spark,
        *crash,
        FIRST=[100, 10, 10, 10],
        SPIKE=[10, 10, 10, 100, 10, 10, 10],
        TWICE=[10, 10, 10, 100, 100, 10, 10, 10],
        UNSTEADY=[100, 100, 100, 50, 55.0001, 50],
        LAST=[100, 100, 100, 50, 50],
    )
    assert corporate.infer_splits(bars).isEmpty()


def test_unadjusted_split_anomalies_match_inferred_splits(spark):
    folder = get_test_data_path("sf0.1")
    flagged_splits = (
        QUERIES["bar_anomalies"](spark, folder)
        .filter("likely_fault = 'unadjusted_split'")
        .select("ticker", "date")
    )
    assert not flagged_splits.isEmpty()
    assert_same_rows(
        flagged_splits,
        corporate.infer_splits(inputs.clean(spark, folder)).select("ticker", "date"),
    )


def test_split_audit_uses_latest_announcement_and_first_bar_on_or_after_ex_date(spark):
    split_closes, (*_, friday, monday, _, _, _) = [8, 8, 8, 4, 4, 4, 4], weekdays(7)
    saturday = friday + timedelta(1)
    next_week = RUN_DATE + timedelta(7)
    bars = make_prices_df(
        spark, SHOWN=split_closes, CALLED_OFF=split_closes, RESTATED=[4] * 7
    )
    actions = make_corporate_actions_df(
        spark,
        make_corporate_action(1, "SHOWN", saturday, new_shares=3, old_shares=1),
        make_corporate_action(2, "SHOWN", saturday, new_shares=2, old_shares=1),
        make_corporate_action(3, "CALLED_OFF", monday, new_shares=2, old_shares=1),
        make_corporate_action(4, "CALLED_OFF", monday, is_cancelled=True),
        make_corporate_action(5, "RESTATED", monday, new_shares=2, old_shares=1),
        make_corporate_action(6, "RESTATED", next_week, new_shares=1, old_shares=4),
        make_corporate_action(7, "RESTATED", friday, new_shares=2, old_shares=0),
    )
    assert sorted(corporate.split_audit(bars, actions).collect()) == [
        ("CALLED_OFF", monday, "unexplained", 2, 2),
        ("RESTATED", monday, "not_in_prices", 2, 1),
        ("RESTATED", next_week, "no_bars", 0.25, None),
        ("SHOWN", saturday, "applied", 2, 2),
    ]
    friday_prices = corporate.split_adjusted_prices(bars, actions).filter(
        f"date = '{friday}'"
    )
    assert column(friday_prices, "split_factor", "ticker") == [1, 1, 2]


def test_dividends_are_split_adjusted_reinvested_and_excluded_from_yield_after_one_year(
    spark,
):
    days = [RUN_DATE - timedelta(days_ago) for days_ago in (400, 365, 1, 0)]
    actions = make_corporate_actions_df(
        spark,
        make_corporate_action(1, "A", days[0], cash_amount=9),
        make_corporate_action(2, "A", days[1] - timedelta(2), cash_amount=1),
        make_corporate_action(3, "A", days[1], cash_amount=3),
        make_corporate_action(4, "A", days[2], new_shares=2, old_shares=1),
    )
    result = corporate.total_return_prices(
        make_prices_df(spark, *map(bar, "AAAA", days, [20, 16, 8, 10])), actions
    )
    assert column(result, "dividend", "date") == [0, 2, 0, 0]
    assert column(result, "total_return", "date") == [None, 0, 0, 0.25]
    assert column(result, "adj_close", "date") == approx([8, 8, 8, 10])
    assert column(result, "trailing_yield", "date") == [0, 0.25, 0.25, 0]


def test_backtest_forward_fills_prices_and_stays_flat_without_holdings(spark):
    days = [date(2024, 1, 31), date(2024, 2, 1), date(2024, 2, 29), date(2024, 3, 1)]
    closes = {"A": [10.0, 20.0, 15.0, 30.0], "B": [10.0, 5.0, None, 50.0]}
    quote_rows = [
        (ticker, day, close)
        for ticker, history in closes.items()
        for day, close in zip(days, history)
        if close
    ]
    rating_rows = [
        ("A", days[0], "Buy"),
        ("B", days[0], "Hold"),
        ("A", days[2], "Sell"),
        ("B", days[2], "Buy"),
    ]
    quotes = spark.createDataFrame(quote_rows, ["ticker", "date", "adj_close"])
    ratings = spark.createDataFrame(
        rating_rows, ["ticker", "analysis_date", "recommendation"]
    )
    result = backtests.recommendation_backtest(ratings, quotes, quotes).toArrow()
    assert column(result, "value", "strategy", "date") == approx(
        [100, 125, 100, 200, 100, 200, 150, 150]
    )
    assert column(result, "holdings", "strategy", "date") == [2, 2, 1, 1, 1, 1, 0, 0]
    assert column(result, "drawdown_pct", "strategy", "date") == approx(
        [0, 0, -20, 0, 0, 0, -25, -25]
    )
