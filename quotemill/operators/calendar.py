"""Detect data gaps in trading days. ``sessions`` is any table whose distinct dates form the trading calendar.

Gaps are computed as differences of cumulative session counts, which avoids cross joining tickers with the calendar.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from quotemill.functions.frames import lag_expr
from quotemill.functions.sql import case_when, literal, aliased_columns, with_columns

EMPTY_CALENDAR_END = date(1969, 12, 31)


def with_sessions(df: DataFrame, sessions: DataFrame, **date_exprs: str) -> DataFrame:
    """Add a trading calendar struct column for each named date expression.

    The struct holds the cumulative session count (``so_far``), the latest session on or before the date (``last``) and
    the following session (``next``). The lookup table has one row per calendar day, so it is small enough to sort in a
    single task and broadcast.
    """
    min_date, max_date = map(
        literal, sessions.selectExpr("min(date)", "max(date)").first()
    )
    numbered_sessions = (
        sessions.select("date")
        .distinct()
        .selectExpr(
            "bigint(row_number() OVER (ORDER BY date)) AS so_far",
            "date AS last",
            "lead(date) OVER (ORDER BY date) AS next",
        )
    )
    sentinel_row = df.sparkSession.sql(f"SELECT 0, date_sub({min_date}, 1), {min_date}")
    calendar_days = numbered_sessions.union(sentinel_row).selectExpr(
        "*", "explode(sequence(0, coalesce(datediff(next, last) - 1, 0))) AS since"
    )
    for name, date_expr in date_exprs.items():
        lookup = calendar_days.selectExpr(
            "date_add(last, since) AS _day", f"struct(so_far, last, next) AS {name}"
        )
        clamped = with_columns(
            df,
            _day=f"least(greatest({date_expr}, date_sub({min_date}, 1)), {max_date})",
        )
        df = clamped.join(broadcast(lookup), "_day", "left").drop("_day")
    return df


def missing_sessions(bars: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the ranges of trading days missing between consecutive bars of each ticker."""
    bar_pairs = bars.selectExpr(
        "ticker",
        f"{lag_expr('date')} AS before",
        "date",
        f"{lag_expr('close')} AS close_before",
        "close AS close_after",
    )
    candidate_gaps = with_sessions(
        bar_pairs.filter("datediff(date, before) > 1"),
        sessions,
        opening="before",
        closing="date_sub(date, 1)",
    )
    return candidate_gaps.filter("closing.so_far > opening.so_far").selectExpr(
        "ticker",
        "opening.next AS gap_start",
        "closing.last AS gap_end",
        "closing.so_far - opening.so_far AS missing_days",
        "close_before",
        "close_after",
    )


def sessions_before(sessions: DataFrame, as_of: date) -> tuple[DataFrame, bool]:
    """Return the trading days before ``as_of`` and whether the calendar is stale.

    A calendar loaded alongside the prices goes stale when they do, which would hide the outage. Every weekday after
    its last date is therefore treated as a trading day; if the calendar is empty, all weekdays count.
    """
    known_sessions = sessions.filter(f"date < {literal(as_of)}").select("date")
    calendar_end = sessions.selectExpr("max(date)").first()[0] or EMPTY_CALENDAR_END
    gap_days = (as_of - calendar_end).days
    extended_dates = sessions.sparkSession.range(1, gap_days).selectExpr(
        f"date_add({literal(calendar_end)}, int(id)) AS date"
    )
    is_stale = any(
        (calendar_end + timedelta(offset)).weekday() < 5
        for offset in range(1, gap_days)
    )
    return known_sessions.union(extended_dates.filter("weekday(date) < 5")), is_stale


def price_freshness(
    bars: DataFrame,
    instruments: DataFrame,
    sessions: DataFrame,
    as_of: date,
    daily_lookback_days: int,
) -> DataFrame:
    """Count the sessions missing between each instrument's last bar and ``as_of``, and pick the load to fill them.

    The daily load is enough if the first missing session is at most ``daily_lookback_days`` calendar days ago.
    """
    sessions, is_stale = sessions_before(sessions, as_of)
    latest_dates = bars.groupBy("ticker").agg(*aliased_columns(last_date="max(date)"))
    instrument_sessions = with_sessions(
        instruments.join(latest_dates, "ticker", "left"),
        sessions,
        had="last_date",
        due=literal(as_of),
    )
    sessions_behind = (
        "if(last_date IS NULL, NULL, greatest(due.so_far - had.so_far, 0))"
    )
    within_lookback = f"last_date IS NOT NULL AND had.next >= {literal(as_of - timedelta(daily_lookback_days))}"
    remedy = case_when(
        {"none": f"{sessions_behind} = 0", "daily_load": within_lookback}, "backfill"
    )
    return instrument_sessions.selectExpr(
        "ticker",
        "last_date",
        f"{sessions_behind} AS sessions_behind",
        f"{remedy} AS remedy",
        f"{is_stale} AS calendar_stale",
    )


def loader_reliability(
    outcomes: DataFrame, sessions: DataFrame, as_of: date
) -> DataFrame:
    """Summarise each loader's runs over the sessions from its first logged day to the day before ``as_of``.

    A loader that never started writes no log entry, so skipped days are derived from the trading calendar.
    """
    sessions, is_stale = sessions_before(sessions, as_of)
    daily_outcomes = with_sessions(
        outcomes.filter(f"execution_date < {literal(as_of)}"),
        sessions,
        day="execution_date",
    )
    job_stats = (
        daily_outcomes.filter("day.so_far > 0 AND day.last = execution_date")
        .groupBy("job_name")
        .agg(
            *aliased_columns(
                first_session="min(day.so_far)",
                loaded_days="count_if(successes > 0)",
                failed_days="count_if(successes = 0)",
                retries="sum(greatest(attempts - 1, 0))",
                last_loaded="max(execution_date) FILTER (WHERE successes > 0)",
            )
        )
    )
    expected_days = "today.so_far - first_session + 1"
    return with_sessions(
        job_stats, sessions, today=f"date_sub({literal(as_of)}, 1)"
    ).selectExpr(
        "job_name",
        f"{expected_days} AS due_days",
        "loaded_days",
        "failed_days",
        f"{expected_days} - loaded_days - failed_days AS skipped_days",
        "retries",
        "last_loaded",
        f"{is_stale} AS calendar_stale",
    )
