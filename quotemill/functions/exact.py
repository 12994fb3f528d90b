"""Exact fixed-point arithmetic on prices, without high-precision decimals.

Mean prices often fall exactly on half a cent, where floating point can round either way, and Spark's high-precision
decimals are slow. Prices are therefore scaled to ticks of 0.0001 and two-decimal metrics to hundredths. Doubles add
and multiply these integers exactly, and each result is divided and rounded only once, half away from zero.

All functions take and return SQL expressions. They reference each argument once where possible, because the JVM stops
compiling a projection whose generated code grows too large.
"""

from __future__ import annotations

import math

TICKS_PER_UNIT = 10_000
TICKS_PER_CENT = 100

_ONE_PLUS_EPSILON = f"{math.nextafter(1, 2)!r}D"


def to_ticks(price: str) -> str:
    """Convert a ``decimal(12,4)`` price to an integer number of ticks."""
    return f"rint(double({price}) * {TICKS_PER_UNIT})"


def to_hundredths(metric: str) -> str:
    """Convert a double already rounded to two decimals to an integer number of hundredths."""
    return f"rint({metric} * 100)"


def round_half_away_from_zero(value: str) -> str:
    """Round half away from zero, never returning negative zero.

    ``rint`` rounds half to even, so the value is first scaled by one plus machine epsilon. This changes the rounding
    of exact ties but of no other integer quotient, as long as the dividend is below 2**50. That covers every mean
    price, and percent changes for price moves of up to eleven million.
    """
    return f"(rint(({value}) * {_ONE_PLUS_EPSILON}) + 0)"


def integer_mean(total: str, count: str) -> str:
    """Return the mean rounded to an integer, or null if there are no values.

    Very large means skip the epsilon adjustment, which would distort the result.
    """
    mean = f"try_divide({total}, {count})"
    return f"if(abs({mean}) < {2**50}, {round_half_away_from_zero(mean)}, rint({mean}))"


def round_from_hundredths(hundredths: str) -> str:
    """Convert a possibly fractional number of hundredths to a value rounded to two decimals."""
    return f"{round_half_away_from_zero(hundredths)} / 100"


def ticks_to_rounded_price(ticks: str, count: str = "1") -> str:
    """Divide ``ticks`` by ``count`` and convert the result to a price rounded to cents."""
    return round_from_hundredths(f"({ticks}) / ({TICKS_PER_CENT}D * {count})")


def percent(numerator: str, denominator: str) -> str:
    """Return ``numerator`` as a percentage of ``denominator``, to two decimals; null if ``denominator`` is 0."""
    return round_from_hundredths(f"try_divide(10000D * ({numerator}), {denominator})")


def percent_change(new_ticks: str, old_ticks: str) -> str:
    """Return the percent change between two tick values, to two decimals; null if ``old_ticks`` is 0."""
    return percent(f"{new_ticks} - {old_ticks}", old_ticks)


def rounded_mean(metric: str) -> str:
    """Aggregate a two-decimal metric to its mean, also rounded to two decimals. Nulls are ignored."""
    return round_from_hundredths(f"avg({to_hundredths(metric)})")


def stddev_from_variance(variance: str, count: str, times: str = "1") -> str:
    """Convert Spark's variance of ``count`` integers to their sample standard deviation, multiplied by ``times``.

    The exact variance multiplied by ``count * (count - 1)`` is an integer. Rounding to it removes the aggregate's
    floating-point error, so a standard deviation that is exactly a rounding tie remains one.
    """
    denominator = f"({count} * ({count} - 1D))"
    return f"sqrt(try_divide(rint({variance} * {denominator}) * pow({times}, 2), {denominator}))"
