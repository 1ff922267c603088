"""Exact price arithmetic.

Prices are stored as doubles, whose sums depend on row order, so a mean that falls on half a cent could round
differently between runs. This module treats prices as decimals with a scale of 6 and rounds results once, to two
decimal places, with ties away from zero. Spark's decimals are many times slower than doubles, so each function falls
back to them only where doubles could give a different result.

All finite prices are supported. Those with more than sixteen integer digits, where a double has no fractional precision,
are accumulated in a double separately from the exact sum. Results that include them are limited to double precision.
"""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, try_divide, when

from quotelake.functions.columns import ColumnOrName, as_column, integer_divide

_PRICE_TYPE = "decimal(22,6)"
_MILLION = 1_000_000
_OVERSIZE_THRESHOLD = 1e16
# Oversize prices are scaled down by this factor so that their sum cannot overflow.
_OVERSIZE_UNIT = 2.0**64
# Upper bound on the relative error of a few double-precision operations.
_FLOAT_TOLERANCE = 1e-14


def is_finite(price: ColumnOrName) -> Column:
    """Check that a value is neither NaN nor infinite. Null input returns null."""
    return F.abs(price) < math.inf


def is_positive(price: ColumnOrName) -> Column:
    """Check that a value is positive and finite, in a form that supports Parquet predicate pushdown."""
    price = as_column(price)
    return (price > 0) & (price < math.inf)


def all_positive(prices: Iterable[ColumnOrName]) -> Column:
    """Check that all the given values satisfy ``is_positive``."""
    return reduce(operator.and_, map(is_positive, prices))


def to_micros(price: ColumnOrName) -> Column:
    """Convert a finite price to integer micros (millionths), or 0 if it is oversize.

    The result type is wide enough to sum without overflow.
    """
    price = as_column(price)
    scaled = rint(price * _MILLION)
    is_lossless = (F.abs(price) < 1e9) & (scaled / _MILLION == price)
    decimal_micros = (price.try_cast(_PRICE_TYPE) * _MILLION).cast("decimal(28,0)")
    return (
        when(is_lossless, scaled.cast("long"))
        .when(_is_oversize(price), 0)
        .otherwise(decimal_micros)
    )


def oversize(price: ColumnOrName) -> Column:
    """Return a price scaled down for summing if it is finite but too large for ``to_micros``, otherwise null."""
    return when(_is_oversize(price), as_column(price) / _OVERSIZE_UNIT)


def mean_price(micros_sum: Column, count: Column, oversize_sum: Column) -> Column:
    """Compute the mean of ``count`` prices from the sums of ``to_micros`` and ``oversize``.

    The result is rounded to two decimal places, or null if ``count`` is 0.
    """
    cents = try_divide(micros_sum.try_cast("long"), count * 1e4)
    exact_mean = _round_to_two_places(
        cents,
        F.abs(cents) * _FLOAT_TOLERANCE,
        integer_divide(micros_sum, when(count > 0, count * 5_000)),
    )
    return exact_mean + coalesce(
        try_divide(oversize_sum, count) * _OVERSIZE_UNIT, lit(0.0)
    )


def exceeds(price: ColumnOrName, base: ColumnOrName) -> Column:
    """Check whether one finite price is greater than another when both are rounded to six decimal places."""
    raw_comparison = as_column(price) > as_column(base)
    return when(_is_oversize(price) | _is_oversize(base), raw_comparison).otherwise(
        to_micros(price) > to_micros(base)
    )


def percent_change(price: ColumnOrName, base: ColumnOrName) -> Column:
    """Compute the percent change from ``base`` to ``price``, rounded to two decimal places.

    The result is null for NaN, infinity or a base of 0.
    """
    price, base = as_column(price), as_column(base)
    bps_per_unit = try_divide(lit(1e4), base)
    change_bps = (price - base) * bps_per_unit
    # Rounding both prices to six decimal places changes the result by less than this bound.
    error_bound = (F.abs(change_bps) + 2e4) * (
        F.abs(bps_per_unit) * 2e-10 + _FLOAT_TOLERANCE
    )
    decimal_price = price.try_cast(_PRICE_TYPE)
    decimal_base = base.try_cast(_PRICE_TYPE)
    half_bps = when(
        decimal_base != 0,
        integer_divide((decimal_price - decimal_base) * 20_000, decimal_base),
    )
    exact_change = _round_to_two_places(
        change_bps, error_bound, when(F.abs(change_bps) < 1e18, half_bps)
    )
    approx_change = (
        F.round((try_divide(F.round(price, 6), F.round(base, 6)) - 1) * 100, 2) + 0.0
    )
    return coalesce(
        exact_change, when(is_finite(price) & is_finite(base), approx_change)
    )


def _is_oversize(price: ColumnOrName) -> Column:
    return (F.abs(price) >= _OVERSIZE_THRESHOLD) & is_finite(price)


def _round_to_two_places(
    hundredths: Column, error_bound: Column, half_hundredths: Column
) -> Column:
    """Round a value to two decimal places, given an estimate in ``hundredths`` with an error below ``error_bound``.

    ``half_hundredths`` is the exact number of whole half-hundredths. It is evaluated only if the error could change
    the rounded result.
    """
    nearest = rint(hundredths)
    is_unambiguous = F.abs(hundredths - nearest) + error_bound < 0.5
    # Adding zero normalizes -0.0 to 0.0.
    return (
        when(is_unambiguous, nearest).otherwise(F.round(half_hundredths / 2)) / 100
        + 0.0
    )
