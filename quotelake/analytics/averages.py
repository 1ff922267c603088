"""Trailing average prices and percentage deviations from them."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    lag,
    lit,
    size,
    struct,
    when,
)

from quotelake.analytics.closes import symbol_date_window, calendar_range_window, closes
from quotelake.analytics.intraday import SYMBOL_DAY_KEYS, filter_bars_to_tick_range
from quotelake.functions.prices import mean_price, to_micros, oversize, percent_change
from quotelake.operators.joins import lookup_join, salted_lookup_join
from quotelake.operators.layout import repartition_by_keys
from quotelake.schemas import BAR_KEYS

WINDOWS = (7, 30, 90)


def trailing_averages(
    history: DataFrame, as_of: date, windows: Sequence[int] = WINDOWS
) -> DataFrame:
    """Return ``avg_<n>d`` per symbol, longest window first: the mean price from ``n`` days before ``as_of`` onward.

    Duplicates and rows dated after ``as_of`` are included. The average is null if a symbol has no rows in the window.
    """

    def window_mean(days: int) -> Column:
        amount = value_in_window(days, as_of, col("amount"))
        return mean_price(
            F.sum(amount),
            count(amount),
            F.sum(value_in_window(days, as_of, oversize("price"))),
        )

    amounts = history.withColumn(
        "amount", value_in_window(max(windows), as_of, to_micros("price"))
    )
    return amounts.groupBy("symbol").agg(
        *[
            window_mean(days).alias(f"avg_{days}d")
            for days in sorted(windows, reverse=True)
        ]
    )


def value_in_window(days: int, as_of: date, value: Column) -> Column:
    """Return ``value`` for bars in the window starting ``days`` before ``as_of``, otherwise null."""
    return when(col("trade_date") >= as_of - timedelta(days), value)


def price_variation(
    history: DataFrame, quotes: DataFrame, as_of: date, windows: Sequence[int] = WINDOWS
) -> DataFrame:
    """Return each quote's percentage deviation from the rounded trailing averages, for symbols with history."""
    return price_variation_from_averages(
        trailing_averages(history, as_of, windows), quotes, windows
    )


def price_variation_from_averages(
    averages: DataFrame, quotes: DataFrame, windows: Sequence[int] = WINDOWS
) -> DataFrame:
    """Compute ``price_variation`` from precomputed ``trailing_averages``."""
    joined = salted_lookup_join(quotes, averages, ["symbol"], "inner")
    return joined.select(
        "symbol",
        col("price").alias("current_price"),
        *pct_vs_average_columns("price", windows),
    )


def pct_vs_average_columns(
    price_col: str, windows: Sequence[int] = WINDOWS
) -> list[Column]:
    """Build the ``pct_vs_<n>d`` columns, which compare ``price_col`` to each ``avg_<n>d`` column."""
    return [
        percent_change(price_col, f"avg_{days}d").alias(f"pct_vs_{days}d")
        for days in windows
    ]


def dated_averages(history: DataFrame, windows: Sequence[int] = WINDOWS) -> DataFrame:
    """Return point-in-time trailing averages per symbol and trade date (``as_of``), excluding later rows."""
    daily_totals = _aggregate_daily_totals(
        history.filter(col("trade_date").isNotNull())
    )
    avg_cols = [f"avg_{days}d" for days in sorted(windows, reverse=True)]
    return _with_moving_averages(daily_totals, windows).select(
        "symbol", col("trade_date").alias("as_of"), *avg_cols
    )


def prior_day_averages(
    history: DataFrame, ticks: DataFrame, windows: Sequence[int] = WINDOWS
) -> DataFrame:
    """Return the trailing averages through the previous day for each ``symbol`` and ``quote_date`` in ``ticks``."""
    daily_totals = _aggregate_daily_totals(
        filter_bars_to_tick_range(history, ticks, lookback=max(windows))
    )
    tick_dates = ticks.select(
        "symbol", col("quote_date").alias("trade_date")
    ).distinct()
    timeline = _with_moving_averages(
        daily_totals.unionByName(tick_dates, allowMissingColumns=True),
        windows,
        through=-1,
    )
    return timeline.filter(col("prices").isNull()).select(
        "symbol",
        col("trade_date").alias("quote_date"),
        *[f"avg_{days}d" for days in windows],
    )


def dated_variation(
    history: DataFrame, ticks: DataFrame, windows: Sequence[int] = WINDOWS
) -> DataFrame:
    """Return each distinct tick's percentage deviation from the prior-day averages, for symbols with history."""
    averages = prior_day_averages(history, ticks, windows).join(
        history.select("symbol").distinct(), "symbol"
    )
    joined = lookup_join(ticks.distinct(), averages, SYMBOL_DAY_KEYS, "inner")
    return joined.select(
        "symbol", "quoted_at", "price", *pct_vs_average_columns("price", windows)
    )


def closes_with_moving_averages(
    history: DataFrame, windows: Sequence[int]
) -> DataFrame:
    """Return ``closes`` with ``avg_<n>d``, the mean close from ``n`` days earlier through each row's date."""
    daily_totals = closes(history).withColumns(
        {"total": to_micros("price"), "prices": lit(1), "excess": oversize("price")}
    )
    return _with_moving_averages(daily_totals, windows).drop(
        "total", "prices", "excess"
    )


def crossovers(history: DataFrame, fast: int = 7, slow: int = 30) -> DataFrame:
    """Return the days on which the fast moving average crosses the slow one. Days with equal averages are ignored."""
    fast_avg = col(f"avg_{fast}d")
    slow_avg = col(f"avg_{slow}d")
    trends = closes_with_moving_averages(history, (fast, slow)).filter(
        fast_avg != slow_avg
    )
    trends = trends.withColumn(
        "direction", when(fast_avg > slow_avg, "up").otherwise("down")
    )
    crossed = trends.withColumn(
        "crossed", col("direction") != lag("direction").over(symbol_date_window())
    ).filter("crossed")
    return crossed.select("symbol", "trade_date", "direction", fast_avg, slow_avg)


def _aggregate_daily_totals(history: DataFrame) -> DataFrame:
    grouped = history.withColumn("amount", to_micros("price")).groupBy(*BAR_KEYS)
    excess = F.sum(oversize("price"))
    return grouped.agg(
        F.sum("amount").alias("total"),
        count("amount").alias("prices"),
        excess.alias("excess"),
    )


def _with_moving_averages(
    daily_totals: DataFrame, windows: Sequence[int], through: int = 0
) -> DataFrame:
    """Add moving averages over day offsets ``-n`` to ``through``, using daily ``total``, ``prices`` and ``excess``.

    Spark recomputes a sliding frame for every row. Subtracting two cumulative sums costs the same for any window
    length, and is exact because the sums are integers. It would not be exact for the excess of oversized prices, so
    days with an excess (usually none) are collected into an array instead.
    """

    def cumulative_sum(column: str, offset: int) -> Column:
        return coalesce(
            F.sum(column).over(
                calendar_range_window(Window.unboundedPreceding, offset)
            ),
            lit(0),
        )

    window_aggs = {
        f"{column}_{days}": cumulative_sum(column, through)
        - cumulative_sum(column, -days - 1)
        for days in windows
        for column in ("total", "prices")
    }
    excess_entry = when(col("excess").isNotNull(), struct("trade_date", "excess"))
    window_aggs["excesses"] = collect_list(excess_entry).over(
        calendar_range_window(Window.unboundedPreceding, through)
    )

    def window_mean(days: int) -> Column:
        recent_entries = F.filter(
            "excesses",
            lambda entry: datediff("trade_date", entry["trade_date"]) <= days,
        )
        excess = aggregate(recent_entries["excess"], lit(0.0), lambda acc, x: acc + x)
        return mean_price(
            col(f"total_{days}"),
            col(f"prices_{days}"),
            when(size("excesses") > 0, excess),
        )

    averages = {f"avg_{days}d": window_mean(days) for days in windows}
    return (
        repartition_by_keys(daily_totals, "symbol")
        .withColumns(window_aggs)
        .withColumns(averages)
        .drop(*window_aggs)
    )
