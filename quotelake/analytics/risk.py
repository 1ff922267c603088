"""Risk metrics: volatility, maximum drawdown and beta."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    covar_pop,
    first,
    lit,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    var_pop,
    when,
)

from quotelake.analytics.closes import (
    symbol_date_window,
    calendar_range_window,
    clipped_returns,
    closes_by_symbol,
    closes_with_returns,
)
from quotelake.functions.columns import has_multiple_values

# Drawdowns within this tolerance of each other are treated as equal.
_DRAWDOWN_TOLERANCE = 1e-12


def rolling_volatility(
    history: DataFrame, windows: Sequence[int] = (30, 90)
) -> DataFrame:
    """Compute daily returns and their sample standard deviation over each trailing calendar-day window."""
    volatilities = [
        stddev_samp("daily_return")
        .over(calendar_range_window(-days))
        .alias(f"volatility_{days}d")
        for days in windows
    ]
    return closes_with_returns(history).select(
        "symbol", "trade_date", "daily_return", *volatilities
    )


def max_drawdown(history: DataFrame) -> DataFrame:
    """Return each symbol's maximum drawdown with its peak, trough and recovery dates."""
    full_window = symbol_date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_max_drawdown = (col("least") < 1) & (
        col("ratio") - col("least") <= _DRAWDOWN_TOLERANCE
    )
    trough = first(
        when(is_max_drawdown, struct("trade_date", "peak", "ratio")), ignorenulls=True
    )
    drawdowns = (
        closes_by_symbol(history)
        .withColumn(
            "peak",
            F.max("price").over(
                symbol_date_window().rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .withColumn("ratio", col("price") / col("peak"))
        .withColumn("least", F.min("ratio").over(full_window))
        .withColumn("trough", trough.over(full_window))
    )
    trade_date = col("trade_date")
    at_or_above_peak = col("price") >= col("trough.peak")
    return drawdowns.groupBy("symbol").agg(
        coalesce(1 - F.max("trough.ratio"), lit(0.0)).alias("drawdown"),
        F.min(when(at_or_above_peak, trade_date)).alias("peak_date"),
        F.max("trough.trade_date").alias("trough_date"),
        F.min(
            when(at_or_above_peak & (trade_date > col("trough.trade_date")), trade_date)
        ).alias("recovery_date"),
    )


def market_beta(history: DataFrame, min_days: int = 30) -> DataFrame:
    """Compute each symbol's beta and correlation against the equal-weighted market return."""
    returns = clipped_returns(history).select(
        "symbol", "trade_date", col("daily_return").alias("own")
    )
    mean_return = when(has_multiple_values("own"), avg("own")).otherwise(F.max("own"))
    # Safe to broadcast: one row per date regardless of the number of symbols.
    market_returns = broadcast(
        returns.groupBy("trade_date").agg(mean_return.alias("market"))
    )
    covariance = covar_pop("own", "market")
    beta = when(
        has_multiple_values("own"), try_divide(covariance, var_pop("market"))
    ).otherwise(0.0)
    correlation = when(
        has_multiple_values("own"),
        try_divide(covariance, sqrt(var_pop("own") * var_pop("market"))),
    )
    symbol_stats = (
        returns.join(market_returns, "trade_date")
        .groupBy("symbol")
        .agg(
            count("*").alias("return_days"),
            when(has_multiple_values("market"), beta).alias("beta"),
            when(has_multiple_values("market"), correlation).alias("correlation"),
        )
    )
    return symbol_stats.filter(col("return_days") >= min_days)
