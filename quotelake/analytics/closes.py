"""Cleaned daily closing prices and returns, the input to most analytics."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    greatest,
    lag,
    least,
    lit,
    struct,
    unix_date,
)

from quotelake.functions.prices import is_positive
from quotelake.operators.layout import repartition_by_keys

# Unadjusted splits and misscaled prices give huge returns; clipping keeps them from dominating a statistic.
RETURN_LIMIT = 0.2


def symbol_date_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by trade date."""
    return Window.partitionBy("symbol").orderBy("trade_date")


def calendar_range_window(start: int, end: int = 0) -> WindowSpec:
    """Return a per-symbol range window over calendar-day offsets ``start`` to ``end``; negative offsets look back."""
    return (
        Window.partitionBy("symbol")
        .orderBy(unix_date("trade_date"))
        .rangeBetween(start, end)
    )


def closes(history: DataFrame) -> DataFrame:
    """Return the highest positive, finite ``price`` per symbol and day."""
    valid_prices = history.filter(col("trade_date").isNotNull() & is_positive("price"))
    return valid_prices.groupBy("symbol", "trade_date").agg(
        F.max("price").alias("price")
    )


def closes_by_symbol(history: DataFrame) -> DataFrame:
    """Return ``closes`` repartitioned by symbol for window functions."""
    return repartition_by_keys(closes(history), "symbol")


def closes_with_returns(history: DataFrame) -> DataFrame:
    """Return ``closes`` with ``daily_return`` since the previous close, however old; null on a symbol's first day."""
    return closes_by_symbol(history).withColumn(
        "daily_return", col("price") / lag("price").over(symbol_date_window()) - 1
    )


def clipped_returns(history: DataFrame) -> DataFrame:
    """Return closes with a non-null ``daily_return``, clipped to ``[-RETURN_LIMIT, RETURN_LIMIT]``."""
    clipped = greatest(least("daily_return", lit(RETURN_LIMIT)), lit(-RETURN_LIMIT))
    return (
        closes_with_returns(history)
        .filter(col("daily_return").isNotNull())
        .withColumn("daily_return", clipped)
    )


def return_vectors(history: DataFrame) -> DataFrame:
    """Return one row per symbol with aligned arrays of clipped ``returns`` and ``days`` since the Unix epoch."""
    points = collect_list(struct(unix_date("trade_date").alias("day"), "daily_return"))
    vectors = clipped_returns(history).groupBy("symbol").agg(points.alias("points"))
    return vectors.select(
        "symbol",
        col("points.day").alias("days"),
        col("points.daily_return").alias("returns"),
    )
