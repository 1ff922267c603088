"""Data quality checks for the daily price history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_add,
    date_sub,
    greatest,
    lead,
    least,
    lit,
    when,
)

from quotelake.analytics.closes import symbol_date_window
from quotelake.analytics.series import BAR_RANK_COLUMNS, expand_to_trading_days
from quotelake.functions.prices import all_positive
from quotelake.operators.latest import split_latest
from quotelake.schemas import BAR_KEYS, BAR_PRICES


def validate_bars(
    bars: DataFrame, trading_days: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return valid bars, deduplicated by symbol and date, and rejected bars with the first applicable ``reason``."""
    # Safe to broadcast: the calendar has one row per date regardless of the number of symbols.
    calendar = broadcast(
        trading_days.select("trade_date", lit(True).alias("is_trading_day"))
    )
    open_close_cols = ("open_price", "close_price")
    reason = (
        when(col("trade_date").isNull(), "no_date")
        .when(col("is_trading_day").isNull(), "not_trading_day")
        .when(~all_positive(BAR_PRICES).eqNullSafe(True), "bad_price")
        .when(
            (least(*open_close_cols) < col("low_price"))
            | (greatest(*open_close_cols) > col("high_price")),
            "bad_range",
        )
        .when(col("volume").isNull() | (col("volume") < 0), "bad_volume")
    )
    checked_df = bars.join(calendar, "trade_date", "left").select(
        *bars.columns, reason.alias("reason")
    )
    valid_df, duplicates = split_latest(
        checked_df.filter(col("reason").isNull()).drop("reason"),
        BAR_KEYS,
        BAR_RANK_COLUMNS,
    )
    return valid_df, checked_df.filter(col("reason").isNotNull()).union(
        duplicates.withColumn("reason", lit("repeated"))
    )


def history_gaps(history: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Return ranges of consecutive trading days with no price between a symbol's first and last priced trading days."""
    priced_bars = history.filter(col("price").isNotNull()).join(
        broadcast(trading_days), "trade_date", "left_semi"
    )
    priced_days = priced_bars.select(*BAR_KEYS).distinct()
    intervals = priced_days.withColumn(
        "before", lead("trade_date").over(symbol_date_window())
    ).withColumnRenamed("trade_date", "after")
    missing_days = expand_to_trading_days(
        intervals.filter(col("before").isNotNull()),
        trading_days,
        date_add("after", 1),
        date_sub("before", 1),
    )
    gaps = missing_days.groupBy("symbol", "after").agg(
        F.min("trade_date").alias("gap_start"),
        F.max("trade_date").alias("gap_end"),
        count("*").alias("missing_days"),
    )
    return gaps.drop("after")
