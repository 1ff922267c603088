"""Intraday analytics on ticks, the distinct quotes in the quote table's change feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    greatest,
    least,
    struct,
    try_divide,
)

from quotelake.analytics.closes import closes
from quotelake.functions.prices import is_positive
from quotelake.functions.times import to_local_date, seconds_between
from quotelake.operators.changes import filter_upserts
from quotelake.operators.joins import as_of, lookup_join
from quotelake.operators.sequences import SlicedWindow, following

TICK_COLUMNS = ("symbol", "quoted_at", "price")
SYMBOL_DAY_KEYS = ("symbol", "quote_date")


def extract_ticks(changes: DataFrame) -> DataFrame:
    """Return upserted quotes with a timestamp and a positive price, adding the UTC ``quote_date``. Keep duplicates."""
    valid_quotes = filter_upserts(changes).filter(
        col("quoted_at").isNotNull() & is_positive("price")
    )
    return valid_quotes.select(
        *TICK_COLUMNS, to_local_date("quoted_at").alias("quote_date")
    )


def distinct_ticks(changes: DataFrame) -> DataFrame:
    """Deduplicate the output of ``extract_ticks``, removing redeliveries and repeated polls."""
    return extract_ticks(changes).distinct()


def filter_bars_to_tick_range(
    bars: DataFrame, ticks: DataFrame, lookback: int = 0
) -> DataFrame:
    """Keep bars from ``lookback`` days before the first tick through the last tick's date. The scan prunes the rest."""
    bounds = ticks.agg(
        date_sub(F.min("quote_date"), lookback).alias("first"),
        F.max("quote_date").alias("last"),
    )
    trade_date = col("trade_date")
    return bars.filter(
        (trade_date >= bounds.select("first").scalar())
        & (trade_date <= bounds.select("last").scalar())
    )


def compare_to_previous_close(changes: DataFrame, history: DataFrame) -> DataFrame:
    """Join each tick to its symbol's latest close before that day and compute the percentage change."""
    tick_dates = extract_ticks(changes).select(*SYMBOL_DAY_KEYS).distinct()
    daily_closes = closes(history).select(
        "symbol",
        col("trade_date").alias("quote_date"),
        col("trade_date").alias("previous_date"),
        col("price").alias("previous_close"),
    )
    previous_closes = as_of(
        tick_dates, daily_closes, ["symbol"], "quote_date", strict=True
    )
    change_pct = (col("price") - col("previous_close")) / col("previous_close") * 100
    return lookup_join(
        distinct_ticks(changes), previous_closes, SYMBOL_DAY_KEYS
    ).select(
        *TICK_COLUMNS, "previous_date", "previous_close", change_pct.alias("change_pct")
    )


def time_weighted_prices(changes: DataFrame) -> DataFrame:
    """Compute each symbol's daily time-weighted average price (TWAP), weighting ticks by the time until the next."""
    window = SlicedWindow(
        extract_ticks(changes), SYMBOL_DAY_KEYS, ["quoted_at", "price"]
    )
    with_next = window.annotate(next=following("quoted_at", "price"))
    deduplicated = with_next.filter(
        ~col("next").eqNullSafe(struct("quoted_at", "price"))
    )
    weighted_ticks = deduplicated.withColumn(
        "weight", seconds_between("quoted_at", "next.quoted_at").cast("double")
    )
    weighted_mean = try_divide(F.sum(col("price") * col("weight")), F.sum("weight"))
    # Zero total weight means one shared timestamp, so the highest price is the last. Clamping also absorbs rounding.
    twap = greatest(least(weighted_mean, F.max("price")), F.min("price"))
    return weighted_ticks.groupBy(*SYMBOL_DAY_KEYS).agg(
        count("*").alias("ticks"), twap.alias("weighted_price")
    )
