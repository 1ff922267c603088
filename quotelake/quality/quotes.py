"""Data quality checks for quotes and cleaning of the current-quote table."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from quotelake.analytics.intraday import (
    SYMBOL_DAY_KEYS,
    TICK_COLUMNS,
    filter_bars_to_tick_range,
    distinct_ticks,
    extract_ticks,
)
from quotelake.functions.prices import is_positive
from quotelake.functions.text import empty_as_null, normalize_code, collapse_spaces
from quotelake.functions.times import to_local_date
from quotelake.operators.joins import lookup_join, salted_lookup_join
from quotelake.operators.latest import latest_per_key
from quotelake.operators.sequences import exact_medians
from quotelake.scratch import materialize


def clean_quotes(
    quotes: DataFrame, history: DataFrame, watchlist: DataFrame, as_of: date
) -> DataFrame:
    """Return the latest quote per symbol, normalized and enriched with its sector.

    Invalid prices fall back to the last valid close on or before ``as_of``.
    """
    order_cols = ["quoted_at", "price", "short_name", "currency"]
    symbol = normalize_code("symbol").alias("symbol")
    latest_quotes = latest_per_key(
        quotes.select(symbol, *order_cols), ["symbol"], order_cols
    )
    last_closes = (
        history.filter(is_positive("price") & (col("trade_date") <= as_of))
        .groupBy(symbol)
        .agg(F.max(struct("trade_date", "price"))["price"].alias("last_close"))
    )
    price_source = (
        when(is_positive("price"), "quote")
        .when(col("last_close").isNotNull(), "history")
        .otherwise("none")
    )
    return (
        latest_quotes.join(last_closes, "symbol", "left")
        .join(watchlist, "symbol", "left")
        .select(
            "symbol",
            empty_as_null(collapse_spaces("short_name")).alias("short_name"),
            empty_as_null(normalize_code("currency")).alias("currency"),
            when(is_positive("price"), col("price"))
            .otherwise(col("last_close"))
            .alias("price"),
            price_source.alias("price_source"),
            "quoted_at",
            "sector",
        )
    )


def freshness(
    watchlist: DataFrame,
    quotes: DataFrame,
    history: DataFrame,
    as_of: date,
    stale_days: int = 7,
) -> DataFrame:
    """Report whether each watchlist symbol's latest quote or bar is missing or more than ``stale_days`` old."""
    has_price = col("price").isNotNull()
    last_quotes = (
        quotes.filter(has_price)
        .groupBy("symbol")
        .agg(F.max("quoted_at").alias("last_quoted_at"))
    )
    history_as_of = history.filter(has_price & (col("trade_date") <= as_of))
    last_bars = history_as_of.groupBy("symbol").agg(
        F.max("trade_date").alias("last_bar_date")
    )
    last_quoted_at = col("last_quoted_at")
    last_bar_date = col("last_bar_date")
    cutoff = as_of - timedelta(stale_days)
    status = (
        when(last_quoted_at.isNull() & last_bar_date.isNull(), "no_data")
        .when(last_quoted_at.isNull(), "no_quote")
        .when(last_bar_date.isNull(), "no_history")
        .when(to_local_date(last_quoted_at) < cutoff, "stale_quote")
        .when(last_bar_date < cutoff, "stale_history")
        .otherwise("fresh")
    )
    joined_df = watchlist.join(last_quotes, "symbol", "left").join(
        last_bars, "symbol", "left"
    )
    return joined_df.select(
        "symbol", last_quoted_at, last_bar_date, status.alias("freshness")
    )


def find_outliers(
    changes: DataFrame, factor: float = 2, min_ticks: int = 3
) -> DataFrame:
    """Return ticks priced more than ``factor`` times above or below the exact lower median for their symbol and day."""
    ticks = extract_ticks(changes)
    # A day can only contain an outlier if its max/min price ratio exceeds the factor, so most days skip ranking.
    range_flags = ticks.groupBy(*SYMBOL_DAY_KEYS).agg(
        (F.max("price") > F.min("price") * factor).alias("is_wide")
    )
    wide_range_days = materialize(range_flags.filter("is_wide"), "wide-days")
    candidates = materialize(
        salted_lookup_join(
            ticks, wide_range_days, SYMBOL_DAY_KEYS, "left_semi"
        ).distinct(),
        "suspects",
    )
    medians = exact_medians(candidates, SYMBOL_DAY_KEYS, "price").filter(
        col("members") >= min_ticks
    )
    price = col("price")
    median = col("lower_median")
    return (
        lookup_join(candidates, medians, SYMBOL_DAY_KEYS, "inner")
        .filter((price > median * factor) | (price * factor < median))
        .select(*TICK_COLUMNS, median.alias("median_price"))
    )


def reconcile_with_bars(changes: DataFrame, bars: DataFrame) -> DataFrame:
    """Count the ticks outside the daily bars' low-high range for each symbol and day that has ticks."""
    low, high = (
        when(is_positive(name), col(name)) for name in ("low_price", "high_price")
    )
    filtered_bars = filter_bars_to_tick_range(bars, extract_ticks(changes))
    bounds = filtered_bars.groupBy("symbol", col("trade_date").alias("quote_date")).agg(
        F.min(low).alias("bar_low"), F.max(high).alias("bar_high")
    )
    out_of_range_count = count_if(
        (col("price") < col("bar_low")) | (col("price") > col("bar_high"))
    )
    has_bounds = col("bar_low").isNotNull() & col("bar_high").isNotNull()
    return (
        lookup_join(distinct_ticks(changes), bounds, SYMBOL_DAY_KEYS)
        .groupBy(*SYMBOL_DAY_KEYS, "bar_low", "bar_high")
        .agg(
            count("*").alias("ticks"),
            when(has_bounds, out_of_range_count).alias("ticks_outside"),
        )
        .select(*SYMBOL_DAY_KEYS, "ticks", "bar_low", "bar_high", "ticks_outside")
    )
