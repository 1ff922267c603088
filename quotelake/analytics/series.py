"""Derived price series: forward fill, split adjustment, resampling and exponential moving averages."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    date_from_unix_date,
    date_sub,
    desc,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    max_by,
    min_by,
    product,
    row_number,
    sequence,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
)

from quotelake.analytics.averages import WINDOWS
from quotelake.analytics.closes import symbol_date_window, closes_by_symbol, closes
from quotelake.functions.columns import integer_divide
from quotelake.functions.prices import all_positive, is_positive
from quotelake.operators.joins import find_hot_keys, lookup_join
from quotelake.operators.latest import latest_per_key
from quotelake.operators.layout import get_shuffle_parallelism, estimate_num_tasks
from quotelake.schemas import BAR_KEYS, BAR_PRICES

# Deduplication keeps each day's highest-volume bar; the prices are only tiebreakers.
BAR_RANK_COLUMNS = ("volume", "close_price", "open_price", "high_price", "low_price")

_EMA_BLOCK_SIZE = 256

# This many bytes on disk hold fewer than a million bars.
_FILE_BYTES_PER_TASK = 8 * 2**20
# More than a century of daily bars, so a symbol can only reach this count through duplicates.
_HOT_SYMBOL_THRESHOLD = 50_000


def expand_to_trading_days(
    spans: DataFrame, trading_days: DataFrame, first: Column, last: Column
) -> DataFrame:
    """Explode each row into one row per trading day (``trade_date``) from ``first`` to ``last``."""
    bounds = [
        trading_days.agg(agg_func("trade_date")).scalar() for agg_func in (F.min, F.max)
    ]
    clamped = spans.withColumns(
        {
            "_first": unix_date(greatest(first, bounds[0])),
            "_last": unix_date(least(last, bounds[1])),
        }
    )
    exploded = clamped.filter(col("_first") <= col("_last")).withColumn(
        "_day", explode(sequence("_first", "_last"))
    )
    daily_rows = exploded.withColumn("trade_date", date_from_unix_date("_day")).drop(
        "_first", "_last", "_day"
    )
    # Safe to broadcast: the calendar has one row per date regardless of the number of symbols.
    return daily_rows.join(broadcast(trading_days), "trade_date", "left_semi")


def forward_fill(history: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Forward-fill prices for every trading day between a symbol's first and last close."""
    valid_until = coalesce(
        date_sub(lead("trade_date").over(symbol_date_window()), 1), "trade_date"
    )
    spans = (
        closes_by_symbol(history)
        .withColumn("until", valid_until)
        .withColumnRenamed("trade_date", "price_date")
    )
    return expand_to_trading_days(
        spans, trading_days, col("price_date"), col("until")
    ).select(
        "symbol",
        "trade_date",
        "price",
        "price_date",
        (col("price_date") != col("trade_date")).alias("is_filled"),
    )


def adjust_for_splits(history: DataFrame, actions: DataFrame, as_of: date) -> DataFrame:
    """Adjust each close for later stock splits effective on or before ``as_of``."""
    split_actions = actions.filter(
        (col("action_type") == "split")
        & is_positive("split_ratio")
        & (col("effective_date") <= as_of)
    )
    splits = split_actions.groupBy("symbol", "effective_date").agg(
        max_by("split_ratio", "action_id").alias("ratio")
    )
    desc_window = Window.partitionBy("symbol").orderBy(desc("effective_date"))
    split_intervals = splits.select(
        col("symbol").alias("split_symbol"),
        lead("effective_date").over(desc_window).alias("starts"),
        col("effective_date").alias("ends"),
        product("ratio").over(desc_window).alias("factor"),
    )
    in_interval = (
        (col("symbol") == col("split_symbol"))
        & (col("trade_date") < col("ends"))
        & (col("starts").isNull() | (col("trade_date") >= col("starts")))
    )
    factor = coalesce("factor", lit(1.0))
    return (
        closes(history)
        .join(split_intervals, in_interval, "left")
        .select(
            *BAR_KEYS,
            "price",
            factor.alias("split_factor"),
            try_divide("price", factor).alias("adjusted_price"),
        )
    )


def resample_bars(
    bars: DataFrame, periods: Sequence[str] = ("week", "month")
) -> DataFrame:
    """Resample daily OHLCV bars to longer periods. Weeks start on Monday."""
    daily_bars = _deduplicate_daily_bars(
        bars, col("trade_date").isNotNull() & all_positive(BAR_PRICES)
    )
    period_starts = [
        struct(
            lit(period).alias("period_type"),
            trunc("trade_date", period).alias("period_start"),
        )
        for period in periods
    ]
    return (
        daily_bars.select("*", inline(array(*period_starts)))
        .groupBy("symbol", "period_type", "period_start")
        .agg(
            min_by("open_price", "trade_date").alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            max_by("close_price", "trade_date").alias("close_price"),
            F.sum(greatest("volume", lit(0))).alias("volume"),
            count("*").alias("bar_count"),
        )
    )


def _deduplicate_daily_bars(bars: DataFrame, is_valid: Column) -> DataFrame:
    """Keep the top-ranked valid bar per symbol and day, partitioned by symbol with more partitions for larger tables.

    Most days have one bar, so deduplicating before the shuffle would needlessly sort entire file splits. Only hot
    symbols with many duplicates are deduplicated before the shuffle.
    """
    valid_bars = bars.filter(is_valid)
    hot_symbols = find_hot_keys(bars, ["symbol"], _HOT_SYMBOL_THRESHOLD)
    hot_bars, other_bars = (
        lookup_join(valid_bars, hot_symbols, ["symbol"], how, nulls_match=True)
        for how in ("left_semi", "left_anti")
    )
    combined = other_bars.union(latest_per_key(hot_bars, BAR_KEYS, BAR_RANK_COLUMNS))
    num_partitions = max(
        get_shuffle_parallelism(bars), estimate_num_tasks(bars, _FILE_BYTES_PER_TASK)
    )
    return latest_per_key(
        combined.repartition(num_partitions, "symbol"), BAR_KEYS, BAR_RANK_COLUMNS
    )


def exponential_moving_averages(
    history: DataFrame, spans: Sequence[int] = WINDOWS
) -> DataFrame:
    """Compute ``ema_<n>`` for every close, seeded with the first close and using smoothing factor ``2 / (n + 1)``.

    With ``d = 1 - 2 / (n + 1)``, the recurrence unrolls to ``d ** i`` times a cumulative sum of terms scaled by
    ``d ** -i``. That scale factor would overflow on a long series, so it is reset for each block of closes, and the EMA
    at the end of the preceding blocks is carried over.
    """
    if min(spans) < 2:
        raise ValueError("a span must be at least 2")
    row_index = row_number().over(symbol_date_window()) - 1
    indexed = closes_by_symbol(history).withColumn("step", row_index)
    indexed = indexed.withColumns(
        {
            "block": integer_divide(col("step"), _EMA_BLOCK_SIZE),
            "offset": col("step") % _EMA_BLOCK_SIZE,
        }
    )
    decays = {f"ema_{span}": 1 - 2 / (span + 1) for span in spans}

    def block_ema(decay: float) -> Column:
        block_window = (
            Window.partitionBy("symbol", "block")
            .orderBy("trade_date")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        term = col("price") * when(col("step") == 0, 1.0).otherwise(1 - decay)
        return F.pow(decay, "offset") * F.sum(term / F.pow(decay, "offset")).over(
            block_window
        )

    def carryover(name: str, decay: float) -> Column:
        previous_ema = aggregate(
            col("ends")[name], lit(0.0), lambda acc, x: acc * decay**_EMA_BLOCK_SIZE + x
        )
        return previous_ema * F.pow(decay, col("offset") + 1)

    block_end = when(col("offset") == _EMA_BLOCK_SIZE - 1, struct(*decays))
    block_ends = collect_list(block_end).over(
        symbol_date_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    blocks = indexed.withColumns(
        {name: block_ema(decay) for name, decay in decays.items()}
    ).withColumn("ends", block_ends)
    return blocks.select(
        *BAR_KEYS,
        *[(col(name) + carryover(name, d)).alias(name) for name, d in decays.items()],
    )
