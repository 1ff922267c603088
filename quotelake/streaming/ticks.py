"""Streaming jobs on the quote change feed.

A tick can be redelivered at any time, so ticks are deduplicated against the stored tick table rather than with a
watermark. Candles and sliding averages are then updated incrementally from the new ticks. The tick, candle and
sliding average jobs share the tick table, so run them sequentially.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    datediff,
    explode,
    lit,
    sequence,
    struct,
    unix_date,
    when,
)

from quotelake.analytics.averages import prior_day_averages
from quotelake.analytics.intraday import SYMBOL_DAY_KEYS, TICK_COLUMNS, extract_ticks
from quotelake.functions.prices import is_finite, percent_change
from quotelake.functions.times import floor_minutes
from quotelake.operators.changes import is_change_type
from quotelake.operators.joins import block_join, lookup_join, salted_lookup_join
from quotelake.operators.latest import earliest_per_key
from quotelake.schemas import (
    CHANGE_ID,
    CHANGE_TYPE,
    COMMIT_TIMESTAMP,
    COMMIT_VERSION,
    POSTIMAGE,
    PREIMAGE,
)
from quotelake.scratch import cached
from quotelake.sources.lake import Lake
from quotelake.sources.sinks import (
    Transform,
    append_unseen,
    merge_aggregates,
    aggregate_new_rows,
)
from quotelake.sources.tables import Table
from quotelake.streaming.runner import process_available_batches

_UPDATE_KEYS = [COMMIT_VERSION, COMMIT_TIMESTAMP, "symbol"]
_MIN_PRICE = 0.01


def collect_ticks(lake: Lake, changes: DataFrame) -> Table:
    """Append deduplicated quotes from the change feed to the tick table."""
    ticks = lake.table("silver", "ticks")
    process_available_batches(
        extract_ticks(changes),
        ticks.progress(),
        lambda batch: append_unseen(ticks, batch, TICK_COLUMNS),
    )
    return ticks


def build_candles(lake: Lake, changes: DataFrame, minutes: int = 15) -> Table:
    """Maintain an OHLC candle per symbol and window. Open and close times are stored so late ticks can update it."""

    def to_partial_candles(ticks: DataFrame) -> DataFrame:
        return ticks.select(
            "symbol",
            floor_minutes("quoted_at", minutes).alias("window_start"),
            *[
                col("price").alias(f"{name}_price")
                for name in ("open", "high", "low", "close")
            ],
            lit(1).alias("ticks"),
            col("quoted_at").alias("opened_at"),
            col("quoted_at").alias("closed_at"),
        )

    def merge_candles(candles: DataFrame) -> DataFrame:
        return candles.groupBy("symbol", "window_start").agg(
            F.min(struct("opened_at", "open_price"))["open_price"].alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            F.max(struct("closed_at", "close_price"))["close_price"].alias(
                "close_price"
            ),
            F.sum("ticks").alias("ticks"),
            F.min("opened_at").alias("opened_at"),
            F.max("closed_at").alias("closed_at"),
        )

    return _aggregate_ticks(
        lake,
        changes,
        "candles",
        to_partial_candles,
        merge_candles,
        f"{minutes} minutes",
    )


def slide_averages(lake: Lake, changes: DataFrame, days: int = 7) -> Table:
    """Maintain each symbol's average price over sliding windows of ``days`` days, starting at each midnight."""

    def to_partial_windows(ticks: DataFrame) -> DataFrame:
        # Pre-aggregate so that daily totals, rather than individual ticks, are exploded into the overlapping windows.
        daily_totals = ticks.groupBy(*SYMBOL_DAY_KEYS).agg(
            count("*").alias("ticks"), F.sum("price").alias("total")
        )
        window_starts = sequence(
            unix_date("quote_date") - (days - 1), unix_date("quote_date")
        )
        return daily_totals.withColumn("start", explode(window_starts)).withColumn(
            "window_start", date_from_unix_date("start")
        )

    def merge_windows(windows: DataFrame) -> DataFrame:
        return windows.groupBy("symbol", "window_start").agg(
            F.sum("ticks").alias("ticks"),
            (F.sum("total") / F.sum("ticks")).alias("avg_price"),
            F.sum("total").alias("total"),
        )

    return _aggregate_ticks(
        lake,
        changes,
        "sliding_averages",
        to_partial_windows,
        merge_windows,
        f"{days} days",
    )


def raise_alerts(
    lake: Lake, changes: DataFrame, history: DataFrame, threshold_pct: float = 10
) -> Table:
    """Record the first tick per symbol, day and direction at least ``threshold_pct`` from the prior 30-day average."""
    alerts = lake.table("gold", "variation_alerts")

    def get_earliest_alerts(candidates: DataFrame) -> DataFrame:
        return earliest_per_key(
            candidates, [*SYMBOL_DAY_KEYS, "direction"], ["quoted_at", "price"]
        )

    def find_alert_candidates(ticks: DataFrame, days: DataFrame) -> DataFrame:
        averages = prior_day_averages(
            _filter_to_lookback_window(history, days, 30), days, windows=(30,)
        ).filter(col("avg_30d") > 0)
        deviation_pct = percent_change("price", "avg_30d")
        deviations = salted_lookup_join(
            ticks, averages, SYMBOL_DAY_KEYS, "inner"
        ).withColumn("pct", deviation_pct)
        direction = when(col("pct") > 0, "above").otherwise("below").alias("direction")
        return deviations.filter(F.abs("pct") >= threshold_pct).select(
            "symbol", "quote_date", direction, "quoted_at", "price", "avg_30d", "pct"
        )

    def process_batch(ticks: DataFrame) -> None:
        with cached(ticks.select(*SYMBOL_DAY_KEYS).distinct(), eager=True) as days:
            merge_aggregates(
                alerts,
                find_alert_candidates(ticks, days),
                get_earliest_alerts,
                "symbol",
            )

    process_available_batches(extract_ticks(changes), alerts.progress(), process_batch)
    return alerts


def report_moves(
    lake: Lake, changes: DataFrame, threshold_pct: float = 2, block_size: int = 1000
) -> Table:
    """Record updates that changed a price by at least ``threshold_pct``.

    Preimages and postimages are stored by commit date, so they can be joined even if they arrive in different batches
    or runs. If a commit has many images for one symbol, each task joins only about ``block_size`` of each type.
    """
    images = lake.table("silver", "update_images")
    moves = lake.table("gold", "price_moves")

    def select_images(updates: DataFrame, change_type: str, *aliases: str) -> DataFrame:
        return (
            updates.filter(is_change_type(change_type))
            .select(*_UPDATE_KEYS, CHANGE_ID, "price", "is_new")
            .toDF(*_UPDATE_KEYS, *aliases)
        )

    def process_batch(batch: DataFrame) -> None:
        append_unseen(images, batch, batch.columns)
        old_images, new_images, next_version = images.split_at(
            moves.version().origin.get("next_version", 0)
        )
        matched_old_images = lookup_join(
            old_images,
            new_images.select(*_UPDATE_KEYS).distinct(),
            _UPDATE_KEYS,
            "left_semi",
        )
        updates = new_images.withColumn("is_new", lit(True)).union(
            matched_old_images.withColumn("is_new", lit(False))
        )
        preimages = select_images(
            updates, PREIMAGE, "pre_change_id", "old_price", "pre_is_new"
        )
        postimages = select_images(
            updates, POSTIMAGE, "post_change_id", "new_price", "post_is_new"
        )
        new_moves = (
            block_join(preimages, postimages, _UPDATE_KEYS, block_size)
            .withColumn("move_pct", percent_change("new_price", "old_price"))
            .filter(
                (col("pre_is_new") | col("post_is_new"))
                & (F.abs("move_pct") >= threshold_pct)
            )
            .select(
                "pre_change_id",
                "post_change_id",
                "symbol",
                COMMIT_TIMESTAMP,
                "old_price",
                "new_price",
                "move_pct",
            )
        )
        moves.append(new_moves, {"next_version": next_version})

    valid_images = changes.filter(
        is_change_type(PREIMAGE, POSTIMAGE)
        & is_finite("price")
        & (col("price") >= _MIN_PRICE)
    )
    process_available_batches(
        valid_images.select(CHANGE_ID, *_UPDATE_KEYS, CHANGE_TYPE, "price"),
        moves.progress(),
        process_batch,
    )
    return moves


def _filter_to_lookback_window(
    history: DataFrame, days: DataFrame, lookback_days: int
) -> DataFrame:
    """Return the bars dated 1 to ``lookback_days`` days before any quote date in ``days`` for the same symbol."""
    symbol_days = days.withColumnRenamed("symbol", "quoted_symbol")
    in_lookback_window = datediff("quote_date", "trade_date").between(1, lookback_days)
    return history.join(
        symbol_days,
        (col("symbol") == col("quoted_symbol")) & in_lookback_window,
        "left_semi",
    )


def _aggregate_ticks(
    lake: Lake,
    changes: DataFrame,
    table_name: str,
    to_partials: Transform,
    merge_partials: Transform,
    grouping: str,
) -> Table:
    ticks = lake.table("silver", "ticks")
    target_table = lake.table("gold", table_name)

    def process_batch(batch: DataFrame) -> None:
        append_unseen(ticks, batch, TICK_COLUMNS)
        aggregate_new_rows(
            target_table, ticks, to_partials, merge_partials, "symbol", grouping
        )

    process_available_batches(
        extract_ticks(changes), target_table.progress(), process_batch
    )
    return target_table
