"""Gold averages maintained incrementally from the history table's change feed.

Each symbol's row stores the running ``totals`` behind its averages. A change subtracts its preimage from the totals and
adds its postimage, so an update reads only the change feed and does not scan the history table.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from quotelake.analytics.averages import WINDOWS, value_in_window
from quotelake.functions.prices import mean_price, to_micros, oversize
from quotelake.operators.changes import is_change_type
from quotelake.schemas import INSERT, POSTIMAGE
from quotelake.sources.sinks import merge_aggregates
from quotelake.sources.tables import Table
from quotelake.streaming.replica import Replica, Upstream

_SUM_COLUMN_TYPES = {"bars": "long"} | {
    f"{name}_{days}": dtype
    for days in WINDOWS
    for name, dtype in (("prices", "long"), ("total", "decimal(38,0)"))
}


def sync_averages(
    averages_table: Table, history_replica: Replica, upstream: Upstream, as_of: date
) -> Table:
    """Sync the silver history replica and update the averages after each micro-batch."""
    if not history_replica.follows(upstream):
        history_replica.load(upstream)
    update_averages(averages_table, history_replica.table, as_of)
    history_replica.sync(
        upstream,
        after_batch=lambda _batch_df: update_averages(
            averages_table, history_replica.table, as_of
        ),
    )
    return averages_table


def update_averages(averages_table: Table, history_table: Table, as_of: date) -> None:
    """Apply the history changes recorded since the last call. A symbol is removed when its last bar is deleted.

    The change feed offset is committed with the averages, so no change is counted twice. A full recompute happens
    only when ``as_of`` or the history table's generation differs from the previous run.
    """
    version = history_table.version()
    last_origin = averages_table.version().origin
    origin = {
        "basis": f"{version.generation} as of {as_of}",
        "next_version": version.number + 1,
    }
    if last_origin.get("basis") != origin["basis"]:
        averages_table.replace(
            _combine_aggregates(
                _compute_partial_aggregates(history_table.read(), lit(1), as_of)
            ),
            origin,
        )
    elif last_origin != origin:
        sign = when(is_change_type(INSERT, POSTIMAGE), 1).otherwise(-1)
        merge_aggregates(
            averages_table,
            _compute_partial_aggregates(
                history_table.changes(last_origin["next_version"]), sign, as_of
            ),
            _combine_aggregates,
            "symbol",
            origin,
        )


def _compute_partial_aggregates(
    bars_df: DataFrame, sign: Column, as_of: date
) -> DataFrame:
    """Compute each bar's delta to its symbol's totals. Oversize prices are counted by value: their sums are inexact."""
    amount = col("amount")
    deltas = {"bars": sign}
    for days in WINDOWS:
        deltas[f"prices_{days}"] = value_in_window(
            days, as_of, when(amount.isNotNull(), sign)
        )
        deltas[f"total_{days}"] = value_in_window(
            days, as_of, when(sign > 0, amount).otherwise(-amount)
        )
    partial_agg = struct(
        oversize("price").alias("oversize"),
        *[
            deltas[name].cast(_SUM_COLUMN_TYPES[name]).alias(name)
            for name in _SUM_COLUMN_TYPES
        ],
    )
    return bars_df.withColumn("amount", to_micros("price")).select(
        "symbol", array(partial_agg).alias("totals")
    )


def _combine_aggregates(rows: DataFrame) -> DataFrame:
    grouped = rows.select("symbol", inline("totals")).groupBy("symbol", "oversize")
    totals_df = grouped.agg(
        *[coalesce(F.sum(name), lit(0)).alias(name) for name in _SUM_COLUMN_TYPES]
    )

    def compute_average(days: int) -> Column:
        price_count = col(f"prices_{days}")
        return mean_price(
            F.sum(f"total_{days}"),
            F.sum(price_count),
            F.sum(price_count * col("oversize")),
        )

    return (
        totals_df.filter(greatest(*[col(name) != 0 for name in _SUM_COLUMN_TYPES]))
        .groupBy("symbol")
        .agg(
            *[
                compute_average(days).alias(f"avg_{days}d")
                for days in sorted(WINDOWS, reverse=True)
            ],
            collect_list(struct("oversize", *_SUM_COLUMN_TYPES)).alias("totals"),
        )
    )
