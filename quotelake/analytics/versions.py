"""Reconstruct the quote table's history from its change feed, since upserts overwrite earlier values."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lag,
    lead,
    row_number,
    sequence,
    struct,
    unix_date,
)

from quotelake.functions.times import to_local_date
from quotelake.operators.changes import drop_preimages, is_change_type, latest_changes
from quotelake.operators.sequences import SlicedWindow, following, previous, sum_before
from quotelake.schemas import CHANGE_TYPE, COMMIT_ORDER, COMMIT_TIMESTAMP, DELETE

_VERSIONED_COLUMNS = ("short_name", "currency", "price")


def quote_versions(changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each symbol's name, currency and price. A delete closes the current version."""
    states = drop_preimages(changes).select(
        "symbol",
        *COMMIT_ORDER,
        *_VERSIONED_COLUMNS,
        is_change_type(DELETE).alias("deleted"),
    )
    window = SlicedWindow(states, ["symbol"], COMMIT_ORDER)
    with_previous = window.annotate(last=previous(*_VERSIONED_COLUMNS, "deleted"))
    # A redelivered row equals the previous row, so this filter also removes redeliveries.
    transitions = with_previous.filter(
        ~col("last").eqNullSafe(struct(*_VERSIONED_COLUMNS, "deleted"))
    ).drop("last")
    is_version = ~col("deleted")
    intervals = window.annotate(
        transitions,
        next=following(COMMIT_TIMESTAMP),
        earlier=sum_before(is_version.cast("long")),
    )
    return intervals.filter(is_version).select(
        "symbol",
        (col("earlier") + 1).alias("version_no"),
        *_VERSIONED_COLUMNS,
        col(COMMIT_TIMESTAMP).alias("valid_from"),
        col("next")[COMMIT_TIMESTAMP].alias("valid_to"),
    )


def closing_snapshots(changes: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Return each symbol's latest committed quote as of every trading day's close, unless it was deleted by then.

    Each change is assigned to the first close at or after its commit. The latest change per symbol and close is kept
    and forward-filled until the next change. The calendar has one row per date, which bounds the broadcast size.
    """
    session_window = Window.orderBy("closes_at", "trade_date")
    sessions = trading_days.select(
        "*",
        row_number().over(session_window).alias("session"),
        count("*").over(Window.partitionBy()).alias("sessions"),
        lag("closes_at").over(session_window).alias("opens_after"),
    )
    first_day, last_day = (
        unix_date(to_local_date(name)) for name in ("opens_after", "closes_at")
    )
    session_days = sessions.withColumn(
        "day", explode(sequence(coalesce(first_day, last_day), last_day))
    )

    committed_at = col(COMMIT_TIMESTAMP)
    first_close = trading_days.agg(F.min("closes_at")).scalar()
    in_session = (
        (col("commit_day") == col("day"))
        & (committed_at <= col("closes_at"))
        & (col("opens_after").isNull() | (committed_at > col("opens_after")))
    )
    session_changes = (
        changes.withColumn(
            "commit_day", unix_date(to_local_date(greatest(committed_at, first_close)))
        )
        .join(broadcast(session_days), in_session)
        .select(
            "symbol",
            "session",
            "sessions",
            "price",
            "quoted_at",
            CHANGE_TYPE,
            *COMMIT_ORDER,
        )
    )

    next_session = lead("session").over(Window.partitionBy("symbol").orderBy("session"))
    snapshots = (
        latest_changes(session_changes, ["symbol", "session"])
        .withColumn("last_session", coalesce(next_session - 1, "sessions"))
        .filter(~is_change_type(DELETE))
        .withColumn("session", explode(sequence("session", "last_session")))
    )
    return snapshots.join(
        broadcast(sessions.select("session", "trade_date")), "session"
    ).select(
        "trade_date", "symbol", "price", "quoted_at", committed_at.alias("committed_at")
    )
