"""Ingest API responses into the source layer."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from quotelake.functions.times import UTC
from quotelake.operators.changes import capture_changes
from quotelake.operators.latest import earliest_per_key, latest_per_key
from quotelake.operators.merge import upsert
from quotelake.schemas import (
    BAR_COLUMNS,
    BAR_KEYS,
    COMMIT_TIMESTAMP,
    QUOTE_COLUMNS,
    QUOTE_KEYS,
)
from quotelake.scratch import cached, materialize
from quotelake.session import run_concurrently
from quotelake.sources import payloads
from quotelake.sources.feeds import Feed
from quotelake.sources.lake import Lake
from quotelake.sources.sinks import (
    append_unseen,
    insert_into,
    merge_into,
    replace_by_key,
)
from quotelake.sources.tables import Table

TABLES = ("quotes", "history")


def ingest(
    lake: Lake,
    responses: DataFrame,
    watchlist: DataFrame,
    tables: Collection[str] = TABLES,
    zone: str = UTC,
) -> None:
    """Parse a batch once and load the source tables. Rejected responses are quarantined without failing the job."""
    loaders = {"quotes": load_quotes, "history": partial(load_history, zone=zone)}
    if not set(tables) <= set(loaders):
        raise ValueError(
            f"unknown source table among {sorted(tables)}; expected some of {TABLES}"
        )
    steps = [quarantine_rejected, *[loaders[name] for name in tables]]
    with cached(
        payloads.classify_responses(
            responses, watchlist, with_history="history" in tables
        ),
        eager=True,
    ) as triaged:
        run_concurrently(lake.spark, [partial(step, lake, triaged) for step in steps])


def quarantine_rejected(lake: Lake, triaged: DataFrame) -> Table:
    """Quarantine rejected responses with their body and rejection reason, skipping those already quarantined."""
    table = lake.table("quarantine", "responses")
    append_unseen(table, payloads.get_rejected_responses(triaged), ["response_id"])
    return table


def load_quotes(lake: Lake, triaged: DataFrame) -> Table:
    """Upsert the most recently fetched quote per symbol, even if its market time is older than the existing row's."""
    table = lake.table("source", "quotes")
    latest = latest_per_key(payloads.quotes(triaged), QUOTE_KEYS, payloads.FETCH_ORDER)
    merge_into(table, latest.select(*QUOTE_COLUMNS), QUOTE_KEYS, upsert)
    return table


def load_history(lake: Lake, triaged: DataFrame, zone: str = UTC) -> Table:
    """Insert the earliest fetched bar per symbol and day, skipping existing keys. Undated bars are quarantined."""
    table = lake.table("source", "history")
    has_date = col("trade_date").isNotNull()
    id_cols = ["response_id", "bar_no"]
    # Give each undated bar its own key so that one deduplication pass serves both the table and the quarantine.
    bars = payloads.bars(triaged, zone).withColumn(
        "undated", when(~has_date, struct(*id_cols))
    )
    deduped = earliest_per_key(bars, [*BAR_KEYS, "undated"], payloads.BAR_ORDER).drop(
        "undated"
    )
    with cached(deduped, eager=True):
        quarantine = partial(
            append_unseen,
            lake.table("quarantine", "undated_bars"),
            deduped.filter(~has_date),
            id_cols,
        )
        insert = partial(
            insert_into, table, deduped.filter(has_date).select(*BAR_COLUMNS), BAR_KEYS
        )
        run_concurrently(lake.spark, [quarantine, insert])
    return table


def capture_quote_changes(lake: Lake, triaged: DataFrame) -> Feed:
    """Write the ``quote_changes`` change feed, treating each response as one upsert commit, in fetch order."""
    changes = capture_changes(
        materialize(payloads.quotes(triaged).distinct(), "quotes"),
        QUOTE_KEYS,
        payloads.FETCH_ORDER,
    )
    return lake.feed("quote_changes").write(
        changes.withColumnRenamed("fetched_at", COMMIT_TIMESTAMP)
    )


def restate_history(lake: Lake, triaged: DataFrame, zone: str = UTC) -> Table:
    """Upsert each bar's latest fetched version with a close price, applying corrections ``load_history`` ignores."""
    table = lake.table("source", "history")
    valid = payloads.bars(triaged, zone).filter(
        col("trade_date").isNotNull() & col("close_price").isNotNull()
    )
    with cached(
        latest_per_key(valid, BAR_KEYS, payloads.BAR_ORDER).select(*BAR_COLUMNS)
    ) as latest:
        replace_by_key(table, latest, BAR_KEYS)
    return table
