"""Table repair operations. Each records its changes, so the next sync propagates them to downstream layers."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from quotelake.functions.times import utc_timestamp_lit
from quotelake.operators.changes import undo_changes
from quotelake.operators.joins import salted_lookup_join
from quotelake.operators.merge import keep_latest, keep_listed, update_where
from quotelake.schemas import APPLIED_COLUMN, BAR_KEYS, COMMIT_TIMESTAMP, QUOTE_KEYS
from quotelake.sources.tables import Table

# Order by quote time; the remaining columns are tiebreakers.
QUOTE_RANK_COLUMNS = ("quoted_at", "price", "short_name", "currency", "range_52w")


def deduplicate_quotes(table: Table) -> Table:
    """Keep only the latest quote for each symbol."""
    table.apply(keep_latest(table.stored(), QUOTE_KEYS, QUOTE_RANK_COLUMNS))
    return table


def correct_rows(
    table: Table, condition: Column, assignments: Mapping[str, object]
) -> Table:
    """Update the rows matching ``condition``. Only affected partitions are rewritten."""
    if set(assignments) & set(BAR_KEYS):
        raise ValueError(
            "a key cannot be corrected: the later layers would keep the row under its old key as well"
        )
    partitions = table.partitions_of(table.read().filter(condition))
    table.apply(
        update_where(table.stored(partitions), condition, assignments), partitions
    )
    return table


def purge_unwatched(table: Table, watchlist: DataFrame) -> Table:
    """Delete the rows whose symbol is not on the watchlist. Only affected partitions are rewritten."""
    partitions = table.partitions_of(
        salted_lookup_join(
            table.read(), watchlist.select("symbol"), ["symbol"], "left_anti"
        )
    )
    table.apply(
        keep_listed(table.stored(partitions), watchlist, ["symbol"]), partitions
    )
    return table


def roll_back(
    table: Table,
    changes: DataFrame,
    keys: Sequence[str],
    target_ts: datetime,
    current_ts: datetime,
) -> Table:
    """Roll back a table that is current as of ``current_ts`` to its earlier state at ``target_ts``, both in UTC."""
    commit_ts = col(COMMIT_TIMESTAMP)
    to_revert = changes.filter(
        (commit_ts >= utc_timestamp_lit(target_ts))
        & (commit_ts < utc_timestamp_lit(current_ts))
    )
    partitions = table.partitions_of(to_revert)
    existing = table.stored(partitions)
    if APPLIED_COLUMN in existing.columns:
        to_revert = to_revert.withColumn(
            APPLIED_COLUMN, lit(None).cast(existing.schema[APPLIED_COLUMN].dataType)
        )
    table.apply(undo_changes(existing, to_revert, keys), partitions)
    return table
