"""Operators on change data feeds: a table's columns plus a change type, commit version and commit timestamp."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, struct, when

from quotelake.functions.columns import ColumnOrName
from quotelake.operators.edits import RowEdits
from quotelake.operators.joins import has_non_null_key
from quotelake.operators.latest import earliest_per_key, latest_per_key
from quotelake.operators.merge import merge, replace_keys
from quotelake.operators.sequences import SlicedWindow, previous, sum_before
from quotelake.schemas import (
    CHANGE_ID,
    CHANGE_TYPE,
    COMMIT_TIMESTAMP,
    COMMIT_VERSION,
    DELETE,
    INSERT,
    POSTIMAGE,
    PREIMAGE,
)
from quotelake.scratch import materialize


def is_change_type(*change_types: str) -> Column:
    """Return a predicate that matches changes of any of the given types."""
    return col(CHANGE_TYPE).isin(*change_types)


def feed_order_columns(changes: DataFrame) -> list[ColumnOrName]:
    """Return the sort columns of a change feed: commit timestamp, commit version, then change id.

    Without change ids, deletes and pre-images sort before inserts and post-images within a commit, matching the order
    in which a key is rewritten.
    """
    tiebreaker = (
        CHANGE_ID
        if CHANGE_ID in changes.columns
        else is_change_type(INSERT, POSTIMAGE).cast("long")
    )
    return [COMMIT_TIMESTAMP, COMMIT_VERSION, tiebreaker]


def drop_preimages(changes: DataFrame) -> DataFrame:
    """Drop pre-images, keeping inserts, post-images and deletes."""
    return changes.filter(col(CHANGE_TYPE) != PREIMAGE)


def filter_upserts(changes: DataFrame) -> DataFrame:
    """Keep only inserts and post-images."""
    return changes.filter(is_change_type(INSERT, POSTIMAGE))


def project_changes(changes: DataFrame, columns: Sequence[ColumnOrName]) -> DataFrame:
    """Apply a table's row-wise projection to its change feed, preserving the change metadata columns."""
    id_columns = [CHANGE_ID] if CHANGE_ID in changes.columns else []
    return changes.select(
        *id_columns, *columns, CHANGE_TYPE, COMMIT_VERSION, COMMIT_TIMESTAMP
    )


def latest_changes(
    changes: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest insert, post-image or delete for each key."""
    return latest_per_key(
        drop_preimages(changes), keys, feed_order_columns(changes), **aggregates
    )


def compact_changes(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest change for each key, with the number of distinct changes it ``superseded``."""
    return latest_changes(changes.distinct(), keys, superseded=count("*") - 1)


def apply_changes(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    on_matched_insert: Literal["ignore", "replace"] = "ignore",
) -> RowEdits:
    """Merge a batch of changes into ``target``, applying only the latest change for each key.

    A delete removes all matching rows, a post-image updates them, and an insert or post-image with no match is
    inserted. By default an insert for an existing key is ignored, even if a delete preceded it in the batch.
    """
    if on_matched_insert not in ("ignore", "replace"):
        raise ValueError(
            f"on_matched_insert must be 'ignore' or 'replace', not {on_matched_insert!r}"
        )
    is_upsert = is_change_type(INSERT, POSTIMAGE)
    should_update = (
        is_upsert if on_matched_insert == "replace" else is_change_type(POSTIMAGE)
    )
    latest = materialize(
        latest_changes(changes, keys).select(*target.columns, CHANGE_TYPE),
        "latest-changes",
    )
    return merge(
        target,
        latest,
        keys,
        delete=is_change_type(DELETE),
        update=should_update,
        insert=is_upsert,
    )


def undo_changes(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> RowEdits:
    """Roll back each key to before its first change: delete it if that was an insert, else restore its old values."""
    undo_records = changes.filter(has_non_null_key(keys) & ~is_change_type(POSTIMAGE))
    earliest = earliest_per_key(undo_records, keys, feed_order_columns(changes))
    return replace_keys(target, earliest, keys, delete=is_change_type(INSERT))


def capture_changes(
    upserts: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Build the change feed produced by applying ``upserts`` to an empty table one at a time, sorted by ``order_by``.

    Each change keeps the ``order_by`` columns of its source row, and its commit version is the number of preceding
    upserts. ``upserts`` must not contain duplicates and is scanned several times.
    """
    value_cols = [name for name in upserts.columns if name not in (*keys, *order_by)]
    global_window = SlicedWindow(
        upserts.withColumn("_all", lit(True)), ["_all"], order_by
    )
    versioned = global_window.annotate(**{COMMIT_VERSION: sum_before("copies")})
    upserts = materialize(versioned.select(*upserts.columns, COMMIT_VERSION), "commits")
    with_previous = SlicedWindow(upserts, keys, order_by).annotate(
        _old=previous(*value_cols)
    )
    before = struct(
        *[
            col("_old")[name].alias(name) if name in value_cols else name
            for name in upserts.columns
        ]
    )
    return RowEdits.of(
        with_previous, when(col("_old").isNotNull(), before), struct(*upserts.columns)
    ).changes()
