"""Batch write strategies. Each creates the target table if it is missing and reads only the affected partitions."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from quotelake.operators.edits import RowEdits
from quotelake.operators.joins import lookup_join
from quotelake.operators.merge import Replacements, inserts, restate, filter_new_keys
from quotelake.scratch import cached
from quotelake.sources.tables import Table

Merge = Callable[[DataFrame, DataFrame, Sequence[str]], RowEdits]
Transform = Callable[[DataFrame], DataFrame]


def merge_into(
    table: Table, source: DataFrame, keys: Sequence[str], merge_fn: Merge
) -> None:
    """Merge ``source`` into the table using ``merge_fn`` (e.g. ``upsert``) and record the changes."""
    if not table.exists():
        table.apply(inserts(source))
        return
    with cached(source):
        partitions = table.partitions_of(source)
        table.apply(merge_fn(table.stored(partitions), source, keys), partitions)


def insert_into(table: Table, source: DataFrame, keys: Sequence[str]) -> None:
    """Insert rows whose keys are not yet in the table and record the changes. Existing files are not rewritten."""
    if table.exists():
        source = filter_new_keys(source, table.read(table.partitions_of(source)), keys)
    table.apply(inserts(source), partitions=())


def replace_by_key(
    table: Table, source: DataFrame, keys: Sequence[str], newer_by: Sequence[str] = ()
) -> None:
    """Upsert with ``replace_keys`` semantics and record the changes. ``source`` is evaluated multiple times.

    Only partitions containing a replaced row are rewritten, and new keys are appended. If the batch is a no-op, as on
    a retry, nothing is committed.
    """
    if not table.exists():
        table.apply(inserts(source))
        return
    replacements = Replacements.of(
        table.stored(table.partitions_of(source)), source, keys, newer_by=newer_by
    )
    with cached(replacements.rows):
        partitions_to_rewrite = table.partitions_of(replacements.of_stored_keys())
        table.apply(
            replacements.applied_to(table.stored(partitions_to_rewrite)),
            partitions_to_rewrite,
        )


def replace_all(table: Table, rows: DataFrame, keys: Sequence[str]) -> None:
    """Overwrite the table with ``rows``, sorted by ``keys``, and record the differences in the change feed.

    ``rows`` is evaluated multiple times.
    """
    table.apply(
        restate(table.read(), rows, keys) if table.exists() else inserts(rows),
        sort_by=keys,
    )


def append_unseen(table: Table, rows: DataFrame, identity: Sequence[str]) -> None:
    """Append ``rows`` idempotently, deduplicating on the ``identity`` columns within the batch and against the table.

    If Spark finds the batch small enough to broadcast, existing rows are matched against it without a shuffle.
    """
    deduped_df = rows.dropDuplicates(list(identity))
    if not table.exists():
        table.append(deduped_df)
        return
    with cached(deduped_df):
        if partitions := table.partitions_of(deduped_df):
            existing_keys_df = table.read(partitions).select(*identity)
            batch_keys_df = deduped_df.select(*identity)
            matched_keys_df = lookup_join(
                existing_keys_df, batch_keys_df, identity, "left_semi", nulls_match=True
            )
            table.append(
                lookup_join(
                    deduped_df,
                    matched_keys_df.hint("merge"),
                    identity,
                    "left_anti",
                    nulls_match=True,
                )
            )


def merge_aggregates(
    table: Table,
    partials_df: DataFrame,
    combine_fn: Transform,
    key: str,
    origin: dict | None = None,
) -> None:
    """Merge partial aggregates into the table. ``combine_fn`` reduces existing and partial rows to one row per group.

    Each group must belong to a single ``key`` value, so only existing rows with the batch's keys are re-aggregated.
    """
    combined_df = combine_fn(partials_df)
    if not table.exists():
        table.append(combined_df, origin)
        return
    with cached(combined_df):
        partitions = table.partitions_of(combined_df)
        existing_df = table.read(partitions)
        batch_keys_df = combined_df.select(key).distinct()
        matched_df, unmatched_df = (
            lookup_join(existing_df, batch_keys_df, [key], how)
            for how in ("left_semi", "left_anti")
        )
        table.rewrite(
            combine_fn(matched_df.unionByName(combined_df)).unionByName(unmatched_df),
            partitions,
            origin,
        )


def aggregate_new_rows(
    table: Table,
    log_table: Table,
    partial_fn: Transform,
    combine_fn: Transform,
    key: str,
    grouping: str,
) -> None:
    """Incrementally aggregate the rows appended to ``log_table`` since the last call, using ``merge_aggregates``.

    The read offset is committed together with the aggregates, so each row is counted exactly once.
    ``grouping`` identifies the grouping (e.g. the window duration) so that incompatible aggregates are never mixed.
    """
    last_origin = table.version().origin
    if last_origin.get("grouping", grouping) != grouping:
        raise ValueError(
            f"{table.path} is grouped by {last_origin['grouping']}; drop it to group by {grouping}"
        )
    _old_df, new_df, next_version = log_table.split_at(
        last_origin.get("next_version", 0)
    )
    merge_aggregates(
        table,
        partial_fn(new_df),
        combine_fn,
        key,
        {"grouping": grouping, "next_version": next_version},
    )
