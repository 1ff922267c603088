"""Keyed merges, updates and deletes, implemented as functions from DataFrames to ``RowEdits``.

Key uniqueness is not enforced, so a target may contain duplicate keys; source keys must be unique. As in SQL, a key
containing a null never matches. Updates replace the entire row, so they can set a column to null.

Merges avoid full outer joins on the target because Spark's skew join optimization does not support them.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_if, lit, struct, when

from quotelake.functions.columns import ColumnOrName
from quotelake.operators.edits import RowEdits
from quotelake.operators.joins import has_non_null_key, lookup_join, salted_lookup_join
from quotelake.operators.latest import latest_per_key
from quotelake.scratch import materialize


def merge(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    *,
    delete: Column | bool = False,
    update: Column | bool = False,
    insert: Column | bool = False,
) -> RowEdits:
    """Compute the edits for a SQL ``MERGE``, where each clause takes a condition on the source row.

    ``delete`` and ``update`` apply to every matched target row, with ``delete`` taking precedence; ``insert`` applies
    to unmatched source rows. The source is read several times, so materialize or cache it if it is expensive.
    """
    row = struct(*target.columns)
    changes = source.filter(lit(delete) | lit(update)).select(
        *keys,
        lit(True).alias("_matched"),
        when(lit(delete), None).otherwise(row).alias("_new"),
    )
    after = when(col("_matched"), col("_new")).otherwise(row)
    target_edits = RowEdits.of(salted_lookup_join(target, changes, keys), row, after)
    return target_edits + inserts(
        filter_new_keys(source.filter(lit(insert)), target, keys).select(
            *target.columns
        )
    )


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> RowEdits:
    """Update all matched target rows and insert unmatched source rows."""
    return merge(target, source, keys, update=True, insert=True)


def insert_missing(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> RowEdits:
    """Insert unmatched source rows. Existing rows are never updated, so the first write of a key wins."""
    return merge(target, source, keys, insert=True)


def replace_keys(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    *,
    delete: Column | bool = False,
    newer_by: Sequence[str] = (),
) -> RowEdits:
    """Upsert each source row as the only row for its key, or delete all rows for the key where ``delete`` is true.

    With ``newer_by``, a source row is applied only if it is greater by those columns than every target row for its key.
    A key with one target row is updated. A key with duplicates has those rows deleted and the new row inserted.
    Source rows with a null in their key are ignored.
    """
    replacements = Replacements.of(
        target, source, keys, delete=delete, newer_by=newer_by
    )
    return Replacements(
        materialize(replacements.rows, "replacements"), keys
    ).applied_to(target)


@dataclass(frozen=True)
class Replacements:
    """The first phase of ``replace_keys``: the source rows to apply, each with the target row count for its key.

    Materializing or caching ``rows`` gives Spark its size, so a small batch is applied without shuffling the target.
    """

    rows: DataFrame
    keys: Sequence[str]

    @classmethod
    def of(
        cls,
        target: DataFrame,
        source: DataFrame,
        keys: Sequence[str],
        *,
        delete: Column | bool = False,
        newer_by: Sequence[str] = (),
    ) -> "Replacements":
        """Compute the replacements to apply from ``source`` to ``target``."""
        version = struct(*newer_by) if newer_by else lit(0)
        key_stats = target.groupBy(*keys).agg(
            F.count("*").alias("_stored"), F.max(version).alias("_rank")
        )
        # Optimization only: for a small source, Spark pushes the semi join below the aggregate to reduce the shuffle.
        key_stats = key_stats.join(source, list(keys), "left_semi")
        changes = source.filter(has_non_null_key(keys)).join(
            key_stats.hint("merge"), list(keys), "left"
        )
        if newer_by:
            changes = changes.filter(col("_rank").isNull() | (version > col("_rank")))
        count = coalesce("_stored", lit(0))
        new = when(lit(delete), None).otherwise(struct(*target.columns))
        return cls(
            changes.select(*keys, count.alias("_stored"), new.alias("_new")), keys
        )

    def of_stored_keys(self) -> DataFrame:
        """Return the replacements that update or delete existing rows."""
        return self.rows.filter(col("_stored") > 0)

    def applied_to(self, target: DataFrame) -> RowEdits:
        """Compute the edits for the target, or for any subset that contains all rows matching ``of_stored_keys``."""
        row = struct(*target.columns)
        count = col("_stored")
        new = col("_new")
        after = when(count.isNull(), row).when(count == 1, new)
        inserted = RowEdits.of(
            self.rows.filter((count != 1) & new.isNotNull()), None, new
        )
        return (
            RowEdits.of(
                salted_lookup_join(target, self.of_stored_keys(), self.keys), row, after
            )
            + inserted
        )


def update_where(
    target: DataFrame, condition: Column, assignments: Mapping[str, object]
) -> RowEdits:
    """Compute the edits for a SQL ``UPDATE``.

    Each assignment is a literal or an expression over the original row, and is cast to the column's existing type.
    """
    unknown_cols = sorted(set(assignments) - set(target.columns))
    if unknown_cols:
        raise ValueError(
            f"cannot assign to {unknown_cols}: the table's columns are {target.columns}"
        )
    row = updated = struct(*target.columns)
    for name, value in assignments.items():
        updated = updated.withField(name, lit(value).cast(target.schema[name].dataType))
    return RowEdits.of(target, row, when(condition, updated).otherwise(row))


def keep_listed(target: DataFrame, listed: DataFrame, keys: Sequence[str]) -> RowEdits:
    """Delete the rows whose key does not occur in ``listed``."""
    row = struct(*target.columns)
    listed_keys = listed.select(*keys).distinct().withColumn("_listed", lit(True))
    return RowEdits.of(
        salted_lookup_join(target, listed_keys, keys), row, when(col("_listed"), row)
    )


def keep_latest(
    target: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> RowEdits:
    """Deduplicate the target, keeping the latest row per key by ``order``.

    All rows for a duplicate key are deleted and the latest is reinserted. The downstream layer applies changes by key,
    so a delete alone would remove the key there entirely.
    """
    row = struct(*target.columns)
    latest = latest_per_key(target, keys, order, _stored=F.count("*"))
    retained = materialize(latest.filter(col("_stored") > 1), "survivors")
    joined = salted_lookup_join(
        target, retained.select(*keys, "_stored"), keys, nulls_match=True
    )
    return RowEdits.of(joined, row, when(col("_stored").isNull(), row)) + inserts(
        retained.drop("_stored")
    )


def diff(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> RowEdits:
    """Compute the edits between two snapshots. Keys must be unique in each, and are matched with null-safe equality."""
    key = struct(*keys).alias("_key")
    row = struct(*old.columns)
    joined = old.select(key, row.alias("before")).join(
        new.select(key, row.alias("after")), "_key", "full_outer"
    )
    return RowEdits(joined.drop("_key"))


def restate(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> RowEdits:
    """Compute a ``diff`` between snapshots that may contain duplicate keys. Both inputs are read twice.

    A key with the same multiset of rows is unchanged. A changed key is updated if it has exactly one row in each
    snapshot; otherwise its old rows are deleted and its new rows inserted.
    """
    row = struct(*new.columns)
    old_count = col("_olds")
    new_count = col("_news")
    combined = old.withColumn("_is_new", lit(False)).unionByName(
        new.withColumn("_is_new", lit(True))
    )
    counts = [
        count_if(~col("_is_new")).alias("_olds"),
        count_if("_is_new").alias("_news"),
    ]
    by_key = combined.groupBy(*new.columns).agg(*counts).groupBy(*keys)
    preimage = when(
        (F.sum(old_count) == 1) & (F.sum(new_count) == 1),
        F.max(when(old_count > 0, row)),
    )
    changed = by_key.agg(
        bool_or(old_count != new_count).alias("_changed"), preimage.alias("_updated")
    ).filter("_changed")

    before = when(col("_changed"), col("_updated")).otherwise(row)
    new_row_edits = RowEdits.of(
        lookup_join(new, changed, keys, nulls_match=True), before, row
    )
    deleted = lookup_join(old, changed, keys, "inner", nulls_match=True).filter(
        col("_updated").isNull()
    )
    return new_row_edits + RowEdits.of(deleted, row, when(lit(False), row))


def inserts(df: DataFrame) -> RowEdits:
    """Convert every row to an insert."""
    return RowEdits.of(df, None, struct(*df.columns))


def filter_new_keys(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the source rows whose key is not in the target."""
    # Optimization only: for a small source, Spark runs the semi join first and shuffles fewer target keys.
    existing_keys = (
        target.select(*keys).distinct().join(source, list(keys), "left_semi")
    )
    # Force a sort-merge join: keys compress so well that Spark would underestimate their size and broadcast millions.
    return source.join(existing_keys.hint("merge"), list(keys), "left_anti").select(
        *source.columns
    )
