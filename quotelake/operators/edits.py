"""Row-level changes produced by a table operation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when
from pyspark.sql.types import StructType

from quotelake.schemas import (
    APPLIED_COLUMN,
    CHANGE_TYPE,
    DELETE,
    INSERT,
    POSTIMAGE,
    PREIMAGE,
)


@dataclass(frozen=True)
class RowEdits:
    """Pairs of ``before`` and ``after`` row structs; ``before`` is null for inserts and ``after`` is null for deletes.

    Both the updated table and its change feed are derived from these pairs, so a merge is computed only once.
    """

    pairs: DataFrame

    @classmethod
    def of(cls, df: DataFrame, before: Column | None, after: Column) -> RowEdits:
        """Create one pair per row of ``df``. If ``before`` is None, every row is an insert."""
        before = when(lit(False), after) if before is None else before
        return cls(df.select(before.alias("before"), after.alias("after")))

    def __add__(self, other: RowEdits) -> RowEdits:
        return RowEdits(self.pairs.union(other.pairs))

    @property
    def schema(self) -> StructType:
        """The table schema."""
        return self.pairs.schema["after"].dataType

    def rows(self) -> DataFrame:
        """Return the table's rows after the operation."""
        return self.pairs.filter(col("after").isNotNull()).select("after.*")

    def changes(self) -> DataFrame:
        """Return the inserts, deletes and update pre- and post-images. Unchanged rows are omitted."""
        return self._unfold(self._images()).drop(APPLIED_COLUMN)

    def rows_and_changes(self) -> DataFrame:
        """Return both ``rows`` (with a null change type) and ``changes`` in a single pass."""
        return self._unfold([(col("after"), lit(None).cast("string")), *self._images()])

    def _images(self) -> list[tuple[Column, Column]]:
        before, after = col("before"), col("after")
        was_live = self._is_live(before)
        is_live = self._is_live(after)
        is_unchanged = (
            was_live
            & is_live
            & (before.dropFields(APPLIED_COLUMN) == after.dropFields(APPLIED_COLUMN))
        )
        return [
            (
                when(was_live & ~is_unchanged, before),
                when(is_live, PREIMAGE).otherwise(DELETE),
            ),
            (
                when(is_live & ~is_unchanged, after),
                when(was_live, POSTIMAGE).otherwise(INSERT),
            ),
        ]

    def _is_live(self, row: Column) -> Column:
        if APPLIED_COLUMN in self.schema.names:
            return row.isNotNull() & ~row[APPLIED_COLUMN]["deleted"].eqNullSafe(True)
        return row.isNotNull()

    def _unfold(self, outputs: list[tuple[Column, Column]]) -> DataFrame:
        entries = array(
            *[
                struct(row.alias("row"), change_type.alias(CHANGE_TYPE))
                for row, change_type in outputs
            ]
        )
        return (
            self.pairs.select(inline(entries))
            .filter(col("row").isNotNull())
            .select("row.*", CHANGE_TYPE)
        )
