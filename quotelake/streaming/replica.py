"""Replicate a table with change data capture (CDC): an initial full load, then incremental change feed merges.

Each key stores the feed position of its last applied change, and deleted keys are retained as tombstones. A change is
applied only if it is newer than that position, so late, duplicate and retried changes cannot overwrite a newer one and
the result does not depend on micro-batch boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, struct

from quotelake.operators.changes import (
    feed_order_columns,
    is_change_type,
    project_changes,
)
from quotelake.operators.joins import has_non_null_key
from quotelake.operators.latest import latest_per_key
from quotelake.schemas import (
    APPLIED_COLUMN,
    CHANGE_TYPE,
    COMMIT_ORDER,
    COMMIT_TIMESTAMP,
    COMMIT_VERSION,
    DELETE,
    PREIMAGE,
)
from quotelake.scratch import cached
from quotelake.sources.lake import Lake
from quotelake.sources.sinks import append_unseen, replace_by_key
from quotelake.sources.tables import Table
from quotelake.streaming.runner import process_available_batches

_APPLIED_TYPE = (
    f"struct<position: struct<{COMMIT_TIMESTAMP}: timestamp_ntz, {COMMIT_VERSION}: bigint, within_commit: bigint>, "
    "deleted: boolean>"
)


class Upstream(Protocol):
    """A replication source: a lake ``Table`` or an ``ExternalTable``."""

    def snapshot(self) -> tuple[DataFrame, int]:
        """Return the current snapshot and the first commit version that it may not include."""

    def generation(self) -> str:
        """Return an ID that changes whenever the table is replaced without the change feed recording it."""

    def change_stream(self, starting_version: int = 0) -> DataFrame:
        """Return the change feed as a streaming DataFrame."""


class RowTransform(Protocol):
    """A row-level transform from upstream rows to replica rows. It may rename key columns but preserves key values."""

    source_keys: Sequence[str]
    keys: Sequence[str]
    definition: str
    """Identifies the transform logic and must change with it. A different definition triggers a full reload."""

    def rows(self, upstream_df: DataFrame) -> DataFrame:
        """Transform a full snapshot."""

    def feed(self, changes_df: DataFrame) -> DataFrame:
        """Apply the steps that can run on the stream, preserving the change metadata."""

    def latest(self, changes_df: DataFrame) -> DataFrame:
        """Apply the remaining steps to the latest change per key, whose metadata is now in ``APPLIED_COLUMN``."""


@dataclass(frozen=True)
class SelectTransform:
    """A projection of column expressions. It runs on the stream, so unused columns are pruned from the scan."""

    keys: Sequence[str]
    columns: Sequence[Column | str] = ()
    """Columns to select. By default, all columns pass through unchanged."""
    definition: str = ""

    @property
    def source_keys(self) -> Sequence[str]:
        """The upstream key columns, which are the same as ``keys``."""
        return self.keys

    def rows(self, upstream_df: DataFrame) -> DataFrame:
        """Apply the projection to a full snapshot."""
        return upstream_df.select(*self.columns) if self.columns else upstream_df

    def feed(self, changes_df: DataFrame) -> DataFrame:
        """Apply the projection to the change feed."""
        return project_changes(changes_df, self.columns) if self.columns else changes_df

    def latest(self, changes_df: DataFrame) -> DataFrame:
        """Return the input unchanged, since ``feed`` has already applied the projection."""
        return changes_df


@dataclass(frozen=True)
class Replica:
    """A transformed copy of an upstream table. Changes with a null key column are written to ``quarantine``."""

    table: Table
    conform: RowTransform
    quarantine: Table

    @classmethod
    def in_lake(
        cls, lake: Lake, layer: str, name: str, transform: RowTransform
    ) -> Replica:
        """Build a replica backed by the given lake table and its quarantine table."""
        quarantine_table = lake.table("quarantine", f"{layer}_{name}_changes")
        return cls(lake.table(layer, name), transform, quarantine_table)

    def sync(
        self, upstream: Upstream, after_batch: Callable[[DataFrame], None] | None = None
    ) -> Literal["full", "incremental"]:
        """Merge pending changes if the table ``follows`` the upstream; otherwise run a full load.

        ``after_batch`` runs after each micro-batch is merged but before it is checkpointed, so both retry together.
        """
        if not self.follows(upstream):
            self.load(upstream)
            return "full"

        def process_batch(batch_df: DataFrame) -> None:
            self._merge(batch_df)
            if after_batch:
                after_batch(batch_df)

        version = self.table.version()
        changes_df = self.conform.feed(
            upstream.change_stream(version.origin["next_version"])
        )
        # Checkpoints are scoped to a generation. Each full load starts a new one, and old ones are never read again.
        process_available_batches(
            changes_df, f"{self.table.progress()}/{version.generation}", process_batch
        )
        return "incremental"

    def follows(self, upstream: Upstream) -> bool:
        """Return whether the table exists and was loaded with the current upstream generation and transform."""
        return self.table.version().origin.get("basis") == self._basis(upstream)

    def load(self, upstream: Upstream) -> None:
        """Create or replace the table from a full upstream snapshot."""
        basis = self._basis(upstream)
        snapshot_df, next_version = upstream.snapshot()
        transformed_df = self.conform.rows(snapshot_df).withColumn(
            APPLIED_COLUMN, lit(None).cast(_APPLIED_TYPE)
        )
        self.table.replace(
            transformed_df, {"basis": basis, "next_version": next_version}
        )

    def _basis(self, upstream: Upstream) -> list[str]:
        return [upstream.generation(), self.conform.definition]

    def _merge(self, batch_df: DataFrame) -> None:
        """Merge one micro-batch of changes into the table."""
        keys = self.conform.source_keys
        change_metadata = struct(
            struct(*feed_order_columns(batch_df)), is_change_type(DELETE)
        ).cast(_APPLIED_TYPE)
        # Keep null-key rows through deduplication so that the same pass over the batch detects them.
        filtered_df = batch_df.filter(
            ~is_change_type(PREIMAGE) | ~has_non_null_key(keys)
        )
        changes_df = filtered_df.withColumn(APPLIED_COLUMN, change_metadata).drop(
            CHANGE_TYPE, *COMMIT_ORDER
        )
        with cached(latest_per_key(changes_df, keys, [APPLIED_COLUMN])) as latest_df:
            if not latest_df.filter(~has_non_null_key(keys)).isEmpty():
                append_unseen(
                    self.quarantine,
                    batch_df.filter(~has_non_null_key(keys)),
                    batch_df.columns,
                )
            transformed_df = self.conform.latest(
                latest_df.filter(has_non_null_key(keys))
            )
            replace_by_key(
                self.table, transformed_df, self.conform.keys, newer_by=[APPLIED_COLUMN]
            )
