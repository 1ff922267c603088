"""Parquet tables with atomic commits: a job can overwrite a table while reading it, and a failure leaves it intact.

Spark clears a directory before overwriting it, so every write goes to a new directory and then commits a small JSON
manifest listing the directories that make up the table::

    <table>/data/_write=<id>/_section=rows/[<partition>=<value>/...]*.parquet
    <table>/changes/<generation>/<version>-<id>/*.parquet    change feed, streamed by the next layer
    <table>/note-0.json, note-1.json                         manifests, written alternately so one survives a crash
    <table>/progress/                                        checkpoints of the stream that writes to the table

Only the current version is tracked; there is no time travel. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection
from contextlib import suppress
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, when
from pyspark.sql.types import StructType

from quotelake.operators.edits import RowEdits
from quotelake.operators.layout import repartition_for_write, skew_safe_sort
from quotelake.schemas import (
    APPLIED_COLUMN,
    CHANGE_METADATA_SCHEMA,
    CHANGE_TYPE,
    COMMIT_TIMESTAMP,
    COMMIT_VERSION,
)
from quotelake.sources.files import Folder
from quotelake.sources.inputs import empty, stream_files
from quotelake.sources.partitioning import Partitioning

# Partition paths to operate on; None selects the whole table.
Partitions = Collection[str] | None


@dataclass(frozen=True)
class Version:
    """Manifest describing a table as of its latest commit."""

    number: int = -1
    generation: str = ""
    """Changes on every full replacement. The change feed is not continuous across generations."""
    progress: str = "since-0"
    last_rewrite: int = -1
    """Version number of the last write that was not append-only."""
    committed_at: str = ""
    write: str = ""
    schema: dict | None = None
    """None if the table does not exist."""
    buckets: int | None = None
    folders: list[dict] = field(default_factory=list)
    """One entry per data directory: its ``path``, its ``partition`` and the ``version`` that wrote it."""
    origin: dict = field(default_factory=dict)
    """Lineage metadata that the writing job records about its inputs."""

    def emptied(self) -> Version:
        """Return an empty manifest that keeps only the version number, checkpoint name and commit timestamp."""
        return Version(
            self.number, progress=self.progress, committed_at=self.committed_at
        )


class Table:
    """A Parquet table with snapshot reads: a DataFrame read from it is unaffected by later writes."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitioning: Partitioning = Partitioning(),
    ):
        self.spark = spark
        self._partitioning = partitioning
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    def version(self) -> Version:
        """Return the latest manifest, ignoring one left partially written by a failed job."""
        manifests = [Version()]
        for name in ("note-0.json", "note-1.json"):
            with suppress(json.JSONDecodeError):
                manifests.append(Version(**json.loads(self._folder.read_text(name))))
        return max(manifests, key=lambda manifest: manifest.number)

    def exists(self) -> bool:
        """Return whether the table has been created and not dropped since."""
        return self.version().schema is not None

    def generation(self) -> str:
        """Return the generation ID, which changes on every full replacement."""
        return self._current().generation

    def progress(self) -> str:
        """Return the checkpoint location for the stream writing to this table. It changes when the table is dropped."""
        return f"{self.path}/progress/{self.version().progress}"

    def read(self, partitions: Partitions = None) -> DataFrame:
        """Read the whole table or the given partitions."""
        return _drop_tombstones(self.stored(partitions))

    def stored(self, partitions: Partitions = None) -> DataFrame:
        """Like ``read``, but include a replica's metadata column and tombstones, which a rewrite must preserve."""
        version = self._current()
        return self._scan(
            version,
            [
                f
                for f in version.folders
                if partitions is None or f["partition"] in partitions
            ],
        )

    def snapshot(self) -> tuple[DataFrame, int]:
        """Return the current snapshot and the first version number not included in it."""
        version = self._current()
        return (
            _drop_tombstones(self._scan(version, version.folders)),
            version.number + 1,
        )

    def split_at(self, first_new_version: int) -> tuple[DataFrame, DataFrame, int]:
        """Read an append-only table incrementally, returning the old rows, new rows and version to resume from.

        Old rows are limited to partitions that also contain new rows.
        """
        version = self._current()
        if 0 < first_new_version <= version.last_rewrite:
            raise RuntimeError(
                f"{self.path} was rewritten; drop the tables that are built up from it and run again"
            )
        new_folders = [
            folder
            for folder in version.folders
            if folder["version"] >= first_new_version
        ]
        affected_partitions = {folder["partition"] for folder in new_folders}
        old_folders = [
            f
            for f in version.folders
            if f["version"] < first_new_version
            and f["partition"] in affected_partitions
        ]
        return (
            self._scan(version, old_folders),
            self._scan(version, new_folders),
            version.number + 1,
        )

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Collect the partitions that ``df`` maps to. The result is bounded by the number of dates and buckets."""
        partitioning = self._layout(self.version())
        if not partitioning.columns():
            return set() if df.isEmpty() else {""}
        return set(df.agg(collect_set(partitioning.folder())).first()[0])

    def changes(self, starting_version: int = 0) -> DataFrame:
        """Read the current generation's inserts, deletes and update images from ``starting_version`` onward."""
        feed_dir, schema = self._open_feed()
        start_prefix = f"{starting_version:012d}"
        commit_paths = [
            f"{self.path}/{feed_dir}/{name}"
            for name in self._folder.names(feed_dir)
            if name >= start_prefix
        ]
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*commit_paths)
        )

    def change_stream(self, starting_version: int = 0) -> DataFrame:
        """Return ``changes`` as a streaming DataFrame."""
        feed_dir, schema = self._open_feed()
        return stream_files(self.spark, f"{self.path}/{feed_dir}", schema).filter(
            col(COMMIT_VERSION) >= starting_version
        )

    def replace(
        self, df: DataFrame, origin: dict | None = None, sort_by: Collection[str] = ()
    ) -> None:
        """Create or fully replace the table. No changes are recorded; replicas see a new generation instead."""
        self._write(self.version().emptied(), df, None, origin, sort_by)

    def rewrite(
        self, df: DataFrame, partitions: Partitions = None, origin: dict | None = None
    ) -> None:
        """Overwrite the given partitions with ``df`` without recording changes. Other files are left untouched."""
        self._write(self.version(), df, partitions, origin)

    def append(self, df: DataFrame, origin: dict | None = None) -> None:
        """Append rows without recording changes."""
        self.rewrite(df, (), origin)

    def apply(
        self,
        edits: RowEdits,
        partitions: Partitions = None,
        sort_by: Collection[str] = (),
    ) -> None:
        """Overwrite partitions with the result of ``edits`` and record the changes, in a single Spark job."""
        self._write(self.version(), edits, partitions, sort_by=sort_by)

    def drop(self) -> None:
        """Mark the table as dropped without deleting its files."""
        next_version = self._current().number + 1
        self._publish(Version(next_version, progress=f"since-{next_version}"))

    def _current(self) -> Version:
        version = self.version()
        if version.schema is None:
            raise FileNotFoundError(f"no table at {self.path}")
        return version

    def _layout(self, version: Version) -> Partitioning:
        """Return the partition spec, preserving the bucket count the table was created with."""
        return replace(
            self._partitioning, buckets=version.buckets or self._partitioning.buckets
        )

    def _scan(self, version: Version, folders: list[dict]) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        if not folders:
            return empty(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/data")
        df = reader.parquet(
            *[f"{self.path}/data/{folder['path']}" for folder in folders]
        )
        return df.select(*[f"`{name}`" for name in schema.names])

    def _write(
        self,
        previous: Version,
        data: DataFrame | RowEdits,
        overwrite_partitions: Partitions,
        origin: dict | None = None,
        sort_by: Collection[str] = (),
    ) -> None:
        if (
            previous.schema
            and StructType.fromJson(previous.schema).simpleString()
            != data.schema.simpleString()
        ):
            raise ValueError(
                f"{data.schema.simpleString()} does not match the columns of the table at {self.path}"
            )
        self._release_changes(previous)
        is_append_only = (
            previous.schema
            and overwrite_partitions is not None
            and not overwrite_partitions
        )
        version = replace(
            previous,
            number=previous.number + 1,
            generation=previous.generation or uuid.uuid4().hex,
            last_rewrite=(
                previous.last_rewrite if is_append_only else previous.number + 1
            ),
            committed_at=max(
                previous.committed_at,
                f"{datetime.now(timezone.utc):%Y-%m-%d %H:%M:%S.%f}",
            ),
            write=f"_write=w{uuid.uuid4().hex}",
            schema=data.schema.jsonValue(),
            buckets=self._layout(previous).buckets,
            origin=previous.origin if origin is None else origin,
        )
        retained_folders = (
            []
            if overwrite_partitions is None
            else [
                f
                for f in previous.folders
                if f["partition"] not in overwrite_partitions
            ]
        )
        version = replace(
            version,
            folders=retained_folders + self._write_files(data, version, sort_by),
        )
        if (version.generation, version.folders, version.origin) != (
            previous.generation,
            previous.folders,
            previous.origin,
        ):
            self._publish(version)
            self._release_changes(version)

    def _write_files(
        self, data: DataFrame | RowEdits, version: Version, sort_by: Collection[str]
    ) -> list[dict]:
        """Write data and change files to the version's directory and return the manifest entries for the data."""
        df, is_change = data, lit(False)
        if isinstance(data, RowEdits):
            is_change = col(CHANGE_TYPE).isNotNull()
            commit_cols = {
                COMMIT_VERSION: lit(version.number).cast("long"),
                COMMIT_TIMESTAMP: lit(version.committed_at).cast("timestamp_ntz"),
            }
            df = data.rows_and_changes().withColumns(commit_cols)
        partitioning = self._layout(version)
        partition_cols = partitioning.columns()
        df = df.withColumns(
            {"_section": when(is_change, "changes").otherwise("rows"), **partition_cols}
        )
        if sort_by:
            repartitioned_df = skew_safe_sort(df, "_section", *partition_cols, *sort_by)
        else:
            repartitioned_df = repartition_for_write(
                df, *partition_cols, cut_by=partitioning.finest_source()
            )
        # Changes are read by version rather than by partition, so they share one directory.
        output_df = repartitioned_df.withColumns(
            {name: when(~is_change, col(name)) for name in partition_cols}
        )
        output_df.write.partitionBy("_section", *partition_cols).parquet(
            f"{self.path}/data/{version.write}"
        )

        rows_dir = f"{version.write}/_section=rows"
        partitions = self._folder.names(f"data/{rows_dir}", depth=len(partition_cols))
        return [
            {"path": f"{rows_dir}/{name}", "partition": name, "version": version.number}
            for name in partitions
        ]

    def _publish(self, version: Version) -> None:
        self._folder.write_text(
            f"note-{version.number % 2}.json", json.dumps(asdict(version))
        )

    def _release_changes(self, version: Version) -> None:
        """Move a commit's staged changes into the change feed. If the writer crashes first, the next job does this."""
        staging_dir = f"data/{version.write}/_section=changes"
        if version.write and self._folder.exists(staging_dir):
            self._folder.move(
                staging_dir,
                f"changes/{version.generation}/{version.number:012d}-{uuid.uuid4().hex}",
            )

    def _open_feed(self) -> tuple[str, StructType]:
        version = self._current()
        self._release_changes(version)
        feed_dir = f"changes/{version.generation}"
        self._folder.make(feed_dir)
        columns = [
            column
            for column in StructType.fromJson(version.schema)
            if column.name != APPLIED_COLUMN
        ]
        return feed_dir, StructType(
            [*columns, *StructType.fromDDL(CHANGE_METADATA_SCHEMA)]
        )


def _drop_tombstones(df: DataFrame) -> DataFrame:
    if APPLIED_COLUMN not in df.columns:
        return df
    return df.filter(~col(APPLIED_COLUMN)["deleted"].eqNullSafe(True)).drop(
        APPLIED_COLUMN
    )
