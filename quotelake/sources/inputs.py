"""Batch and streaming readers for upstream Parquet files, using declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from quotelake import schemas

INPUT_SCHEMAS = {
    "api_responses": schemas.RESPONSES_SCHEMA,
    "watchlist": schemas.WATCHLIST_SCHEMA,
    "stored_quotes": schemas.QUOTES_SCHEMA,
    "daily_bars": schemas.BARS_SCHEMA,
    "quote_changes": schemas.QUOTE_CHANGES_SCHEMA,
    "bar_changes": schemas.BAR_CHANGES_SCHEMA,
    "corporate_actions": schemas.CORPORATE_ACTIONS_SCHEMA,
    "trading_days": schemas.TRADING_DAYS_SCHEMA,
}

# Maps each upstream table to its snapshot and change feed inputs.
_UPSTREAMS = {
    "quotes": ("stored_quotes", "quote_changes"),
    "history": ("daily_bars", "bar_changes"),
}


def empty(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that Spark can optimize away."""
    row = lit(None).cast(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    return spark.range(1).select(row.alias("row")).select("row.*").filter(lit(False))


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a Parquet file or landing directory. By default, all pending files form one micro-batch."""
    # By default, Spark skips files whose modification time is over a week older than the newest it has seen.
    reader = (
        spark.readStream.schema(schema)
        .option("maxFileAge", "36500d")
        .option("recursiveFileLookup", True)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A literal path must be a directory, whereas a glob pattern can also match a single file.
    parent, slash, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{slash}{{{name}}}")


@dataclass(frozen=True)
class ExternalTable:
    """An external table delivered as a snapshot and a change feed, usable as the source of a ``Replica``."""

    rows: DataFrame
    feed: DataFrame | None = None

    def snapshot(self) -> tuple[DataFrame, int]:
        """Return the snapshot and the version to replay from, which is 0 because the snapshot time is unknown."""
        return self.rows, 0

    def generation(self) -> str:
        """Return a constant generation ID, since rebuilds of an external table cannot be detected."""
        return "external"

    def change_stream(self, starting_version: int = 0) -> DataFrame:
        """Return the change feed from ``starting_version`` onward."""
        if self.feed is None:
            raise ValueError(
                "the table has no change feed, so it can only be loaded in full"
            )
        return (
            self.feed.filter(col(schemas.COMMIT_VERSION) >= starting_version)
            if starting_version
            else self.feed
        )


@dataclass(frozen=True)
class Inputs:
    """An input directory with a ``<name>.parquet`` file or subdirectory for each entry in ``INPUT_SCHEMAS``."""

    spark: SparkSession
    path: str

    def read(self, name: str) -> DataFrame:
        """Read an input as a batch."""
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(
            f"{self.path}/{name}.parquet"
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read an input as a stream."""
        return stream_files(
            self.spark,
            f"{self.path}/{name}.parquet",
            INPUT_SCHEMAS[name],
            files_per_batch,
        )

    def upstream(self, table_name: str) -> ExternalTable:
        """Load any input table with its merged schema. ``quotes`` and ``history`` include their change feeds."""
        snapshot_name, feed_name = _UPSTREAMS.get(table_name, (table_name, None))
        snapshot = self.spark.read.option("mergeSchema", True).parquet(
            f"{self.path}/{snapshot_name}.parquet"
        )
        if feed_name is None:
            return ExternalTable(snapshot)
        feed_schema = f"{schemas.CHANGE_ID} bigint, {snapshot.schema.toDDL()}, {schemas.CHANGE_METADATA_SCHEMA}"
        return ExternalTable(
            snapshot,
            stream_files(self.spark, f"{self.path}/{feed_name}.parquet", feed_schema),
        )
