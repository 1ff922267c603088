"""Standalone change feeds that are not tied to a stored table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators.layout import repartition_for_write
from quotelake.sources.inputs import stream_files


@dataclass(frozen=True)
class Feed:
    """A write-once directory of change records, readable as a batch or a stream."""

    spark: SparkSession
    path: str

    def write(self, changes: DataFrame) -> "Feed":
        """Create the feed. An existing feed is never overwritten, since consumers may be streaming from it."""
        repartition_for_write(changes).write.parquet(self.path)
        return self

    def read(self) -> DataFrame:
        """Read the entire feed as a batch."""
        return self.spark.read.parquet(self.path)

    def stream(self) -> DataFrame:
        """Read the feed as a stream."""
        return stream_files(self.spark, self.path, self.read().schema)
