"""Table partition specs. A partition is the unit that a merge rewrites."""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    pmod,
    trunc,
    xxhash64,
)

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class ByDate:
    """Date partition column ``name``, derived by truncating the ``source`` column to the day or month."""

    name: str
    source: str
    grain: Literal["day", "month"] = "day"

    def value(self) -> Column:
        """Return the expression for a row's partition date."""
        source_date = col(self.source).cast("date")
        return source_date if self.grain == "day" else trunc(source_date, "month")


@dataclass(frozen=True)
class Partitioning:
    """Partitioning by date, then by hash bucket of the ``key`` column. A merge must never update either column."""

    date: ByDate | None = None
    key: str | None = None
    buckets: int = 1

    def columns(self) -> dict[str, Column]:
        """Return the partition column expressions, keyed by column name."""
        partition_cols = {self.date.name: self.date.value()} if self.date else {}
        if self.key and self.buckets > 1:
            partition_cols["_bucket"] = pmod(xxhash64(self.key), self.buckets)
        return partition_cols

    def finest_source(self) -> str | None:
        """Return the source column that can be used to split a partition further."""
        return self.key or (self.date.source if self.date else None)

    def folder(self) -> Column:
        """Return the expression for a row's Hive-style partition path, as written by Spark."""
        path_segments = [
            concat(
                lit(f"{name}="), coalesce(value.cast("string"), lit(_NULL_PARTITION))
            )
            for name, value in self.columns().items()
        ]
        return concat_ws("/", *path_segments)
