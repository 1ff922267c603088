"""Data lake layout and table lookup. Tables are stored at ``<root>/<layer>/<table>``."""

from __future__ import annotations

import re
from dataclasses import dataclass, replace

from pyspark.sql import SparkSession

from quotelake.operators.layout import get_shuffle_parallelism
from quotelake.schemas import COMMIT_TIMESTAMP
from quotelake.scratch import scratch_path
from quotelake.sources.feeds import Feed
from quotelake.sources.files import Folder
from quotelake.sources.partitioning import ByDate, Partitioning
from quotelake.sources.tables import Table

LAYERS = ("source", "bronze", "silver", "gold", "quarantine")
_TABLE_NAME = re.compile(r"[A-Za-z][A-Za-z0-9_]*")

_TASKS_PER_BUCKET = 128

_BY_SYMBOL = Partitioning(key="symbol")
_BY_TRADE_MONTH = Partitioning(ByDate("trade_month", "trade_date", "month"), "symbol")
_BY_FETCH_DATE = Partitioning(ByDate("fetch_date", "fetched_at"))
_BY_COMMIT_DATE = Partitioning(ByDate("commit_date", COMMIT_TIMESTAMP))

# Tables that grow over time are partitioned by date, and merge targets are also bucketed by symbol, so a batch only
# touches the partitions for its own dates and symbols.
PARTITIONING = {
    "source/history": _BY_TRADE_MONTH,
    "source/live_quotes": _BY_SYMBOL,
    "source/quotes": _BY_SYMBOL,
    "bronze/history": _BY_TRADE_MONTH,
    "bronze/history_archive": _BY_COMMIT_DATE,
    "bronze/quotes": _BY_SYMBOL,
    "bronze/quotes_archive": _BY_COMMIT_DATE,
    "silver/clean_bars": _BY_TRADE_MONTH,
    "silver/failed_requests": _BY_FETCH_DATE,
    "silver/history": _BY_TRADE_MONTH,
    "silver/quotes": _BY_SYMBOL,
    "silver/ticks": Partitioning(ByDate("quote_date", "quoted_at")),
    "silver/update_images": _BY_COMMIT_DATE,
    "gold/candles": Partitioning(ByDate("window_date", "window_start"), "symbol"),
    "gold/dated_averages": Partitioning(ByDate("as_of_month", "as_of", "month")),
    "gold/dated_variation": Partitioning(ByDate("quote_month", "quoted_at", "month")),
    "gold/fetch_outages": Partitioning(key="ticker"),
    "gold/live_averages": _BY_SYMBOL,
    "gold/sliding_averages": Partitioning(
        ByDate("window_start", "window_start"), "symbol"
    ),
    "gold/variation_alerts": Partitioning(ByDate("quote_date", "quoted_at"), "symbol"),
    "quarantine/live_responses": _BY_FETCH_DATE,
    "quarantine/responses": _BY_FETCH_DATE,
}


@dataclass(frozen=True)
class Lake:
    """Catalog of the tables in every layer of the data lake."""

    spark: SparkSession
    root: str
    symbol_buckets: int | None = None
    """Bucket count for newly created or fully reloaded tables. Defaults to one per 128 shuffle partitions, which
    avoids the small files problem in small lakes."""

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the session's shared checkpoint directory."""
        return cls(spark, scratch_path(spark, "lake"))

    def table(self, layer: str, name: str) -> Table:
        """Return a handle to a table, which may not exist yet."""
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}; expected one of {LAYERS}")
        num_buckets = self.symbol_buckets or max(
            get_shuffle_parallelism(self.spark) // _TASKS_PER_BUCKET, 1
        )
        partitioning = replace(
            PARTITIONING.get(f"{layer}/{name}", Partitioning()), buckets=num_buckets
        )
        return Table(self.spark, self._path(layer, name), partitioning)

    def feed(self, name: str) -> Feed:
        """Return a handle to a standalone change feed, which may not exist yet."""
        return Feed(self.spark, self._path("feeds", name))

    def tables(self) -> dict[tuple[str, str], Table]:
        """Return the existing tables, keyed by ``(layer, name)``."""
        root = Folder(self.spark, self.root)
        table_ids = [
            (layer, name)
            for layer in LAYERS
            for name in root.names(layer)
            if _TABLE_NAME.fullmatch(name)
        ]
        candidates = {table_id: self.table(*table_id) for table_id in table_ids}
        return {
            table_id: table for table_id, table in candidates.items() if table.exists()
        }

    def _path(self, directory: str, name: str) -> str:
        if not _TABLE_NAME.fullmatch(name):
            raise ValueError(
                f"a name is a letter followed by letters, digits or underscores, not {name!r}"
            )
        return f"{self.root}/{directory}/{name}"
