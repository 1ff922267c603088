"""Silver layer: conform bronze tables to the schemas used for analytics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from quotelake.functions.times import UTC, to_local_date, format_local_time
from quotelake.plans import bronze
from quotelake.plans.user_sql import RowQuery
from quotelake.schemas import BAR_KEYS, QUOTE_KEYS
from quotelake.sources.lake import Lake
from quotelake.sources.tables import Table
from quotelake.streaming.replica import Replica, SelectTransform, Upstream


def quote_columns(zone: str = UTC) -> list[Column]:
    """Return the silver quote columns: symbol, price, and the quote date and time in ``zone``."""
    return [
        col("symbol"),
        col("price"),
        to_local_date("quoted_at", zone).alias("quote_date"),
        format_local_time("quoted_at", zone).alias("quote_time"),
    ]


def history_columns() -> list[Column]:
    """Return the silver history columns: symbol, trade date, and the close price as ``price``."""
    return [col("symbol"), col("trade_date"), col("close_price").alias("price")]


def conform_quotes(quotes: DataFrame, zone: str = UTC) -> DataFrame:
    """Conform bronze quotes to the silver schema."""
    return quotes.select(*quote_columns(zone))


def conform_history(bars: DataFrame) -> DataFrame:
    """Conform bronze bars to the silver schema."""
    return bars.select(*history_columns())


def replica(lake: Lake, name: str, zone: str = UTC) -> Replica:
    """Return the replica for the built-in silver table ``quotes`` or ``history``."""
    transforms = {
        "quotes": SelectTransform(QUOTE_KEYS, quote_columns(zone), zone),
        "history": SelectTransform(BAR_KEYS, history_columns()),
    }
    if name not in transforms:
        raise ValueError(
            f"unknown silver table {name!r}; expected one of {sorted(transforms)}, or a query for it"
        )
    return Replica.in_lake(lake, "silver", name, transforms[name])


def sync(
    lake: Lake, name: str, upstream: Upstream | None = None, zone: str = UTC
) -> Table:
    """Sync a silver table from ``upstream`` (default: bronze), in full on the first run and then incrementally."""
    silver_replica = replica(lake, name, zone)
    silver_replica.sync(upstream or lake.table("bronze", name))
    return silver_replica.table


def full_load(
    lake: Lake, name: str, upstream: Upstream | None = None, zone: str = UTC
) -> Table:
    """Overwrite a silver table with a full load from ``upstream`` (default: bronze)."""
    silver_replica = replica(lake, name, zone)
    silver_replica.load(upstream or lake.table("bronze", name))
    return silver_replica.table


def build_query_replica(
    lake: Lake, name: str, query: str, source: str, keys: Sequence[str] | None = None
) -> Replica:
    """Build the replica for a user-defined silver table from a row-wise query on ``bronze_<source>``.

    If the query renames the key columns of ``source``, pass their output names as ``keys``.
    """
    if name in bronze.TABLES:
        raise ValueError(f"{name!r} is a built-in silver table")
    source_keys = bronze.replica(lake, source).conform.keys
    return Replica.in_lake(
        lake,
        "silver",
        name,
        RowQuery(query, f"bronze_{source}", source_keys, keys or source_keys),
    )
