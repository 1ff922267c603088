"""Gold layer: user-facing tables, fully recomputed on every run."""

from collections.abc import Callable
from datetime import date, datetime, timezone
from functools import partial

from pyspark.sql import DataFrame

from quotelake.analytics.averages import (
    trailing_averages,
    price_variation_from_averages,
)
from quotelake.plans.user_sql import run_query
from quotelake.scratch import cached
from quotelake.session import run_concurrently
from quotelake.sources.lake import Lake
from quotelake.sources.sinks import replace_all
from quotelake.sources.tables import Table

ReadSilver = Callable[[str], DataFrame]

# Maps each table name to a function that builds it from the trailing averages and the silver layer.
TABLES: dict[str, Callable[[DataFrame, ReadSilver], DataFrame]] = {
    "averages": lambda averages, _silver: averages,
    "variation": lambda averages, silver: price_variation_from_averages(
        averages, silver("quotes")
    ),
}


def utc_today() -> date:
    """Return the current UTC date."""
    return datetime.now(timezone.utc).date()


def publish(
    lake: Lake, name: str, as_of: date | None = None, silver: ReadSilver | None = None
) -> Table:
    """Rebuild ``averages`` or ``variation`` for ``as_of`` (default: today) and record the row-level changes.

    ``silver`` reads a silver table by name and defaults to reading from the lake.
    """
    if name not in TABLES:
        raise ValueError(
            f"unknown gold table {name!r}; expected one of {sorted(TABLES)}, or a query for it"
        )
    _publish(lake, [name], as_of, silver)
    return lake.table("gold", name)


def publish_all(
    lake: Lake, as_of: date | None = None, silver: ReadSilver | None = None
) -> None:
    """Publish both built-in tables with a single scan of the history."""
    _publish(lake, list(TABLES), as_of, silver)


def publish_query(
    lake: Lake, name: str, query: str, as_of: date | None = None
) -> Table:
    """Overwrite a user-defined gold table with the result of ``query_lake``."""
    if name in TABLES:
        raise ValueError(f"{name!r} is a built-in gold table")
    table = lake.table("gold", name)
    table.replace(query_lake(lake, query, as_of))
    return table


def query_lake(lake: Lake, query: str, as_of: date | None = None) -> DataFrame:
    """Run a SQL query that references lake tables as ``<layer>_<table>`` and may use ``:as_of`` (default: today)."""
    tables = {
        f"{layer}_{name}": table.read()
        for (layer, name), table in lake.tables().items()
    }
    return run_query(query, tables, {"as_of": as_of or utc_today()})


def _publish(
    lake: Lake, names: list[str], as_of: date | None, silver: ReadSilver | None
) -> None:
    silver = silver or (lambda table_name: lake.table("silver", table_name).read())
    with cached(
        trailing_averages(silver("history"), as_of or utc_today()), eager=True
    ) as averages:
        outputs = {
            lake.table("gold", name): TABLES[name](averages, silver) for name in names
        }
        run_concurrently(
            lake.spark,
            [
                partial(replace_all, table, df, ["symbol"])
                for table, df in outputs.items()
            ],
        )
