"""Bronze layer: raw replicas of the source tables that preserve the source schema."""

from quotelake.schemas import BAR_KEYS, QUOTE_KEYS
from quotelake.sources.lake import Lake
from quotelake.sources.tables import Table
from quotelake.streaming.replica import Replica, SelectTransform, Upstream

# Tables that have a key and a change feed, and therefore support incremental sync.
TABLES = {"quotes": SelectTransform(QUOTE_KEYS), "history": SelectTransform(BAR_KEYS)}


def replica(lake: Lake, name: str) -> Replica:
    """Return the replica for the bronze ``quotes`` or ``history`` table."""
    if name not in TABLES:
        raise ValueError(
            f"the key of {name!r} is unknown, so it can only be loaded in full; {sorted(TABLES)} can sync"
        )
    return Replica.in_lake(lake, "bronze", name, TABLES[name])


def sync(lake: Lake, name: str, upstream: Upstream | None = None) -> Table:
    """Sync from ``upstream`` (default: the lake's source table) with an initial full load, then incremental merges."""
    bronze_replica = replica(lake, name)
    bronze_replica.sync(upstream or lake.table("source", name))
    return bronze_replica.table


def full_load(lake: Lake, name: str, upstream: Upstream | None = None) -> Table:
    """Fully reload any table, overwriting its data and schema. On failure, the table is left unchanged."""
    upstream = upstream or lake.table("source", name)
    table = lake.table("bronze", name)
    if name in TABLES:
        replica(lake, name).load(upstream)
    else:
        table.replace(upstream.snapshot()[0])
    return table
