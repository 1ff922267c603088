"""Daily pipeline: process API responses through the source, bronze, silver and gold layers."""

import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from quotelake.functions.times import UTC
from quotelake.plans import bronze, gold, silver
from quotelake.plans.ingest import ingest
from quotelake.plans.user_tables import UserTable, sort_by_dependencies
from quotelake.session import run_concurrently
from quotelake.sources.lake import Lake

logger = logging.getLogger(__name__)

_Tasks = list[Callable[[], object]]


def refresh(
    lake: Lake,
    responses: DataFrame,
    watchlist: DataFrame,
    as_of: date | None = None,
    zone: str = UTC,
    after_layer: Callable[[str], None] | None = None,
    user_tables: Sequence[UserTable] = (),
) -> None:
    """Refresh every layer from a batch of responses.

    Tables within a layer are written concurrently, and each layer starts only after the previous one succeeds. Gold
    tables in ``user_tables`` are refreshed last, in dependency order.

    The job is idempotent: after a failure, rerun it with the same responses and completed work is not applied twice.
    ``after_layer`` is called with the name of each completed layer and can abort the job by raising an exception.
    """
    source = {"source": [partial(ingest, lake, responses, watchlist, zone=zone)]}
    _run_layers(
        lake,
        source
        | _build_downstream_tasks(lake, as_of or gold.utc_today(), zone, user_tables),
        after_layer,
    )


def propagate(
    lake: Lake,
    as_of: date | None = None,
    zone: str = UTC,
    user_tables: Sequence[UserTable] = (),
) -> None:
    """Propagate source table changes, such as repairs, through to gold. Like ``refresh``, but without ingestion."""
    _run_layers(
        lake,
        _build_downstream_tasks(lake, as_of or gold.utc_today(), zone, user_tables),
    )


def _build_downstream_tasks(
    lake: Lake, as_of: date, zone: str, user_tables: Sequence[UserTable]
) -> dict[str, _Tasks]:
    sorted_tables = sort_by_dependencies(user_tables)

    def get_user_tasks(layer: str) -> _Tasks:
        return [
            partial(table.refresh, lake, as_of)
            for table in sorted_tables
            if table.layer == layer
        ]

    def publish_gold() -> None:
        gold.publish_all(lake, as_of)
        for task in get_user_tasks("gold"):
            task()

    return {
        "bronze": [partial(bronze.sync, lake, name) for name in bronze.TABLES],
        "silver": [
            partial(silver.sync, lake, name, zone=zone) for name in bronze.TABLES
        ]
        + get_user_tasks("silver"),
        "gold": [publish_gold],
    }


def _run_layers(
    lake: Lake,
    layers: dict[str, _Tasks],
    after_layer: Callable[[str], None] | None = None,
) -> None:
    for layer, tasks in layers.items():
        run_concurrently(lake.spark, tasks)
        logger.info("the %s layer of %s is up to date", layer, lake.root)
        if after_layer:
            after_layer(layer)
