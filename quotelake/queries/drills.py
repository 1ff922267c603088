"""Recovery drills: inject a fault into a job in a scratch lake, rerun it, and report the resulting table state."""

from contextlib import suppress
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from quotelake.functions.times import utc_timestamp_lit
from quotelake.plans import bronze
from quotelake.plans.refresh import refresh
from quotelake.queries.dates import LAST_FETCH_DAY, SECOND_FEED_DELIVERY
from quotelake.queries.ingestion import split_response_batches
from quotelake.schemas import BAR_CHANGES_SCHEMA, CHANGE_ID, COMMIT_TIMESTAMP
from quotelake.sources.inputs import ExternalTable, Inputs, stream_files
from quotelake.sources.lake import Lake


class InjectedFailure(Exception):
    """Raised by a drill to stop a job at a chosen point."""


def daily_refresh_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail the second daily run between bronze and silver, and return table row counts before and after a retry."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    first_batch, second_batch = split_response_batches(inputs.read("api_responses"))
    run_refresh = partial(
        refresh, lake, watchlist=inputs.read("watchlist"), as_of=LAST_FETCH_DAY
    )

    def fail_after_bronze(layer: str) -> None:
        if layer == "bronze":
            raise InjectedFailure

    def count_table_rows(count_col: str) -> list[DataFrame]:
        return [
            table.read().agg(
                lit(layer).alias("layer"),
                lit(name).alias("table_name"),
                count("*").alias(count_col),
            )
            for (layer, name), table in lake.tables().items()
            if layer != "quarantine"
        ]

    run_refresh(first_batch)
    with suppress(InjectedFailure):
        run_refresh(second_batch, after_layer=fail_after_bronze)
    counts_at_failure = reduce(DataFrame.union, count_table_rows("rows_at_failure"))
    run_refresh(second_batch)
    return counts_at_failure.join(
        reduce(DataFrame.union, count_table_rows("rows_at_end")),
        ["layer", "table_name"],
    )


def history_sync_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync two change batches and then no new data, failing the second run once before it commits its checkpoint."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    changes = inputs.read("bar_changes")
    landing_dir = f"{lake.root}/landing"
    in_first_batch = col(COMMIT_TIMESTAMP) < utc_timestamp_lit(SECOND_FEED_DELIVERY)
    replica = bronze.replica(lake, "history")
    consumed_table = lake.table("bronze", "consumed_changes")

    def build_source() -> ExternalTable:
        return ExternalTable(
            inputs.read("daily_bars"),
            stream_files(spark, landing_dir, BAR_CHANGES_SCHEMA),
        )

    def run_sync(run_no: int, inject_failure: bool = False) -> DataFrame:
        def record_batch(batch: DataFrame) -> None:
            consumed_table.append(batch.select(CHANGE_ID, lit(run_no).alias("run_no")))
            if inject_failure:
                raise InjectedFailure

        replica.sync(build_source(), after_batch=record_batch)
        total_volume = coalesce(F.sum("volume"), lit(0))
        totals = [
            lit(run_no).alias("run_no"),
            count("*").alias("table_rows"),
            total_volume.alias("total_volume"),
        ]
        return replica.table.read().agg(*totals)

    changes.filter(in_first_batch).write.mode("append").parquet(landing_dir)
    replica.load(build_source())
    first_run_totals = run_sync(1)
    changes.filter(~in_first_batch).write.mode("append").parquet(landing_dir)
    with suppress(InjectedFailure):
        run_sync(2, inject_failure=True)
    run_totals = first_run_totals.union(run_sync(2)).union(run_sync(3))

    new_change_counts = (
        consumed_table.read()
        .groupBy(CHANGE_ID)
        .agg(F.min("run_no").alias("run_no"))
        .groupBy("run_no")
        .count()
    )
    new_changes = coalesce("count", lit(0)).alias("new_changes")
    return run_totals.join(new_change_counts, "run_no", "left").select(
        "run_no", new_changes, "table_rows", "total_volume"
    )


def bronze_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop synced bronze quotes but not their progress, and give the table after each of the next two runs."""
    lake = Lake.scratch(spark)
    source = Inputs(spark, data_dir).upstream("quotes")

    def run_sync(stage: str) -> DataFrame:
        table = bronze.sync(lake, "quotes", source)
        return table.read().select(
            lit(stage).alias("stage"), "symbol", "price", "quoted_at"
        )

    run_sync("loaded")
    run_sync("synced")
    lake.table("bronze", "quotes").drop()
    return run_sync("reloaded").union(run_sync("replayed"))
