"""Queries that run the bronze, silver and gold jobs, individually and as the daily refresh."""

from functools import partial, reduce
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quotelake.functions.times import utc_timestamp_lit
from quotelake.operators.layout import skew_safe_sort
from quotelake.plans import bronze, gold, ingest, silver
from quotelake.plans.refresh import refresh
from quotelake.plans.user_tables import UserTable
from quotelake.queries.dates import (
    EXCHANGE_TIMEZONE,
    LAST_FEED_DAY,
    LAST_FEED_DELIVERY,
    LAST_FETCH_DAY,
    LAST_STORED_DAY,
)
from quotelake.queries.ingestion import split_response_batches
from quotelake.schemas import CHANGE_TYPE, COMMIT_TIMESTAMP, QUOTE_COLUMNS
from quotelake.session import run_concurrently
from quotelake.sources.inputs import ExternalTable, Inputs, stream_files
from quotelake.sources.lake import Lake

AVERAGE_COLUMNS = ("avg_90d", "avg_30d", "avg_7d")
PCT_VS_AVERAGE_COLUMNS = ("pct_vs_7d", "pct_vs_30d", "pct_vs_90d")


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current quotes table with its declared schema."""
    return Inputs(spark, data_dir).read("stored_quotes")


def bronze_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load of bronze history twice; the second load overwrites the first."""
    lake = Lake.scratch(spark)
    source = Inputs(spark, data_dir).upstream("history")
    bronze.full_load(lake, "history", source)
    return bronze.full_load(lake, "history", source).read()


def bronze_quotes_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load of the quotes table into bronze."""
    return bronze.full_load(
        Lake.scratch(spark), "quotes", Inputs(spark, data_dir).upstream("quotes")
    ).read()


def bronze_quotes_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync bronze quotes twice: run the initial load, then merge the entire change feed."""
    lake = Lake.scratch(spark)
    source = Inputs(spark, data_dir).upstream("quotes")
    bronze.sync(lake, "quotes", source)
    return bronze.sync(lake, "quotes", source).read()


def bronze_history_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync bronze history twice: run the initial load, then merge the entire change feed."""
    lake = Lake.scratch(spark)
    source = Inputs(spark, data_dir).upstream("history")
    bronze.sync(lake, "history", source)
    return bronze.sync(lake, "history", source).read()


def bronze_after_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync bronze quotes with the changes that ingestion records in the lake's source table."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    for batch in split_response_batches(inputs.read("api_responses")):
        ingest.ingest(lake, batch, inputs.read("watchlist"), ["quotes"])
        bronze.sync(lake, "quotes")
    return lake.table("bronze", "quotes").read()


def silver_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the stored quotes to the silver schema."""
    return silver.conform_quotes(Inputs(spark, data_dir).read("stored_quotes"))


def silver_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the stored bars to the silver schema."""
    return silver.conform_history(Inputs(spark, data_dir).read("daily_bars"))


def silver_quotes_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver quotes, with date and time of day in the exchange's time zone."""
    source = Inputs(spark, data_dir).upstream("quotes")
    return silver.full_load(
        Lake.scratch(spark), "quotes", source, EXCHANGE_TIMEZONE
    ).read()


def silver_history_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver history by transforming the entire bronze table and overwriting the target."""
    return silver.full_load(
        Lake.scratch(spark), "history", Inputs(spark, data_dir).upstream("history")
    ).read()


def silver_quotes_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync silver quotes twice: conform the initial snapshot, then conform and merge the entire change feed."""
    lake = Lake.scratch(spark)
    source = Inputs(spark, data_dir).upstream("quotes")
    silver.sync(lake, "quotes", source)
    return silver.sync(lake, "quotes", source).read()


def silver_history_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync silver history twice: conform the initial snapshot, then conform and merge the entire change feed."""
    lake = Lake.scratch(spark)
    source = Inputs(spark, data_dir).upstream("history")
    silver.sync(lake, "history", source)
    return silver.sync(lake, "history", source).read()


def silver_after_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync silver quotes with the changes recorded by the bronze job, using the exchange time zone."""
    lake = Lake.scratch(spark)
    source = Inputs(spark, data_dir).upstream("quotes")
    for _run in ("full", "incremental"):
        bronze.sync(lake, "quotes", source)
        silver.sync(lake, "quotes", zone=EXCHANGE_TIMEZONE)
    return lake.table("silver", "quotes").read()


def silver_custom_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and then sync two silver tables defined in SQL files, one over quotes and one over history."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)

    def sync_table(name: str, source: str, keys: list[str]) -> DataFrame:
        replica = silver.build_query_replica(
            lake, name, _read_example_sql(name), source, keys
        )
        upstream = inputs.upstream(source)
        for _run in ("full", "incremental"):
            replica.sync(upstream)
        return replica.table.read().select(lit(name).alias("table_name"), "*")

    table_specs = [
        ("priced_quotes", "quotes", ["ticker"]),
        ("turnover", "history", ["ticker", "day"]),
    ]
    priced_quotes, turnover = run_concurrently(
        spark, [partial(sync_table, *spec) for spec in table_specs]
    )
    return priced_quotes.union(turnover)


def gold_trailing_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each symbol's mean close over the last 90, 30 and 7 days."""
    return _publish_gold_table(spark, data_dir, "averages")


def gold_price_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each current price's percentage deviation from its 7, 30 and 90-day averages."""
    return _publish_gold_table(spark, data_dir, "variation")


def gold_custom_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a gold table defined by a SQL file that queries the silver tables."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    for name in ("quotes", "history"):
        silver.full_load(lake, name, inputs.upstream(name))
    return gold.publish_query(
        lake, "monthly_range", _read_example_sql("monthly_range"), LAST_STORED_DAY
    ).read()


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job on two batches, starting from an empty lake, and join both gold tables on symbol."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    for batch in split_response_batches(inputs.read("api_responses")):
        refresh(lake, batch, inputs.read("watchlist"), LAST_FETCH_DAY)
    averages, variation = (
        lake.table("gold", name).read() for name in ("averages", "variation")
    )
    return averages.join(variation, "symbol").select(
        "symbol", "current_price", *AVERAGE_COLUMNS, *PCT_VS_AVERAGE_COLUMNS
    )


def daily_refresh_user_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job on two batches with silver and gold tables defined in SQL files, and return the gold table."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    table_specs = [("silver", "traded_value"), ("gold", "liquidity")]
    user_tables = [
        UserTable(layer, name, _read_example_sql(name)) for layer, name in table_specs
    ]
    for batch in split_response_batches(inputs.read("api_responses")):
        refresh(
            lake,
            batch,
            inputs.read("watchlist"),
            LAST_FETCH_DAY,
            user_tables=user_tables,
        )
    return lake.table("gold", "liquidity").read()


def bronze_recorded_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes emitted by two bronze quote syncs, one before the input feed's last day and one after."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    changes = inputs.read("quote_changes")
    landing_path = f"{lake.root}/landing"
    is_first_batch = col(COMMIT_TIMESTAMP) < utc_timestamp_lit(LAST_FEED_DELIVERY)
    table = bronze.full_load(lake, "quotes", inputs.upstream("quotes"))

    def sync_batch(run_no: int, batch: DataFrame) -> DataFrame:
        batch.write.mode("append").parquet(landing_path)
        starting_version = table.version().number + 1
        source = ExternalTable(
            inputs.read("stored_quotes"),
            stream_files(spark, landing_path, changes.schema),
        )
        recorded_changes = bronze.sync(lake, "quotes", source).changes(starting_version)
        return recorded_changes.select(
            lit(run_no).alias("run_no"), *QUOTE_COLUMNS, CHANGE_TYPE
        )

    return sync_batch(1, changes.filter(is_first_batch)).union(
        sync_batch(2, changes.filter(~is_first_batch))
    )


def gold_recorded_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both gold tables' changes from the initial build and from a refresh after applying the change feeds."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    tables = {name: lake.table("gold", name) for name in gold.TABLES}
    change_batches = []
    for run_no, as_of in enumerate((LAST_STORED_DAY, LAST_FEED_DAY), start=1):
        run_concurrently(
            spark,
            [
                partial(silver.sync, lake, name, inputs.upstream(name))
                for name in bronze.TABLES
            ],
        )
        starting_versions = {
            name: table.version().number + 1 for name, table in tables.items()
        }
        gold.publish_all(lake, as_of)
        for name, table in tables.items():
            metadata_columns = {"run_no": lit(run_no), "table_name": lit(name)}
            change_batches.append(
                table.changes(starting_versions[name]).withColumns(metadata_columns)
            )
    changes = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), change_batches
    )
    return changes.select(
        "run_no",
        "table_name",
        "symbol",
        *AVERAGE_COLUMNS,
        "current_price",
        *PCT_VS_AVERAGE_COLUMNS,
        CHANGE_TYPE,
    )


def refresh_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the source layer with the stored tables, run the daily job and return the gold variation table."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    lake.table("source", "quotes").replace(inputs.read("stored_quotes"))
    lake.table("source", "history").replace(inputs.read("daily_bars"))
    refresh(
        lake, inputs.read("api_responses"), inputs.read("watchlist"), LAST_FETCH_DAY
    )
    return lake.table("gold", "variation").read()


def _publish_gold_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    readers = {"quotes": silver_quotes, "history": silver_history}
    table = gold.publish(
        Lake.scratch(spark),
        name,
        LAST_STORED_DAY,
        lambda source: readers[source](spark, data_dir),
    )
    return skew_safe_sort(table.read(), "symbol")


def _read_example_sql(name: str) -> str:
    return (
        files(__package__).joinpath(f"examples/{name}.sql").read_text(encoding="utf-8")
    )
