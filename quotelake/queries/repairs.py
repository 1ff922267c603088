"""Data repairs applied to stored copies of the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quotelake.plans import ingest, maintenance
from quotelake.plans.refresh import propagate
from quotelake.queries.dates import SNAPSHOT_TIMESTAMP, LAST_STORED_DAY, RESTORE_POINT
from quotelake.queries.layers import AVERAGE_COLUMNS, PCT_VS_AVERAGE_COLUMNS
from quotelake.schemas import BAR_KEYS
from quotelake.sources import payloads
from quotelake.sources.inputs import Inputs
from quotelake.sources.lake import Lake
from quotelake.sources.tables import Table

_CORRECTED_SYMBOL = "ZUVEX11"
_CORRECTED_PRICE = 50


def quotes_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the quote table, keeping the latest quote for each symbol."""
    return maintenance.deduplicate_quotes(
        _copy(Inputs(spark, data_dir), "stored_quotes", "quotes")
    ).read()


def quote_price_correction(
    spark: SparkSession,
    data_dir: str,
    symbol: str = _CORRECTED_SYMBOL,
    price: float = _CORRECTED_PRICE,
) -> DataFrame:
    """Apply a manual correction to one symbol's stored price."""
    quotes = _copy(Inputs(spark, data_dir), "stored_quotes", "quotes")
    return maintenance.correct_rows(
        quotes, col("symbol") == symbol, {"price": price}
    ).read()


def swapped_range_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Swap the high and low prices of stored bars whose high is below their low."""
    history = _copy(Inputs(spark, data_dir), "daily_bars", "history")
    high = col("high_price")
    low = col("low_price")
    return maintenance.correct_rows(
        history, high < low, {"high_price": low, "low_price": high}
    ).read()


def unwatched_symbols_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the history of symbols that are not on the watchlist."""
    inputs = Inputs(spark, data_dir)
    return maintenance.purge_unwatched(
        _copy(inputs, "daily_bars", "history"), inputs.read("watchlist")
    ).read()


def history_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll the history back to a restore point by reverting the changes committed since then."""
    inputs = Inputs(spark, data_dir)
    history = _copy(inputs, "daily_bars", "history")
    return maintenance.roll_back(
        history, inputs.read("bar_changes"), BAR_KEYS, RESTORE_POINT, SNAPSHOT_TIMESTAMP
    ).read()


def source_repairs_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all layers, apply four repairs to the source tables, propagate them and return the gold results."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    quotes = lake.table("source", "quotes")
    history = lake.table("source", "history")
    watchlist = inputs.read("watchlist")
    quotes.replace(inputs.read("stored_quotes"))
    history.replace(inputs.read("daily_bars"))
    propagate(lake, LAST_STORED_DAY)

    maintenance.deduplicate_quotes(quotes)
    maintenance.correct_rows(
        quotes, col("symbol") == _CORRECTED_SYMBOL, {"price": _CORRECTED_PRICE}
    )
    ingest.restate_history(
        lake, payloads.classify_responses(inputs.read("api_responses"), watchlist)
    )
    maintenance.purge_unwatched(history, watchlist)
    propagate(lake, LAST_STORED_DAY)

    variation = (
        lake.table("gold", "variation").read().withColumn("has_quote", lit(True))
    )
    joined = (
        lake.table("gold", "averages")
        .read()
        .join(variation, "symbol", "left")
        .fillna({"has_quote": False})
    )
    return joined.select(
        "symbol",
        "has_quote",
        "current_price",
        *AVERAGE_COLUMNS,
        *PCT_VS_AVERAGE_COLUMNS
    )


def _copy(inputs: Inputs, input_name: str, table_name: str) -> Table:
    table = Lake.scratch(inputs.spark).table("source", table_name)
    table.replace(inputs.read(input_name))
    return table
