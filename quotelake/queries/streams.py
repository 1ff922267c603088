"""Streaming jobs, each run until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from quotelake.plans import bronze, silver
from quotelake.queries.dates import LAST_FEED_DAY
from quotelake.queries.layers import silver_history
from quotelake.schemas import QUOTE_COLUMNS, QUOTES_SCHEMA
from quotelake.sources.inputs import ExternalTable, Inputs, empty
from quotelake.sources.lake import Lake
from quotelake.streaming import archive, gold, responses, ticks


def stream_change_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the history change feed by commit date, writing each change exactly once."""
    changes = Inputs(spark, data_dir).stream("bar_changes")
    return archive.archive_changes(
        Lake.scratch(spark), "history", changes, starting_version=0
    ).read()


def stream_quote_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the quote change feed into an archive, starting from its first version."""
    return archive.archive_changes(
        Lake.scratch(spark), "quotes", _stream_quote_changes(spark, data_dir)
    ).read()


def stream_feed_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the quote table by merging its change stream into an empty table."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    upstream = ExternalTable(
        empty(spark, QUOTES_SCHEMA), inputs.stream("quote_changes")
    )
    bronze.full_load(lake, "quotes", upstream)
    return bronze.sync(lake, "quotes", upstream).read()


def stream_ingest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each symbol's latest quote by market time from the API response stream."""
    inputs = Inputs(spark, data_dir)
    table = responses.upsert_latest_quotes(
        Lake.scratch(spark), inputs.stream("api_responses"), inputs.read("watchlist")
    )
    return table.read().select(*QUOTE_COLUMNS, "response_id")


def stream_fetch_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each ticker's failed requests into outages."""
    return responses.track_outages(
        Lake.scratch(spark), Inputs(spark, data_dir).stream("api_responses")
    ).read()


def stream_gold_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the gold averages from the history change feed."""
    lake = Lake.scratch(spark)
    upstream = Inputs(spark, data_dir).upstream("history")
    averages = lake.table("gold", "live_averages")
    history = silver.replica(lake, "history")
    return (
        gold.sync_averages(averages, history, upstream, LAST_FEED_DAY)
        .read()
        .drop("totals")
    )


def stream_tick_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each distinct quote in the change feed to a tick table."""
    return ticks.collect_ticks(
        Lake.scratch(spark), _stream_quote_changes(spark, data_dir)
    ).read()


def stream_quote_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 15-minute OHLC candles, updating them when late quotes arrive."""
    candles = ticks.build_candles(
        Lake.scratch(spark), _stream_quote_changes(spark, data_dir)
    )
    return candles.read().drop("opened_at", "closed_at")


def stream_sliding_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each symbol's average price over a 7-day sliding window with a 1-day slide."""
    return (
        ticks.slide_averages(
            Lake.scratch(spark), _stream_quote_changes(spark, data_dir)
        )
        .read()
        .drop("total")
    )


def stream_variation_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per symbol, day and direction when a quote deviates 10% or more from its 30-day average."""
    history = silver_history(spark, data_dir)
    return ticks.raise_alerts(
        Lake.scratch(spark), _stream_quote_changes(spark, data_dir), history
    ).read()


def stream_price_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report updates that changed a price by 2% or more."""
    return ticks.report_moves(
        Lake.scratch(spark), _stream_quote_changes(spark, data_dir)
    ).read()


def _stream_quote_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).stream("quote_changes")
