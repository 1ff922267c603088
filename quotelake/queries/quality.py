"""Data quality reports for the change feeds, stored tables and API responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quotelake.functions.times import utc_timestamp_lit
from quotelake.quality import api, bars, feeds, quotes
from quotelake.queries.dates import SNAPSHOT_TIMESTAMP, LAST_STORED_DAY
from quotelake.queries.layers import silver_history
from quotelake.schemas import BAR_KEYS, BAR_VALUES, COMMIT_TIMESTAMP, QUOTE_KEYS
from quotelake.sources.inputs import Inputs
from quotelake.sources.lake import Lake


def replica_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bars that differ between the history snapshot and the changes committed before it was taken."""
    inputs = Inputs(spark, data_dir)
    prior_changes = inputs.read("bar_changes").filter(
        col(COMMIT_TIMESTAMP) < utc_timestamp_lit(SNAPSHOT_TIMESTAMP)
    )
    return feeds.reconcile(inputs.read("daily_bars"), prior_changes, BAR_KEYS)


def change_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redelivered and apparently missing rows in the quote change feed, per symbol."""
    return feeds.audit_feed(
        Inputs(spark, data_dir).read("quote_changes"),
        QUOTE_KEYS,
        ["price", "quoted_at"],
    )


def change_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the daily change volume of each replicated table."""
    inputs = Inputs(spark, data_dir)
    return feeds.summarize_daily_activity(
        {"quotes": inputs.read("quote_changes"), "history": inputs.read("bar_changes")}
    )


def bar_corrections_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a field-level log of bar updates, with old and new values."""
    return feeds.build_corrections_log(
        Inputs(spark, data_dir).read("bar_changes"), BAR_KEYS, BAR_VALUES
    )


def quote_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-order writes that stored an older quote after a newer one."""
    return feeds.find_quote_regressions(Inputs(spark, data_dir).read("quote_changes"))


def bar_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid bars and quarantine the rest. Return the quarantined rows with their rejection reasons."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    valid, rejected = bars.validate_bars(
        inputs.read("daily_bars"), inputs.read("trading_days")
    )
    quarantine = lake.table("quarantine", "bars")
    quarantine.replace(rejected)
    lake.table("silver", "clean_bars").replace(valid)
    return quarantine.read()


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trading days missing from each symbol's history, as date ranges to backfill."""
    return bars.history_gaps(
        silver_history(spark, data_dir), Inputs(spark, data_dir).read("trading_days")
    )


def silver_quotes_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one normalized quote per symbol, with missing prices filled from history and the sector added."""
    inputs = Inputs(spark, data_dir)
    table = Lake.scratch(spark).table("silver", "clean_quotes")
    history = silver_history(spark, data_dir)
    table.replace(
        quotes.clean_quotes(
            inputs.read("stored_quotes"),
            history,
            inputs.read("watchlist"),
            LAST_STORED_DAY,
        )
    )
    return table.read()


def quote_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which watchlist symbols would be missing or stale in the gold layer, and why."""
    inputs = Inputs(spark, data_dir)
    history = silver_history(spark, data_dir)
    return quotes.freshness(
        inputs.read("watchlist"), inputs.read("stored_quotes"), history, LAST_STORED_DAY
    )


def quote_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incorrectly scaled quotes whose price is far from the symbol's daily median."""
    return quotes.find_outliers(Inputs(spark, data_dir).read("quote_changes"))


def quote_bar_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile intraday quotes against the stored bar for the same day."""
    inputs = Inputs(spark, data_dir)
    return quotes.reconcile_with_bars(
        inputs.read("quote_changes"), inputs.read("daily_bars")
    )


def fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed requests and unrefreshed watchlist symbols per ingestion day."""
    inputs = Inputs(spark, data_dir)
    return api.summarize_fetch_health(
        inputs.read("api_responses"), inputs.read("watchlist")
    )


def restated_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars whose close price the API later restated. These are stale in a first-write-wins history."""
    inputs = Inputs(spark, data_dir)
    return api.find_restated_bars(
        inputs.read("api_responses"), inputs.read("watchlist")
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and types observed in API payloads against the declared schema."""
    return api.detect_schema_drift(Inputs(spark, data_dir).read("api_responses"))
