"""Queries for per-symbol moving averages, price variation and derived time series."""

from pyspark.sql import DataFrame, SparkSession

from quotelake.analytics import averages, intraday, lineage, risk, series
from quotelake.operators.layout import skew_safe_sort
from quotelake.queries.dates import LAST_STORED_DAY
from quotelake.queries.layers import silver_history, silver_quotes
from quotelake.sources.inputs import Inputs
from quotelake.sources.lake import Lake


def trailing_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gold trailing averages without publishing them."""
    return averages.trailing_averages(
        silver_history(spark, data_dir), LAST_STORED_DAY
    ).orderBy("symbol")


def price_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gold price variation without publishing it."""
    history = silver_history(spark, data_dir)
    quotes = silver_quotes(spark, data_dir)
    return skew_safe_sort(
        averages.price_variation(history, quotes, LAST_STORED_DAY), "symbol"
    )


def trailing_averages_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill point-in-time gold averages for every historical date."""
    table = Lake.scratch(spark).table("gold", "dated_averages")
    table.replace(averages.dated_averages(silver_history(spark, data_dir)))
    return table.read()


def price_variation_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the gold price variation for every historical quote, using averages over the preceding days."""
    table = Lake.scratch(spark).table("gold", "dated_variation")
    ticks = intraday.extract_ticks(Inputs(spark, data_dir).read("quote_changes"))
    table.replace(averages.dated_variation(silver_history(spark, data_dir), ticks))
    return table.read()


def average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates on which a symbol's 7-day average crosses its 30-day average."""
    return averages.crossovers(silver_history(spark, data_dir))


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages with spans of 7, 30 and 90 for every close."""
    return series.exponential_moving_averages(silver_history(spark, data_dir))


def history_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill gaps in each symbol's price series using the trading calendar."""
    return series.forward_fill(
        silver_history(spark, data_dir), Inputs(spark, data_dir).read("trading_days")
    )


def split_adjusted_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust historical closes for stock splits."""
    actions = Inputs(spark, data_dir).read("corporate_actions")
    return series.adjust_for_splits(
        silver_history(spark, data_dir), actions, LAST_STORED_DAY
    )


def symbol_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each ticker to its current symbol, so history under former tickers is attributed to that symbol."""
    return lineage.symbol_lineage(
        Inputs(spark, data_dir).read("corporate_actions"),
        silver_history(spark, data_dir),
    )


def period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars into weekly and monthly bars."""
    return series.resample_bars(Inputs(spark, data_dir).read("daily_bars"))


def quote_vs_previous_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each intraday quote's change from its symbol's last close before the quote date."""
    changes = Inputs(spark, data_dir).read("quote_changes")
    return intraday.compare_to_previous_close(changes, silver_history(spark, data_dir))


def time_weighted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time-weighted average price (TWAP) per symbol and day."""
    return intraday.time_weighted_prices(Inputs(spark, data_dir).read("quote_changes"))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily returns and their volatility over the trailing 30 and 90 days."""
    return risk.rolling_volatility(silver_history(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown and recovery date."""
    return risk.max_drawdown(silver_history(spark, data_dir))
