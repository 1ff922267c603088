"""Queries that fit models to the stored price history."""

from pyspark.sql import DataFrame, SparkSession

from quotelake.models import factors, forecasts, segments, trend
from quotelake.queries.dates import LAST_STORED_DAY, TRAINING_CUTOFF
from quotelake.queries.layers import silver_history


def price_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each symbol's growth trend over the last 90 days and forecast 7 days ahead."""
    return trend.fit_trends(silver_history(spark, data_dir), LAST_STORED_DAY)


def next_close_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that the next close is higher, for each close after the training period."""
    return forecasts.predict_direction(silver_history(spark, data_dir), TRAINING_CUTOFF)


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each symbol's volatility over the next five closes, using a model trained on earlier closes."""
    return forecasts.forecast_volatility(
        silver_history(spark, data_dir), TRAINING_CUTOFF
    )


def symbol_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols into five segments by return, volatility and trading regularity."""
    return segments.segment_symbols(silver_history(spark, data_dir))


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three common daily factors that explain the most variance in returns across symbols."""
    return factors.compute_return_factors(silver_history(spark, data_dir))
