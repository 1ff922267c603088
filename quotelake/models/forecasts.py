"""Forecasting models with a time-based train/test split.

To avoid look-ahead bias, features use only trailing data, and an example is used for training only if its label was
also known before the cutoff. No prediction therefore depends on a future price. Both models are regularised and have
no minimum training set size, but having test examples without any training examples raises an error.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    exp,
    greatest,
    lag,
    lead,
    least,
    lit,
    row_number,
    sqrt,
    tanh,
    when,
)

from quotelake.analytics.closes import (
    RETURN_LIMIT,
    symbol_date_window,
    calendar_range_window,
    clipped_returns,
)
from quotelake.scratch import materialize_with_metrics
from quotelake.sources.inputs import empty

_DIRECTION_SCHEMA = (
    "symbol string, trade_date date, went_up boolean, probability double"
)
_FORECAST_SCHEMA = (
    "symbol string, trade_date date, realised double, baseline double, forecast double"
)
# Added to volatility denominators to avoid division by zero when the price is constant.
_MIN_VOLATILITY = 1e-3


def predict_direction(history: DataFrame, cutoff: date) -> DataFrame:
    """For each close from ``cutoff`` on, predict the ``probability`` that the next is higher; ``went_up`` is the label.

    Fits a logistic regression on recent returns and deviations from moving averages. Each feature is normalised by the
    symbol's volatility and bounded with tanh, so one model covers both low- and high-volatility symbols. Coefficients
    have a standard normal prior, so ``prior_scale`` sets the effect a feature can have without strong evidence.
    """

    def scale_feature(value: Column, tanh_scale: float, prior_scale: float) -> Column:
        return prior_scale * tanh(
            value / (tanh_scale * (col("usual_move") + _MIN_VOLATILITY))
        )

    def moving_avg_deviation(days: int) -> Column:
        return col("price") / avg("price").over(calendar_range_window(-days)) - 1

    features = {
        "last_return": scale_feature(col("daily_return"), tanh_scale=3, prior_scale=5),
        "return_before": scale_feature(
            col("earlier_return"), tanh_scale=3, prior_scale=0.1
        ),
        "from_avg_7d": scale_feature(
            moving_avg_deviation(7), tanh_scale=6, prior_scale=0.1
        ),
        "from_avg_30d": scale_feature(
            moving_avg_deviation(30), tanh_scale=12, prior_scale=0.1
        ),
    }
    closes = clipped_returns(history).withColumns(
        {
            "usual_move": _mean_absolute_return(),
            "earlier_return": lag("daily_return", default=0.0).over(
                symbol_date_window()
            ),
            "label": (lead("price").over(symbol_date_window()) > col("price")).cast(
                "double"
            ),
            "known_on": lead("trade_date").over(symbol_date_window()),
        }
    )
    examples = closes.withColumns(features).select(
        "symbol", "trade_date", "label", "known_on", *features
    )
    train_df, train_count, test_df = _train_test_split(examples, cutoff)
    if not train_count:
        return empty(history.sparkSession, _DIRECTION_SCHEMA)
    margin = _fit_linear_predictor(
        LogisticRegression(regParam=1 / train_count, standardization=False),
        train_df,
        list(features),
    )
    went_up = col("label") == 1
    probability = 1 / (1 + exp(-margin))
    return test_df.select(
        "symbol",
        "trade_date",
        went_up.alias("went_up"),
        probability.alias("probability"),
    )


def forecast_volatility(
    history: DataFrame, cutoff: date, horizon: int = 5
) -> DataFrame:
    """For each close from ``cutoff`` on, ``forecast`` the root mean square (RMS) of the next ``horizon`` returns.

    ``realised`` is the observed value, and ``baseline`` is the RMS of the last ``horizon`` returns. The model is a
    linear regression on short-, medium- and long-term volatility (Corsi, 2009). To avoid extrapolating, the forecast
    falls back to the baseline after a volatility spike larger than any in the training set.
    """
    daily_return = col("daily_return")

    def root_mean_square(start: int, end: int) -> Column:
        return sqrt(
            avg(daily_return * daily_return).over(
                symbol_date_window().rowsBetween(start, end)
            )
        )

    features = {
        "baseline": root_mean_square(1 - horizon, 0),
        "week_move": _mean_absolute_return(5),
        "month_move": _mean_absolute_return(21),
        "usual_move": _mean_absolute_return(),
        "usual_volatility": root_mean_square(Window.unboundedPreceding, 0),
    }
    has_baseline = row_number().over(symbol_date_window()) >= horizon
    examples = clipped_returns(history).select(
        "symbol",
        "trade_date",
        root_mean_square(1, horizon).alias("label"),
        when(
            has_baseline, lead("trade_date", horizon).over(symbol_date_window())
        ).alias("known_on"),
        *[feature.alias(name) for name, feature in features.items()],
    )
    train_df, train_count, test_df = _train_test_split(examples, cutoff)
    if not train_count:
        return empty(history.sparkSession, _FORECAST_SCHEMA)
    prediction = _fit_linear_predictor(
        LinearRegression(solver="normal", regParam=1e-5), train_df, list(features)
    )
    volatility_ratio = col("week_move") / (col("usual_move") + _MIN_VOLATILITY)
    in_training_range = (
        volatility_ratio <= train_df.agg(F.max(volatility_ratio)).first()[0]
    )
    clipped = least(greatest(prediction, lit(0.0)), lit(RETURN_LIMIT))
    forecast = when(in_training_range, clipped).otherwise(col("baseline"))
    realised = col("label").alias("realised")
    return test_df.select(
        "symbol", "trade_date", realised, "baseline", forecast.alias("forecast")
    )


def _mean_absolute_return(window_size: int | None = None) -> Column:
    """Compute each symbol's mean absolute return over the last ``window_size`` rows (default: expanding window)."""
    start = Window.unboundedPreceding if window_size is None else 1 - window_size
    return avg(F.abs("daily_return")).over(symbol_date_window().rowsBetween(start, 0))


def _train_test_split(
    examples: DataFrame, cutoff: date
) -> tuple[DataFrame, int, DataFrame]:
    """Split labelled examples at ``cutoff`` and return ``(train_df, train_count, test_df)``.

    Training examples have ``known_on`` before the cutoff; test examples have ``trade_date`` on or after it.
    """
    is_train = col("known_on") < cutoff
    is_test = col("trade_date") >= cutoff
    counts = {"training": count_if(is_train), "later": count_if(is_test)}
    labelled = examples.filter(col("known_on").isNotNull())
    materialized, metrics = materialize_with_metrics(labelled, "examples", **counts)
    if metrics["later"] and not metrics["training"]:
        raise ValueError(
            f"there are examples to score, but none to train on before {cutoff}"
        )
    return (
        materialized.filter(is_train),
        metrics["training"],
        materialized.filter(is_test),
    )


def _fit_linear_predictor(
    estimator: LinearRegression | LogisticRegression,
    train_df: DataFrame,
    features: list[str],
) -> Column:
    """Fit a model and return its linear predictor as a column expression, so scoring needs no feature vectors."""
    model = estimator.fit(
        train_df.select("label", array_to_vector(array(*features)).alias("features"))
    )
    terms = [
        float(weight) * col(name)
        for name, weight in zip(features, model.coefficients.toArray())
    ]
    return sum(terms, lit(model.intercept))
