"""Log-linear price trends per symbol."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    datediff,
    exp,
    lit,
    log,
    regr_intercept,
    regr_slope,
    try_divide,
    var_pop,
    when,
)

from quotelake.analytics.closes import closes
from quotelake.functions.columns import has_multiple_values


def fit_trends(
    history: DataFrame,
    as_of: date,
    lookback_days: int = 90,
    horizon: int = 7,
    min_closes: int = 10,
) -> DataFrame:
    """Fit a least-squares line to each symbol's log closes and extrapolate it ``horizon`` days past ``as_of``."""
    recent_closes = closes(
        history.filter(
            col("trade_date").between(as_of - timedelta(lookback_days), as_of)
        )
    )
    points = recent_closes.select(
        "symbol", log("price").alias("y"), datediff("trade_date", lit(as_of)).alias("t")
    )
    slope = regr_slope("y", "t")
    intercept = regr_intercept("y", "t")
    r_squared = try_divide(slope * covar_pop("y", "t"), var_pop("y"))
    trends = points.groupBy("symbol").agg(
        count("*").alias("fit_days"),
        exp(slope).alias("daily_factor"),
        exp(intercept).alias("trend_price"),
        exp(intercept + horizon * slope).alias(f"forecast_{horizon}d"),
        when(has_multiple_values("y"), r_squared).alias("r_squared"),
    )
    return trends.filter(col("fit_days") >= min_closes)
