"""Tests comparing trained models with simple baselines on a holdout period."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofmonth, when

from quotelake.models import factors, forecasts
from quotelake.queries import layers, models
from quotelake.queries.common_sql import CLIPPED_RETURNS, RETURNS
from quotelake.queries.dates import TRAINING_CUTOFF
from tests.support import (
    HISTORY_SCHEMA,
    assert_tables_equal,
    connect_duckdb,
    day,
    create_df,
)

KEYS = ["symbol", "trade_date"]

DIRECTION_EXAMPLES_SQL = f"""
SELECT symbol, trade_date, lead(price) OVER (PARTITION BY symbol ORDER BY trade_date) > price AS went_up, daily_return
FROM {RETURNS} WHERE daily_return IS NOT NULL QUALIFY went_up IS NOT NULL AND trade_date >= '{TRAINING_CUTOFF}'"""

VOLATILITY_EXAMPLES_SQL = f"""
SELECT symbol, trade_date, sqrt(avg(r * r) OVER (own ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING)) AS realised,
    sqrt(avg(r * r) OVER (own ROWS 4 PRECEDING)) AS baseline
FROM {CLIPPED_RETURNS} WINDOW own AS (PARTITION BY symbol ORDER BY trade_date)
QUALIFY count(*) OVER (own ROWS BETWEEN 4 PRECEDING AND 5 FOLLOWING) = 10 AND trade_date >= '{TRAINING_CUTOFF}'"""

PROFILES_SQL = f"""
SELECT symbol, count(*) AS return_days, avg(r) AS mean_return, stddev_samp(r) AS volatility
FROM {CLIPPED_RETURNS} GROUP BY symbol HAVING count(*) >= 30"""


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def test_direction_model_is_calibrated_with_auc_comparable_to_momentum(spark, data_dir):
    predictions = models.next_close_direction(spark, data_dir).toArrow()
    examples = connect_duckdb(data_dir).sql(DIRECTION_EXAMPLES_SQL).to_arrow_table()
    assert_tables_equal(
        predictions.drop_columns("probability"), examples.drop_columns("daily_return")
    )
    pdf = predictions.to_pandas().merge(examples.to_pandas())
    assert pdf.probability.between(0, 1).all()
    assert (
        area_under_roc(pdf.probability, pdf.went_up)
        >= area_under_roc(pdf.daily_return, pdf.went_up) - 0.03
    )
    assert ((pdf.probability - pdf.went_up) ** 2).mean() <= 0.255


def test_volatility_forecast_beats_trailing_week_baseline(spark, data_dir):
    predictions = models.volatility_forecast(spark, data_dir).toArrow()
    assert_tables_equal(
        predictions.drop_columns("forecast"),
        connect_duckdb(data_dir).sql(VOLATILITY_EXAMPLES_SQL).to_arrow_table(),
    )
    pdf = predictions.to_pandas()
    assert pdf.forecast.between(0, 0.2).all()
    assert ((pdf.forecast - pdf.realised) ** 2).mean() < (
        (pdf.baseline - pdf.realised) ** 2
    ).mean()


@pytest.mark.parametrize("seed", range(5))
def test_volatility_forecast_beats_baseline_under_volatility_clustering(spark, seed):
    rng = np.random.default_rng(seed)
    dates = pd.date_range("2024-03-01", "2024-10-31").date
    log_volatility = (
        pd.DataFrame(rng.normal(0, 3, (len(dates), 20)))
        .ewm(halflife=15)
        .mean()
        .to_numpy()
    )
    prices = np.exp(
        np.cumsum(rng.normal(0, 0.015 * np.exp(log_volatility.clip(-2, 2))), axis=0)
    )
    history_df = create_df(
        spark,
        HISTORY_SCHEMA,
        [
            (f"S{symbol_idx}", dates[date_idx], price)
            for (date_idx, symbol_idx), price in np.ndenumerate(prices)
        ],
    )
    pdf = (
        forecasts.forecast_volatility(history_df, TRAINING_CUTOFF).toArrow().to_pandas()
    )
    assert ((pdf.forecast - pdf.realised) ** 2).mean() < 0.9 * (
        (pdf.baseline - pdf.realised) ** 2
    ).mean()


@pytest.mark.parametrize(
    "model", [forecasts.predict_direction, forecasts.forecast_volatility]
)
def test_predictions_have_no_lookahead_bias(spark, odd_dir, model):
    history_df = layers.silver_history(spark, odd_dir)
    is_future = col("trade_date") > day("2024-08-02")
    perturbed_df = history_df.withColumn(
        "price", when(is_future, dayofmonth("trade_date")).otherwise(col("price"))
    )
    scores_df, perturbed_scores_df = (
        model(df, TRAINING_CUTOFF).where(~is_future)
        for df in (history_df, perturbed_df)
    )
    score_columns = [*KEYS, scores_df.columns[-1]]
    assert not scores_df.isEmpty()
    assert_tables_equal(
        scores_df.select(score_columns).toArrow(),
        perturbed_scores_df.select(score_columns).toArrow(),
    )


@pytest.mark.parametrize(
    "model", [forecasts.predict_direction, forecasts.forecast_volatility]
)
def test_rejects_empty_training_period(spark, odd_dir, model):
    with pytest.raises(ValueError, match="none to train on"):
        model(layers.silver_history(spark, odd_dir), day("1960-01-01"))


def test_forecasts_fit_small_training_set(spark):
    dates = pd.date_range("2024-07-18", "2024-08-10").date
    history_df = create_df(
        spark, HISTORY_SCHEMA, [("A", date, 1.01**i) for i, date in enumerate(dates)]
    )
    assert (
        forecasts.predict_direction(history_df, TRAINING_CUTOFF)
        .agg(F.min("probability"))
        .first()[0]
        > 0.9
    )
    assert forecasts.forecast_volatility(
        history_df, TRAINING_CUTOFF
    ).first().forecast == pytest.approx(0.01)


def test_segments_converge_with_inertia_no_worse_than_volatility_bands(spark, data_dir):
    segments = models.symbol_segments(spark, data_dir).toArrow()
    assert_tables_equal(
        segments.drop_columns("segment"),
        connect_duckdb(data_dir).sql(PROFILES_SQL).to_arrow_table(),
    )
    pdf = segments.to_pandas().sort_values(["volatility", "symbol"])
    features = pdf[["return_days", "mean_return", "volatility"]].to_numpy(float)
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[pdf.segment == segment].mean(axis=0) for segment in range(1, 6)]
    )
    sq_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(features)), pdf.segment - 1]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert assigned_sq_distances.sum() <= sum(
        ((band - band.mean(axis=0)) ** 2).sum() for band in np.array_split(features, 5)
    )


@pytest.mark.parametrize("width, share", [(384, 1 - 1e-9), (12, 0.995)])
def test_factors_are_orthonormal_ordered_and_near_svd_optimum(
    spark, data_dir, width, share
):
    factors_pdf = (
        factors.compute_return_factors(
            layers.silver_history(spark, data_dir), width=width
        )
        .toArrow()
        .to_pandas()
    )
    weights = factors_pdf.pivot(
        index="trade_date", columns="factor_no", values="weight"
    )
    returns_pdf = (
        connect_duckdb(data_dir)
        .sql(f"FROM {CLIPPED_RETURNS}")
        .to_arrow_table()
        .to_pandas()
    )
    returns_matrix = returns_pdf.pivot(
        index="symbol", columns="trade_date", values="r"
    ).fillna(0)
    explained_sum_squares = ((returns_matrix @ weights) ** 2).sum()
    assert np.allclose(weights.T @ weights, np.eye(3), atol=1e-9)
    assert explained_sum_squares.is_monotonic_decreasing
    assert (
        explained_sum_squares.sum()
        >= share * (np.linalg.svd(returns_matrix, compute_uv=False)[:3] ** 2).sum()
    )


def test_models_handle_single_symbol_with_constant_price(spark):
    dates = pd.date_range("2024-01-01", "2024-09-01").date
    history_df = create_df(spark, HISTORY_SCHEMA, [("A", date, 5.0) for date in dates])
    assert (
        forecasts.predict_direction(history_df, TRAINING_CUTOFF)
        .agg(F.max("probability"))
        .first()[0]
        < 0.5
    )
    assert (
        forecasts.forecast_volatility(history_df, TRAINING_CUTOFF)
        .agg(F.max("forecast"))
        .first()[0]
        == 0
    )
    assert factors.compute_return_factors(history_df).count() == 3 * (len(dates) - 1)
