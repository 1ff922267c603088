"""Clustering of symbols by their return statistics."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    lit,
    stddev_pop,
    stddev_samp,
    struct,
    when,
)

from quotelake.analytics.closes import clipped_returns
from quotelake.functions.columns import has_multiple_values
from quotelake.scratch import materialize

_FEATURES = ("return_days", "mean_return", "volatility")


def segment_symbols(
    history: DataFrame, num_segments: int = 5, min_days: int = 30, seed: int = 0
) -> DataFrame:
    """Assign each symbol a 1-based ``segment`` using k-means on its standardised return count, mean and volatility."""
    profiles = (
        clipped_returns(history)
        .groupBy("symbol")
        .agg(
            count("*").alias("return_days"),
            avg("daily_return").alias("mean_return"),
            stddev_samp("daily_return").alias("volatility"),
        )
    )
    profiles = materialize(profiles.filter(col("return_days") >= min_days), "profiles")
    moments = profiles.agg(
        *[
            struct(avg(name), when(has_multiple_values(name), stddev_pop(name)))
            for name in _FEATURES
        ]
    )
    scaled = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(_FEATURES, moments.first())
        if stddev
    ]
    if not scaled:
        return profiles.withColumn("segment", lit(1))
    features_df = profiles.withColumn("features", array_to_vector(array(*scaled)))
    model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=1e-2).fit(features_df)
    return model.transform(features_df).select(
        *profiles.columns, (col("prediction") + 1).alias("segment")
    )
