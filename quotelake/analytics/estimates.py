"""Approximate quantiles and distinct counts, using sketches that are built per task and are cheap to merge."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    sequence,
    when,
    xxhash64,
)

from quotelake.analytics.closes import closes_with_returns
from quotelake.functions.times import to_local_date, seconds_between
from quotelake.operators.changes import filter_upserts
from quotelake.schemas import CHANGE_ID, COMMIT_TIMESTAMP

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# 2 ** 14 HyperLogLog registers give a standard error of 0.8 percent.
_HLL_BITS = 14


def return_quantiles(
    history: DataFrame,
    watchlist: DataFrame,
    percentiles: Sequence[int] = (1, 5, 50, 95, 99),
) -> DataFrame:
    """Estimate percentiles of unclipped daily returns per sector."""
    returns = closes_with_returns(history).filter(col("daily_return").isNotNull())
    sector_returns = returns.join(watchlist.filter(col("sector").isNotNull()), "symbol")
    return _approx_quantiles(
        sector_returns, "sector", "daily_return", percentiles, "return_count"
    )


def quote_latency(
    changes: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate latency percentiles per commit date, in seconds from a quote's market time to its commit."""
    upserts = filter_upserts(changes).filter(col("quoted_at").isNotNull())
    latencies = (
        upserts.select(CHANGE_ID, "quoted_at", COMMIT_TIMESTAMP)
        .distinct()
        .select(
            to_local_date(COMMIT_TIMESTAMP).alias("commit_date"),
            seconds_between("quoted_at", COMMIT_TIMESTAMP)
            .cast("double")
            .alias("latency_seconds"),
        )
    )
    return _approx_quantiles(
        latencies, "commit_date", "latency_seconds", percentiles, "quote_count"
    )


def active_symbols(
    changes: DataFrame, windows: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate the number of distinct symbols and quotes upserted in each trailing window, per commit date.

    The change feed is scanned once to build two HyperLogLog sketches per day, which are then merged for each window.
    """
    quote_hash = when(col("quoted_at").isNotNull(), xxhash64("symbol", "quoted_at"))
    daily_sketches = (
        filter_upserts(changes)
        .groupBy(to_local_date(COMMIT_TIMESTAMP).alias("day"))
        .agg(
            hll_sketch_agg(xxhash64("symbol"), _HLL_BITS).alias("symbols"),
            hll_sketch_agg(quote_hash, _HLL_BITS).alias("distinct_quotes"),
        )
    )
    exploded = daily_sketches.withColumn(
        "window_days", explode(lit(list(windows)))
    ).withColumn("age", explode(sequence(lit(0), col("window_days") - 1)))
    estimates = exploded.groupBy(
        date_add("day", "age").alias("commit_date"), "window_days"
    ).agg(
        *[
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in ("symbols", "distinct_quotes")
        ],
        (F.min("age") == 0).alias("has_writes"),
    )
    return estimates.filter("has_writes").drop("has_writes")


def _approx_quantiles(
    df: DataFrame,
    group_col: str,
    value_col: str,
    percentiles: Sequence[int],
    count_col: str,
) -> DataFrame:
    estimates = percentile_approx(
        value_col, [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    grouped = df.groupBy(group_col).agg(
        count("*").alias(count_col),
        map_from_arrays(lit(list(percentiles)), estimates).alias("estimates"),
    )
    exploded = grouped.select(
        group_col, count_col, explode("estimates").alias("percentile", value_col)
    )
    return exploded.select(group_col, "percentile", count_col, value_col)
