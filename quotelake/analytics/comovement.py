"""Correlation, clustering and similarity search over symbols' daily returns."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, coalesce, col, count, lit, posexplode

from quotelake.analytics.closes import return_vectors
from quotelake.operators.graphs import connected_components
from quotelake.operators.joins import lookup_join
from quotelake.operators.tiles import (
    BLOCK_SIZE,
    cosine_scorer,
    to_dense_matrix,
    link_pairs,
    pearson_scorer,
    score_pairs,
)
from quotelake.scratch import materialize, materialize_with_metrics

MIN_SHARED_DAYS = 60
_MIN_HYPERPLANES = 6


def peer_correlations(
    history: DataFrame,
    watchlist: DataFrame,
    least: float = -1.0,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Compute the Pearson correlation of daily returns for peers with at least ``MIN_SHARED_DAYS`` days in common.

    The output is quadratic in peer group size. Pairs with a correlation below ``least`` are dropped.
    """
    pairs = score_pairs(
        _build_peer_vectors(history, watchlist),
        ["peer_group_id"],
        pearson_scorer(MIN_SHARED_DAYS, least),
        block_size,
    )
    return pairs.withColumnRenamed("score", "correlation")


def correlation_clusters(
    history: DataFrame,
    watchlist: DataFrame,
    least: float = 0.7,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Cluster the watchlist into connected components of strongly correlated peers, labeled by the smallest symbol."""
    edges = link_pairs(
        _build_peer_vectors(history, watchlist),
        ["peer_group_id"],
        pearson_scorer(MIN_SHARED_DAYS, least),
        block_size,
    )
    components = connected_components(edges).toDF("symbol", "root")
    members = watchlist.join(components, "symbol", "left").select(
        "symbol", coalesce("root", "symbol").alias("cluster_symbol")
    )
    non_root_counts = components.groupBy(col("root").alias("cluster_symbol")).count()
    size = coalesce("count", lit(0)) + 1
    return lookup_join(members, non_root_counts, ["cluster_symbol"]).select(
        "symbol", "cluster_symbol", size.alias("cluster_size")
    )


def find_similar_symbols(
    history: DataFrame,
    least: float = 0.95,
    recall: float = 0.995,
    bucket_size: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Find symbol pairs across the market whose return vectors have a cosine ``similarity`` of ``least`` or higher.

    Uses random-hyperplane locality-sensitive hashing (LSH; Charikar, 2002) with multiple hash tables, comparing vectors
    only within a bucket. Reported similarities are exact, and a pair exactly at the threshold is found with
    probability ``recall``. Hashing is used at every input size; larger inputs use more hyperplanes so that buckets hold
    at most ``bucket_size`` symbols on average.
    """
    active_vectors = return_vectors(history).filter(
        F.size(array_remove("returns", 0.0)) >= MIN_SHARED_DAYS
    )
    vectors, metrics = materialize_with_metrics(
        active_vectors, "vectors", symbols=count("*")
    )
    num_planes = max((metrics["symbols"] // bucket_size).bit_length(), _MIN_HYPERPLANES)
    collision_prob = (1 - math.acos(least) / math.pi) ** num_planes
    num_tables = (
        1
        if collision_prob == 1
        else math.ceil(math.log(1 - recall) / math.log(1 - collision_prob))
    )

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Seed the weights per day so all tasks generate the same hyperplanes without sharing a matrix.
            days = np.unique(batch["days"].flatten().to_numpy())
            samples = [
                np.random.default_rng([seed, int(day) + 2**31]).standard_normal(
                    num_tables * num_planes
                )
                for day in days
            ]
            weights = np.reshape(samples, (len(days), num_tables * num_planes))
            sign_bits = (
                np.nan_to_num(to_dense_matrix(batch["days"], batch["returns"], days))
                @ weights
                > 0
            )
            buckets = sign_bits.reshape(
                len(batch), num_tables, num_planes
            ) @ 2 ** np.arange(num_planes)
            yield batch.append_column(
                "buckets", pa.array(list(buckets), pa.list_(pa.int64()))
            )

    hashed = materialize(
        vectors.mapInArrow(
            assign_buckets, f"{vectors.schema.toDDL()}, buckets array<bigint>"
        ),
        "hashed",
    )
    bucketed = hashed.select(
        *vectors.columns, posexplode("buckets").alias("hash_table", "bucket")
    )
    pairs = score_pairs(bucketed, ["hash_table", "bucket"], cosine_scorer(least))
    return pairs.groupBy("symbol_a", "symbol_b").agg(F.max("score").alias("similarity"))


def _build_peer_vectors(history: DataFrame, watchlist: DataFrame) -> DataFrame:
    peers = watchlist.filter(col("peer_group_id").isNotNull()).select(
        "symbol", "peer_group_id"
    )
    return materialize(
        return_vectors(lookup_join(history, peers, ["symbol"], "left_semi")).join(
            peers, "symbol"
        ),
        "vectors",
    )
