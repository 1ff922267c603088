"""Partitioning and parallelism helpers."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, pmod, spark_partition_id

SAMPLES_PER_SLICE = 32
_SLICES_PER_TASK = 4
_TASKS_PER_GROUP = 64
# The shuffle size of stored bars is about three times their size on disk.
_FILE_BYTES_PER_PIECE = 8 * 2**20


def get_shuffle_parallelism(df_or_spark: DataFrame | SparkSession) -> int:
    """Return the target number of tasks for a shuffle."""
    spark = (
        df_or_spark.sparkSession if isinstance(df_or_spark, DataFrame) else df_or_spark
    )
    aqe_num = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(
        int(aqe_num or spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Hash partition by ``keys`` at full parallelism. A window or grouped function on ``keys`` reuses this shuffle.

    Without an explicit partition count, AQE would coalesce by size, leaving too few tasks for compute-heavy work.
    """
    return df.repartition(get_shuffle_parallelism(df), *keys)


def sample_for_slices(df: DataFrame, slices: int | None = None) -> DataFrame:
    """Sample rows to estimate the data distribution, as a range partitioner does. The sample is never part of a result.

    Draws about ``SAMPLES_PER_SLICE`` rows for each of ``slices`` equal ranges, regardless of the input size.
    """
    sample_size = SAMPLES_PER_SLICE * (
        slices or _SLICES_PER_TASK * get_shuffle_parallelism(df)
    )
    return df.sample(min(1.0, sample_size / max(df.count(), 1)), seed=0)


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def estimate_num_tasks(df: DataFrame, bytes_per_task: int) -> int:
    """Estimate the tasks needed to scan the sources of ``df`` at ``bytes_per_task`` each, ignoring unknown sizes."""
    default_size = (
        df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size())]
    return math.ceil(
        sum(size for size in sizes if size < default_size) / bytes_per_task
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition ahead of expensive processing if the input has too few splits to use the available cores.

    A large input is returned unchanged, so this never shuffles more than a few megabytes per core.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if 2 * df.rdd.getNumPartitions() <= num_cores else df
    )


def repartition_for_write(
    df: DataFrame, *folders: str, cut_by: str | None = None
) -> DataFrame:
    """Rebalance for a write partitioned by the ``folders`` columns, targeting Spark's advisory partition size.

    AQE cannot split a single shuffle block, and an entire input split may belong to one table partition. Large splits
    are therefore salted with a hash of the ``cut_by`` column, which keeps equal values together.
    """
    if not folders:
        return df.hint("rebalance")
    # Salt by group of map tasks so that a table partition's rows do not all land in one shuffle partition.
    salt = floor(spark_partition_id() / _TASKS_PER_GROUP)
    if cut_by and (num_buckets := _pieces_per_split(df)) > 1:
        salt = salt * num_buckets + pmod(F.hash(cut_by), num_buckets)
    return df.withColumn("_lot", salt).hint("rebalance", *folders, "_lot").drop("_lot")


def skew_safe_sort(df: DataFrame, *columns: str) -> DataFrame:
    """Sort by ``columns``, breaking ties by input partition ID so that a hot value can span multiple tasks."""
    return (
        df.withColumn("_task", spark_partition_id())
        .orderBy(*columns, "_task")
        .drop("_task")
    )


def _pieces_per_split(df: DataFrame) -> int:
    """A split is one core's share of the files, up to ``spark.sql.files.maxPartitionBytes``."""
    spark = df.sparkSession
    max_split_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    buckets_per_core = estimate_num_tasks(
        df, _FILE_BYTES_PER_PIECE * spark.sparkContext.defaultParallelism
    )
    return min(buckets_per_core, math.ceil(max_split_bytes / _FILE_BYTES_PER_PIECE))
