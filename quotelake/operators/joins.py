"""Joins for large inputs with skewed join keys."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    last,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from quotelake.operators.layout import (
    SAMPLES_PER_SLICE,
    fits_broadcast,
    repartition_by_keys,
    sample_for_slices,
)


def has_non_null_key(keys: Sequence[str]) -> Column:
    """Return a predicate that is true when all key columns are non-null."""
    return reduce(operator.and_, [col(key).isNotNull() for key in keys])


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Equi-join a possibly skewed ``df`` to ``lookup_df``. Supports inner, left, left_semi and left_anti joins.

    Spark broadcasts ``lookup_df`` if its measured size is small. Otherwise adaptive query execution (AQE) splits the
    skewed partitions of ``df``, but only if both sides come directly from a shuffle, which is not true of a side
    aggregated on the join keys. Comparing with ``<=>`` forces a new shuffle on both sides, so AQE can always split.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    right = (
        lookup_df if nulls_match else lookup_df.filter(has_non_null_key(keys))
    ).withColumnsRenamed(key_aliases)
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return df.join(right, conditions, how).drop(*key_aliases.values())


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
    like: DataFrame | None = None,
) -> DataFrame:
    """Run ``lookup_join`` with salted hot keys, for raw data that may contain heavily duplicated rows.

    AQE misses this skew because it measures bytes, and duplicates compress to almost nothing. Unless ``lookup_df`` is
    small enough to broadcast, hot keys are therefore detected by row count and salted across several partitions, with
    their lookup rows replicated for each salt. Detection scans the keys of ``df`` twice; pass ``like`` to scan a
    cheaper DataFrame with the same key distribution instead.
    """
    if fits_broadcast(lookup_df):
        return lookup_join(df, lookup_df, keys, how, nulls_match)
    counts = (
        sample_for_slices((df if like is None else like).select(*keys))
        .groupBy(*keys)
        .count()
    )
    salt_counts = counts.select(
        *keys, ceil(col("count") / SAMPLES_PER_SLICE).alias("_ways")
    )
    # Safe to collect: there are fewer hot keys than slices, regardless of the data size.
    hot_keys = salt_counts.filter(col("_ways") > 1).toArrow()
    if not hot_keys.num_rows:
        return lookup_join(df, lookup_df, keys, how, nulls_match)

    hot_keys_df = broadcast(df.sparkSession.createDataFrame(hot_keys))
    num_salts = coalesce("_ways", lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            lookup_join(side, hot_keys_df, keys, nulls_match=True)
            .withColumn("_salt", salt)
            .drop("_ways")
        )

    salted = add_salt(df, spark_partition_id() % num_salts)
    replicated = add_salt(lookup_df, explode(sequence(lit(0), num_salts - 1)))
    return lookup_join(salted, replicated, [*keys, "_salt"], how, nulls_match).drop(
        "_salt"
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str], threshold: int) -> DataFrame:
    """Return keys with more than ``threshold`` rows and their ``count``, with a broadcast hint since there are few."""
    return broadcast(df.groupBy(*keys).count().filter(col("count") > threshold))


def repartitioned_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    num_partitions: int,
    lot_size: int,
) -> DataFrame:
    """Run a left lookup join whose shuffle also spreads ``df`` over ``num_partitions`` for expensive downstream work.

    Rows with the same key are co-located, except that keys with more than ``lot_size`` rows are salted into groups of
    about that size.
    """
    salt_counts = find_hot_keys(df, keys, lot_size).select(
        *keys, ceil(col("count") / lot_size).alias("_lots")
    )
    num_salts = coalesce("_lots", lit(1))
    join_keys = [*keys, "_lot"]

    def salt_and_repartition(side: DataFrame, salt: Column) -> DataFrame:
        with_salt = lookup_join(side, salt_counts, keys, nulls_match=True).withColumn(
            "_lot", salt
        )
        return with_salt.drop("_lots").repartition(num_partitions, *join_keys)

    salted = salt_and_repartition(df, monotonically_increasing_id() % num_salts)
    replicated = salt_and_repartition(
        lookup_df, explode(sequence(lit(0), num_salts - 1))
    )
    return salted.join(replicated.hint("shuffle_hash"), join_keys, "left").drop("_lot")


def block_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], block_size: int
) -> DataFrame:
    """Inner-join on keys that may be skewed on both sides. Both inputs are scanned twice.

    AQE detects skew by input size, so it leaves all output pairs for such a key to one task. This join instead hashes
    the key's rows into blocks of about ``block_size`` and joins each pair of blocks independently.
    """
    counts = left.select(*keys).union(right.select(*keys)).groupBy(*keys).count()
    hot_keys = counts.select(
        *keys, ceil(col("count") / (2 * block_size)).alias("_blocks")
    ).filter("_blocks > 1")
    num_blocks = coalesce("_blocks", lit(1))
    join_keys = [*keys, "_left", "_right"]

    def assign_blocks(
        side: DataFrame, block_col: str, other_block_col: str
    ) -> DataFrame:
        with_block = lookup_join(side, hot_keys, keys).withColumn(
            block_col, pmod(xxhash64(*side.columns), num_blocks)
        )
        return repartition_by_keys(
            with_block.withColumn(
                other_block_col, explode(sequence(lit(0), num_blocks - 1))
            ),
            *join_keys,
        )

    return (
        assign_blocks(left, "_left", "_right")
        .join(assign_blocks(right, "_right", "_left"), join_keys)
        .drop("_left", "_right", "_blocks")
    )


def as_of(
    probes: DataFrame,
    series: DataFrame,
    keys: Sequence[str],
    on: str,
    strict: bool = False,
) -> DataFrame:
    """As-of join each row of ``probes`` to the latest ``series`` row with the same key at or before ``on``.

    With ``strict``, only earlier rows match. The inputs are merged in one sorted pass per key, avoiding a range join.
    Both must have at most one row per key and day, so the number of days bounds each window partition. For
    finer-grained data, reduce to daily rows first and join the result back with ``lookup_join``.
    """
    value_cols = [name for name in series.columns if name not in (*keys, on)]
    timeline = probes.unionByName(
        series.select(*keys, on, struct(*value_cols).alias("_value")),
        allowMissingColumns=True,
    )
    is_probe = col("_value").isNull()
    window = (
        Window.partitionBy(*keys)
        .orderBy(on, is_probe.desc() if strict else is_probe.asc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    forward_filled = timeline.withColumn(
        "_found", last("_value", ignorenulls=True).over(window)
    )
    return forward_filled.filter(is_probe).select(*probes.columns, "_found.*")
