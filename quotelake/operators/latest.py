"""Deduplicate a DataFrame to one row per key.

These operators use aggregates rather than ranking windows to benefit from map-side partial aggregation: even a hot key
that holds a third of a table shuffles only one row per task. Ties are broken by the remaining columns, so results are
deterministic across task retries.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, least, lit, sequence, struct

from quotelake.functions.columns import ColumnOrName
from quotelake.operators.joins import salted_lookup_join
from quotelake.operators.layout import get_shuffle_parallelism
from quotelake.scratch import materialize

_COPIES_PER_CHUNK = 100_000


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], **aggs: Column
) -> DataFrame:
    """Return the last full row per key by ``order``, plus any extra aggregates in ``aggs``. Nulls sort first."""
    return _select_one_per_key(df, keys, order, F.max, aggs)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], **aggs: Column
) -> DataFrame:
    """Return the first full row per key by ``order``, plus any extra aggregates in ``aggs``. Nulls sort first."""
    return _select_one_per_key(df, keys, order, F.min, aggs)


def split_latest(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the latest row per key and all other rows, including exact duplicates of the latest.

    Duplicate keys are detected by shuffling only the key columns, so a table with few duplicates shuffles little data.
    """
    dup_keys = materialize(
        df.groupBy(*keys).agg(count("*").alias("_rows")).filter(col("_rows") > 1),
        "repeated-keys",
    )
    joined = salted_lookup_join(df, dup_keys, keys, nulls_match=True)
    unique = joined.filter(col("_rows").isNull()).drop("_rows")
    duplicates = joined.filter(col("_rows").isNotNull())
    row_counts = materialize(
        duplicates.groupBy(*df.columns).agg(count("*").alias("_copies")),
        "repeated-rows",
    )
    latest = latest_per_key(row_counts.drop("_copies"), keys, order)
    remaining = row_counts.union(latest.withColumn("_copies", lit(-1))).groupBy(
        *df.columns
    )
    return unique.union(latest), _explode_copies(
        remaining.agg(F.sum("_copies").alias("_copies"))
    )


def _explode_copies(row_counts: DataFrame) -> DataFrame:
    """Repeat each row ``_copies`` times, exploding in chunks so that a large count is spread across tasks."""
    offsets = sequence(lit(0), col("_copies") - 1, lit(_COPIES_PER_CHUNK))
    chunks = row_counts.filter(col("_copies") > 0).withColumn(
        "_start", explode(offsets)
    )
    copy_indices = sequence(
        lit(1), least(col("_copies") - col("_start"), lit(_COPIES_PER_CHUNK))
    )
    exploded = chunks.repartition(get_shuffle_parallelism(row_counts)).withColumn(
        "_copy", explode(copy_indices)
    )
    return exploded.drop("_copies", "_start", "_copy")


def _select_one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    agg_fn: Callable[[Column], Column],
    aggs: dict[str, Column],
) -> DataFrame:
    order_names = [item for item in order if isinstance(item, str)]
    row = struct(
        *order, *[name for name in df.columns if name not in (*keys, *order_names)]
    )
    deduped = df.groupBy(*keys).agg(
        agg_fn(row).alias("_picked"), *[expr.alias(name) for name, expr in aggs.items()]
    )
    columns = [
        name if name in keys else col("_picked")[name].alias(name)
        for name in df.columns
    ]
    return deduped.select(*columns, *aggs)
