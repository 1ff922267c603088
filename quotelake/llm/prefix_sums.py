"""Distributed prefix sums over a global sort order.

Rows are partitioned into cells, each a range of the sort key within a group. A cell's offset is the total of the
preceding cells in its group, and is added to a running sum computed by a window over that cell. Cell assignment depends
only on a row's own values, so it is deterministic across task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    from_json,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType

from quotelake.operators.layout import (
    SAMPLES_PER_SLICE,
    sample_for_slices,
    get_shuffle_parallelism,
)

_RANGES_PER_TASK = 8


def get_num_ranges(df: DataFrame) -> int:
    """Return the number of key ranges per group, large enough to balance the load across shuffle tasks."""
    return _RANGES_PER_TASK * get_shuffle_parallelism(df)


def key_range_id(df: DataFrame) -> Column:
    """Return the id of the range containing the ``key`` column, using ranges with roughly equal row counts in ``df``.

    As in any range partitioning, the bounds are randomly sampled. They affect load balancing but never the results.
    """
    sampled_keys = sort_array(collect_list("key"))
    split_keys = F.filter(
        sampled_keys, lambda _key, index: index % SAMPLES_PER_SLICE == 0
    )
    bounds_json, n_bounds = (
        sample_for_slices(df.select("key"), get_num_ranges(df))
        .agg(to_json(split_keys), size(split_keys))
        .first()
    )
    bounds = sort_array(
        from_json(lit(bounds_json), ArrayType(df.schema["key"].dataType))
    )

    def binary_search_step(index: Column, step: Column) -> Column:
        return when(
            try_element_at(bounds, index + step) <= col("key"), index + step
        ).otherwise(index)

    step_sizes = [1 << bit for bit in range(n_bounds.bit_length(), -1, -1)]
    return aggregate(lit(step_sizes), lit(0), binary_search_step)


def cell(range_id: Column, group: Column | None = None) -> Column:
    """Build the struct for the ``cell`` column. Prefix sums restart in each ``group``, and null is a separate group."""
    return struct(
        (lit(0) if group is None else group).alias("group"), range_id.alias("range")
    )


def cell_offsets(df: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Return an ``offset`` struct per ``cell``, summing each of ``value_cols`` over the group's preceding cells."""
    totals = df.groupBy("cell").agg(*[F.sum(name).alias(name) for name in value_cols])
    window = (
        Window.partitionBy("cell.group")
        .orderBy("cell.range")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset_cols = [
        (F.sum(name).over(window) - col(name)).alias(name) for name in value_cols
    ]
    return totals.select("cell", struct(*offset_cols).alias("offset"))


def with_prefix_sums(df: DataFrame, offsets: DataFrame) -> DataFrame:
    """Add ``<column>_before``, the group's exclusive prefix sum by ``key``, for each column summed in ``cell_offsets``.

    Ties on the key are ordered arbitrarily. Any extra columns in ``offsets`` are included in the output.
    """
    value_cols = offsets.schema["offset"].dataType.names
    # Cast up front: an implicit cast in the join would hide the existing partitioning by cell and add a second shuffle.
    df = df.withColumn("cell", col("cell").cast(offsets.schema["cell"].dataType))
    window = (
        Window.partitionBy("cell")
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums = df.withColumns(
        {f"{name}_before": F.sum(name).over(window) - col(name) for name in value_cols}
    )
    global_sum_cols = {
        f"{name}_before": col(f"{name}_before") + col("offset")[name]
        for name in value_cols
    }
    return local_sums.join(offsets, "cell").withColumns(global_sum_cols).drop("offset")
