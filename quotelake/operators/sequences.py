"""Skew-resistant ordered window functions.

``Window.partitionBy(key)`` sorts all rows for a key in one task. ``SlicedWindow`` range partitions hot keys into slices
of roughly equal size, evaluates the window within each slice, and combines the result with one summary row per slice.
The output matches a regular window regardless of where the slice boundaries fall.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    get,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from quotelake.functions.columns import ColumnOrName, as_column
from quotelake.operators.joins import lookup_join
from quotelake.operators.layout import SAMPLES_PER_SLICE, sample_for_slices

_SLICE_COLUMN = "_slice"
_IS_BOUNDARY_COLUMN = "_is_cut"


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed into three steps so that it can be evaluated per slice."""

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    """Applies the window function, first over the rows of a slice and then over the key's slice summaries."""
    summarize: Callable[[Column, Column], Column]
    """Aggregates the values of a slice, given their sort keys, into a single summary value."""
    combine: Callable[[Column, Column], Column]
    """Combines the result from a row's own slice with the result from the other slices."""


def previous(*columns: ColumnOrName) -> SlicedWindowFunction:
    """Build a ``lag`` over a struct of ``columns``; null for the first row of each key."""
    return SlicedWindowFunction(
        struct(*columns), lambda value, spec: lag(value).over(spec), max_by, coalesce
    )


def following(*columns: ColumnOrName) -> SlicedWindowFunction:
    """Build a ``lead`` over a struct of ``columns``; null for the last row of each key."""
    return SlicedWindowFunction(
        struct(*columns), lambda value, spec: lead(value).over(spec), min_by, coalesce
    )


def max_before(column: ColumnOrName) -> SlicedWindowFunction:
    """Build a running maximum that excludes the current row; null for the first row of each key."""
    return _before(column, F.max, greatest)


def sum_before(column: ColumnOrName) -> SlicedWindowFunction:
    """Build a running sum that excludes the current row; 0 for the first row of each key."""
    return _before(
        column,
        F.sum,
        lambda local, offset: coalesce(local, lit(0)) + coalesce(offset, lit(0)),
    )


def _before(
    column: ColumnOrName,
    agg_fn: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> SlicedWindowFunction:
    return SlicedWindowFunction(
        as_column(column),
        lambda value, spec: agg_fn(value).over(
            spec.rowsBetween(Window.unboundedPreceding, -1)
        ),
        lambda value, _sort_key: agg_fn(value),
        combine,
    )


class SlicedWindow:
    """A window over ``keys`` sorted by ``order``, with hot keys split into slices of about ``1 / slices`` of all rows.

    Rows that tie on ``order`` must be exact duplicates. They sort adjacently, so ``previous`` detects them at no extra
    cost. However, they cannot span slices, so if one row has enough duplicates to overflow a slice, duplicates are
    pre-aggregated before the shuffle. In both cases, ``copies`` holds the number of input rows each row represents.

    ``df`` is read several times, so it should be cheap to read.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        slices: int | None = None,
    ):
        self._keys = list(keys)
        self._order = list(order)
        # Collect the boundaries to keep task retries consistent. There is about one per slice, regardless of data size.
        bounds = self._find_cuts(df, slices).toArrow()
        if any(bounds["_coincide"].to_pylist()):
            df = df.groupBy(*df.columns).agg(count("*").alias("copies"))
        else:
            df = df.withColumn("copies", lit(1).cast("long"))
        max_bounds = max(map(len, bounds["_cuts"]), default=0)
        self._is_cut = max_bounds > 0
        if self._is_cut:
            self.rows = self._with_slice(
                df,
                df.sparkSession.createDataFrame(bounds).drop("_coincide"),
                max_bounds,
            )
        else:
            self.rows = df.withColumn(_SLICE_COLUMN, lit(0))

    def annotate(
        self, df: DataFrame | None = None, /, **funcs: SlicedWindowFunction
    ) -> DataFrame:
        """Add one column per window function.

        Applies to all rows by default. Pass a subset of an earlier result as ``df`` to reuse its shuffle.
        """
        df = self.rows if df is None else df
        slice_window = Window.partitionBy(*self._keys, _SLICE_COLUMN).orderBy(
            *self._order
        )
        local_df = df.withColumns(
            {name: fn.over(fn.value, slice_window) for name, fn in funcs.items()}
        )
        if not self._is_cut:
            return local_df.withColumns(
                {name: fn.combine(col(name), lit(None)) for name, fn in funcs.items()}
            )

        sort_key = struct(*self._order)
        key_window = Window.partitionBy(*self._keys).orderBy(_SLICE_COLUMN)
        summaries = (
            df.filter(_IS_BOUNDARY_COLUMN)
            .groupBy(*self._keys, _SLICE_COLUMN)
            .agg(
                *[
                    fn.summarize(fn.value, sort_key).alias(f"_far{name}")
                    for name, fn in funcs.items()
                ]
            )
            .withColumns(
                {
                    f"_far{name}": fn.over(col(f"_far{name}"), key_window)
                    for name, fn in funcs.items()
                }
            )
        )
        # Safe to broadcast: only sliced keys have summaries, so there are at most two per boundary.
        joined = lookup_join(
            local_df,
            broadcast(summaries),
            [*self._keys, _SLICE_COLUMN],
            nulls_match=True,
        )
        results = {
            name: fn.combine(col(name), col(f"_far{name}"))
            for name, fn in funcs.items()
        }
        return joined.withColumns(results).drop(*[f"_far{name}" for name in funcs])

    def _find_cuts(self, df: DataFrame, slices: int | None) -> DataFrame:
        """Compute each key's slice boundaries, one for every ``SAMPLES_PER_SLICE`` sampled rows."""
        sample = sample_for_slices(df, slices).select(
            *self._keys, struct(*self._order).alias("_position")
        )
        ranked = sample.withColumn(
            "_rank",
            row_number().over(Window.partitionBy(*self._keys).orderBy("_position")),
        )
        bounds = sort_array(collect_set("_position"))
        return (
            ranked.filter(col("_rank") % SAMPLES_PER_SLICE == 0)
            .groupBy(*self._keys)
            .agg(bounds.alias("_cuts"), (size(bounds) < count("*")).alias("_coincide"))
        )

    def _with_slice(
        self, df: DataFrame, bounds: DataFrame, max_bounds: int
    ) -> DataFrame:
        """Assign each row a slice index by binary search: the number of its key's boundaries at or before it."""
        df = lookup_join(df, broadcast(bounds), self._keys, nulls_match=True)
        # Filter on this flag, never on the slice index: Spark would inline the search, tripling its size at every step.
        df = df.withColumns(
            {_IS_BOUNDARY_COLUMN: col("_cuts").isNotNull(), _SLICE_COLUMN: lit(0)}
        )
        for power in reversed(range(max_bounds.bit_length())):
            candidate = col(_SLICE_COLUMN) + 2**power
            reached_bound = get("_cuts", candidate - 1) <= struct(*self._order)
            df = df.withColumn(
                _SLICE_COLUMN,
                when(reached_bound, candidate).otherwise(col(_SLICE_COLUMN)),
            )
        return df.drop("_cuts")


def exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, **aggs: Column
) -> DataFrame:
    """Compute the exact ``lower_median`` and ``upper_median``, the row count (``members``) and any ``aggs`` per key.

    Spark's ``median`` buffers all distinct values of a group in one task's memory; this ranks them in slices instead.
    ``value_col`` must not contain nulls. ``df`` is read several times.
    """
    ranked = SlicedWindow(df.select(*keys, value_col), keys, [value_col]).annotate(
        _below=sum_before("copies")
    )
    key_stats = df.groupBy(*keys).agg(
        count("*").alias("members"), *[expr.alias(name) for name, expr in aggs.items()]
    )
    midpoint = col("members") / 2
    return (
        lookup_join(ranked, key_stats, keys, "inner", nulls_match=True)
        .groupBy(*keys, "members", *aggs)
        .agg(
            F.max(when(col("_below") < midpoint, col(value_col))).alias("lower_median"),
            F.max(when(col("_below") <= midpoint, col(value_col))).alias(
                "upper_median"
            ),
        )
    )
