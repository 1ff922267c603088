"""Tests that sliced windows match standard Spark windows while keeping slice sizes bounded."""

import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lag,
    lead,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from quotelake.operators.joins import as_of
from quotelake.operators.sequences import (
    SlicedWindow,
    following,
    max_before,
    exact_medians,
    previous,
    sum_before,
)
from tests.support import create_df, sort_rows, collect_sorted_rows


def create_skewed_df(spark, num_rows):
    """Create a DataFrame with a third of its rows on one hot key, a sixth on null, and the rest across many keys."""
    row_id = col("id")
    key = when(row_id % 3 == 0, "hot").when(
        row_id % 6 != 1, (row_id % 997).cast("string")
    )
    value = when(row_id % 7 != 0, pmod(xxhash64("id"), 1000))
    return spark.range(num_rows).select(
        key.alias("key"), (row_id % 5).alias("moment"), "id", value.alias("value")
    )


@pytest.mark.parametrize("size, slices", [(3000, 1), (3000, 20), (200_000, 6000)])
def test_sliced_window_matches_standard_window(spark, size, slices):
    df = create_skewed_df(spark, size)
    window_exprs = {
        func.__name__: func("value")
        for func in (previous, following, max_before, sum_before)
    }
    actual_df = (
        SlicedWindow(df, ["key"], ["moment", "id"], slices)
        .annotate(**window_exprs)
        .select("id", *window_exprs)
    )

    window = Window.partitionBy("key").orderBy("moment", "id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = df.select(
        "id",
        lag(struct("value")).over(window),
        lead(struct("value")).over(window),
        F.max("value").over(preceding_window),
        coalesce(F.sum("value").over(preceding_window), lit(0)),
    )
    assert actual_df.count() == size
    assert actual_df.exceptAll(expected_df).isEmpty()


def test_slice_sizes_are_bounded_on_skewed_data(spark):
    sliced_window = SlicedWindow(
        create_skewed_df(spark, 120_000), ["key"], ["moment", "id"], slices=60
    )
    max_slice_size = (
        sliced_window.rows.groupBy("key", "_slice")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_slice_size < 2 * 120_000 / 60


def test_duplicate_rows_are_aggregated_before_windowing(spark):
    df = spark.range(9000).select(
        lit("hot").alias("key"), greatest("id", lit(3000)).alias("position")
    )
    ranked_df = SlicedWindow(df, ["key"], ["position"]).annotate(
        before=sum_before("copies")
    )
    first_positions_df = ranked_df.filter("position <= 3001").select(
        "position", "copies", "before"
    )
    assert collect_sorted_rows(first_positions_df) == [(3000, 3001, 0), (3001, 1, 3001)]


@pytest.mark.parametrize("distinct_values", [3, 500])
def test_medians_are_exact(spark, distinct_values):
    rng = random.Random(0)
    group_sizes = {"hot": 3000, None: 1001, "one": 1, "two": 2, "four": 4}
    groups = {
        key: [rng.randrange(distinct_values) for _ in range(size)]
        for key, size in group_sizes.items()
    }
    df = create_df(
        spark,
        "key string, value int",
        [(key, value) for key, group in groups.items() for value in group],
    )
    expected = [
        (key, len(group), statistics.median_low(group), statistics.median_high(group))
        for key, group in groups.items()
    ]
    assert collect_sorted_rows(exact_medians(df, ["key"], "value")) == sort_rows(
        expected
    )


@pytest.mark.parametrize(
    "strict, found",
    [(False, [None, 20, 20, None, None]), (True, [None, None, 20, None, None])],
)
def test_as_of_join_matches_latest_row_even_when_value_is_null(spark, strict, found):
    left_df = create_df(
        spark, "key string, day int", [("A", 1), ("A", 2), ("A", 3), ("A", 9), ("B", 9)]
    )
    right_df = create_df(
        spark,
        "key string, day int, value int",
        [("A", 2, 20), ("A", 5, None), ("C", 1, 10)],
    )
    assert [
        value
        for _key, _day, value in collect_sorted_rows(
            as_of(left_df, right_df, ["key"], "day", strict)
        )
    ] == found
