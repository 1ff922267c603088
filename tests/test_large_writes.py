"""Tests that a large input split whose rows all belong to one table partition is written by multiple tasks."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, concat, date_add, lit, timestamp_add

from quotelake.operators import layout
from quotelake.operators.merge import upsert
from quotelake.plans.refresh import propagate
from quotelake.schemas import BAR_KEYS, BARS_SCHEMA
from quotelake.sources.lake import Lake
from quotelake.sources.sinks import merge_into
from quotelake.sources.tables import Table
from tests.support import day, create_df, settings, collect_sorted_rows

SYMBOLS, DAYS = 2_000, 20
ROWS = SYMBOLS * DAYS


@pytest.fixture
def month(spark, tmp_path):
    """Yield one month of synthetic bars from a single file, with the advisory partition size set far below its size."""
    bars_df = spark.range(ROWS, numPartitions=1).select(
        concat(lit("S"), col("id") % SYMBOLS).alias("symbol"),
        date_add(lit(day("2024-10-01")), (col("id") / SYMBOLS).cast("int")).alias(
            "trade_date"
        ),
        *[lit(2.0).alias(f"{name}_price") for name in ("open", "high", "low", "close")],
        col("id").alias("volume"),
    )
    bars_df.write.parquet(str(tmp_path / "bars"))
    size_conf_keys = (
        "advisoryPartitionSizeInBytes",
        "coalescePartitions.minPartitionSize",
    )
    with settings(spark, {f"spark.sql.adaptive.{key}": "1k" for key in size_conf_keys}):
        yield spark.read.parquet(str(tmp_path / "bars"))


@pytest.fixture
def large_month(month, monkeypatch):
    """Return the `month` bars with the target split size lowered so that writes use many tasks."""
    monkeypatch.setattr(layout, "_FILE_BYTES_PER_PIECE", 16)
    return month


def get_max_rows_per_file(table: Table) -> int:
    """Return the maximum row count across the table's data files.

    A task writes one file per partition directory, so this is the most rows one task wrote to a partition.
    """
    return max(pq.read_metadata(path).num_rows for path in table.read().inputFiles())


def test_large_partition_write_is_split_across_tasks_in_every_layer(
    spark, lake, large_month
):
    quotes_df = create_df(
        spark,
        "symbol string, price double, quoted_at timestamp_ntz",
        [("S1", 3.0, None)],
    )
    lake.table("source", "quotes").replace(quotes_df)
    lake.table("source", "history").replace(large_month)
    propagate(lake, day("2024-10-20"))
    for layer in ("source", "bronze", "silver"):
        assert get_max_rows_per_file(lake.table(layer, "history")) < ROWS / 4
        assert lake.table(layer, "history").read().count() == ROWS
    assert collect_sorted_rows(
        lake.table("bronze", "history").read()
    ) == collect_sorted_rows(large_month)
    assert collect_sorted_rows(lake.table("gold", "variation").read()) == [
        ("S1", 3.0, 50.0, 50.0, 50.0)
    ]


def test_merge_splits_large_partition_rewrite_across_tasks(spark, lake, large_month):
    table = lake.table("source", "history")
    table.replace(large_month)
    updates_df = create_df(
        spark, BARS_SCHEMA, [("S1", day("2024-10-01"), 2.0, 5.0, 2.0, 5.0, 1)]
    )
    merge_into(table, updates_df, BAR_KEYS, upsert)
    assert get_max_rows_per_file(table) < ROWS / 4
    assert collect_sorted_rows(table.read().groupBy("close_price").count()) == [
        (2.0, ROWS - 1),
        (5.0, 1),
    ]
    assert collect_sorted_rows(table.changes().select("close_price")) == [
        (2.0,),
        (5.0,),
    ]


def test_large_bucket_write_is_split_across_tasks(spark, tmp_path, large_month):
    table = Lake(spark, str(tmp_path / "lake"), symbol_buckets=2).table(
        "source", "history"
    )
    table.replace(large_month)
    assert get_max_rows_per_file(table) < ROWS / 8 and table.read().count() == ROWS


def test_large_daily_partition_of_unbucketed_table_is_split_by_timestamp(
    lake, large_month
):
    table = lake.table("silver", "ticks")
    midnight = lit("2024-10-01").cast("timestamp_ntz")
    table.append(
        large_month.select(
            "symbol", timestamp_add("second", "volume", midnight).alias("quoted_at")
        )
    )
    assert get_max_rows_per_file(table) < ROWS / 4 and table.read().count() == ROWS


def test_small_partition_is_written_to_single_file(lake, month):
    table = lake.table("source", "history")
    table.replace(month)
    assert get_max_rows_per_file(table) == ROWS
