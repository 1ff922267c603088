"""Tests that resampling a large price history keeps the data per task bounded."""

from pyspark.sql.functions import col, date_add, floor, lit, spark_partition_id

from quotelake.analytics import series
from quotelake.operators.layout import get_shuffle_parallelism
from quotelake.schemas import BAR_PRICES
from tests.support import day, collect_sorted_rows
from tests.test_small_batches import count_shuffled_rows

MONDAY = day("2024-07-01")


def bars(spark, num_rows: int, symbol, day_offset):
    trade_date = date_add(lit(MONDAY), day_offset.cast("int")).alias("trade_date")
    price_columns = [(col("id") + 1.0).alias(name) for name in BAR_PRICES]
    return spark.range(0, num_rows, 1, 4).select(
        symbol.alias("symbol"), trade_date, *price_columns, col("id").alias("volume")
    )


def create_four_weeks_of_bars(spark, num_symbols: int):
    return bars(
        spark, num_symbols * 28, floor(col("id") / 28).cast("string"), col("id") % 28
    )


def test_partition_size_stays_bounded_as_history_grows(spark, monkeypatch):
    def get_max_partition_size(num_symbols: int) -> int:
        resampled_pdf = (
            series.resample_bars(create_four_weeks_of_bars(spark, num_symbols))
            .withColumn("task", spark_partition_id())
            .toPandas()
        )
        assert len(resampled_pdf) == 5 * num_symbols
        return resampled_pdf.task.value_counts().max()

    # Spark estimates 8 bytes per row for a range, so this targets 100 symbols per task.
    monkeypatch.setattr(series, "_FILE_BYTES_PER_TASK", 100 * 28 * 8)
    assert get_max_partition_size(
        400 * get_shuffle_parallelism(spark)
    ) < 1.5 * get_max_partition_size(100 * get_shuffle_parallelism(spark))


def test_each_bar_is_shuffled_once(spark):
    resampled_df = series.resample_bars(create_four_weeks_of_bars(spark, 100))
    assert count_shuffled_rows(spark, resampled_df.collect) < 1.1 * 100 * 28


def test_hot_key_duplicates_are_aggregated_before_shuffle(spark):
    duplicates_df = bars(spark, 60_000, lit("HOT"), col("id") % 2)
    resampled_df = series.resample_bars(
        duplicates_df.union(bars(spark, 2, lit("A"), lit(0))), ["week"]
    )
    assert count_shuffled_rows(spark, resampled_df.collect) < 100
    assert collect_sorted_rows(resampled_df) == [
        ("A", "week", MONDAY, 2.0, 2.0, 2.0, 2.0, 1, 1),
        ("HOT", "week", MONDAY, 59_999.0, 60_000.0, 59_999.0, 60_000.0, 119_997, 2),
    ]
