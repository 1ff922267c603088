"""Tests that the cost of writing a small batch to a large table scales with the batch size."""

import uuid
from collections.abc import Callable

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    date_add,
    floor,
    greatest,
    lit,
    spark_partition_id,
)

from quotelake.operators.joins import block_join
from quotelake.plans import bronze, maintenance
from quotelake.schemas import BAR_KEYS
from quotelake.sources.lake import Lake
from quotelake.sources.sinks import (
    append_unseen,
    merge_aggregates,
    insert_into,
    replace_by_key,
)
from quotelake.sources.tables import Table
from quotelake.streaming.gold import update_averages
from tests.support import HISTORY_SCHEMA, day, create_df, settings, collect_sorted_rows

FIRST_DAY = day("2024-09-01")


def market(spark, num_symbols: int, num_days: int = 60):
    date = date_add(lit(FIRST_DAY), (col("id") % num_days).cast("int"))
    symbol = concat(lit("S"), floor(col("id") / num_days))
    return (
        spark.range(num_symbols * num_days)
        .select(symbol, date, lit(1.0))
        .toDF("symbol", "trade_date", "price")
    )


def count_shuffled_rows(spark, action: Callable[[], object]) -> int:
    """Return the number of shuffle records written by the Spark jobs that ``action`` triggers."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    scala_context = sc._jsc.sc()
    scala_context.listenerBus().waitUntilEmpty()
    job_ids = scala_context.statusTracker().getJobIdsForTag(tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in sc.statusTracker().getJobInfo(job_id).stageIds
    }
    # Skipped stages are quickly evicted from the status store. They write nothing, so they can be ignored.
    tracked_ids = filter(sc.statusTracker().getStageInfo, stage_ids)
    return sum(
        scala_context.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in tracked_ids
    )


@pytest.mark.parametrize("sink", [append_unseen, insert_into])
def test_small_insert_does_not_shuffle_existing_rows(spark, lake, sink):
    table = lake.table("silver", "history")
    table.replace(market(spark, 1000))
    batch_df = create_df(
        spark, HISTORY_SCHEMA, [("S1", FIRST_DAY, 1.0), ("NEW", FIRST_DAY, 2.0)]
    )
    assert 0 < count_shuffled_rows(spark, lambda: sink(table, batch_df, BAR_KEYS)) < 30
    assert table.read().count() == 60_001


def test_merge_aggregates_only_processes_affected_keys_and_buckets(spark, lake):
    def sum_failures(df):
        return df.groupBy("ticker").agg(F.sum("failures").alias("failures"))

    table = Lake(spark, lake.root, symbol_buckets=16).table("gold", "fetch_outages")
    existing_df = spark.range(16_000).select(
        col("id").cast("string").alias("ticker"), col("id").alias("failures")
    )
    table.replace(existing_df)
    assert (
        count_shuffled_rows(
            spark,
            lambda: merge_aggregates(
                table, existing_df.where("ticker = '7'"), sum_failures, "ticker"
            ),
        )
        < 1_200
    )
    assert (
        collect_sorted_rows(table.read().exceptAll(existing_df)) == [("7", 14)]
        and table.read().count() == 16_000
    )


@pytest.mark.parametrize("name, days, months", [("history", 60, 2), ("quotes", 1, 1)])
def test_correcting_one_symbol_rewrites_only_its_bucket(
    spark, lake, name, days, months
):
    bucketed_lake = Lake(spark, lake.root, symbol_buckets=4)
    bucketed_lake.table("source", name).replace(market(spark, 40, days))
    original_files = set(bronze.sync(bucketed_lake, name).read().inputFiles())
    assert len(original_files) == 4 * months

    maintenance.correct_rows(
        lake.table("source", name), col("symbol") == "S7", {"price": 2}
    )
    synced_df = bronze.sync(lake, name).read()
    assert len(original_files - set(synced_df.inputFiles())) == months
    assert collect_sorted_rows(synced_df.groupBy("price").count()) == [
        (1.0, 39 * days),
        (2.0, days),
    ]


def test_averages_update_incrementally_without_scanning_history(
    spark, lake, monkeypatch
):
    history = lake.table("silver", "history")
    averages = lake.table("gold", "live_averages")
    as_of = day("2024-10-30")
    history.replace(market(spark, 2))
    update_averages(averages, history, as_of)
    replace_by_key(
        history, create_df(spark, HISTORY_SCHEMA, [("S1", as_of, 25.0)]), BAR_KEYS
    )

    scanned_paths, original_scan = set(), Table._scan
    monkeypatch.setattr(
        Table,
        "_scan",
        lambda table, *args: scanned_paths.add(table.path)
        or original_scan(table, *args),
    )
    for _retry in range(2):
        update_averages(averages, history, as_of)
    assert scanned_paths == {averages.path}
    assert collect_sorted_rows(averages.read().drop("totals")) == [
        ("S0", 1.0, 1.0, 1.0),
        ("S1", 1.4, 1.77, 4.0),
    ]


def test_block_join_distributes_key_skewed_on_both_sides_across_tasks(spark):
    left_df = spark.range(300).select(
        greatest(col("id") - 199, lit(0)).alias("key"), col("id").alias("one")
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        joined_df = block_join(
            left_df, left_df.withColumnRenamed("one", "other"), ["key"], block_size=20
        )
        pairs = joined_df.withColumn("task", spark_partition_id()).toPandas()
    assert len(pairs) == len(pairs.drop_duplicates(["one", "other"])) == 200 * 200 + 100
    assert pairs.task.value_counts().max() < len(pairs) / 8
