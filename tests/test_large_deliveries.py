"""Tests that a large batch of responses is partitioned so that each task processes only a fraction of it."""

import json
import uuid
from collections.abc import Callable

import pytest
from pyspark.sql.functions import spark_partition_id

from quotelake.operators.joins import lookup_join, repartitioned_lookup_join
from quotelake.plans.ingest import ingest
from quotelake.plans.refresh import refresh
from quotelake.schemas import BARS_SCHEMA, RESPONSES_SCHEMA, WATCHLIST_SCHEMA
from quotelake.sources import payloads
from tests.support import at, day, create_df, settings, collect_sorted_rows

FETCHES = 1_500
DAYS = 100
FIRST_EPOCH = 1_722_470_400
# A parsed bar takes about 64 bytes.
PARSED_BYTES = FETCHES * DAYS * 64


@pytest.fixture
def delivery(spark, tmp_path, monkeypatch):
    """Yield synthetic responses read from a single file, and a watchlist.

    One hot ticker accounts for a third of the responses. Partition size limits are lowered to simulate a large batch.
    """
    bars = [
        {"date": FIRST_EPOCH + 86_400 * day_offset, "close": 2.0}
        for day_offset in range(DAYS)
    ]
    tickers = [f"S{i}" if i % 3 else "HOT" for i in range(FETCHES)]

    def build_body(ticker: str) -> str:
        return json.dumps(
            {
                "results": [
                    {
                        "symbol": ticker,
                        "regularMarketPrice": 3,
                        "historicalDataPrice": bars,
                    }
                ]
            }
        )

    rows = [
        (response_id, ticker, at("2024-11-08"), 200, build_body(ticker))
        for response_id, ticker in enumerate(tickers)
    ]
    responses_dir = tmp_path / "responses"
    create_df(spark, RESPONSES_SCHEMA, rows).coalesce(1).write.parquet(
        str(responses_dir), compression="zstd"
    )
    file_bytes = sum(file.stat().st_size for file in responses_dir.glob("*.parquet"))
    num_partitions = max(32, 3 * spark.sparkContext.defaultParallelism)
    monkeypatch.setattr(payloads, "_FILE_BYTES_PER_TASK", file_bytes // num_partitions)
    monkeypatch.setattr(payloads, "_RESPONSES_PER_LOT", 10)
    watchlist_df = create_df(
        spark,
        WATCHLIST_SCHEMA,
        [(ticker, None, None) for ticker in set(tickers) - {"S1"}],
    )
    # The batch is so small that AQE would otherwise coalesce its partitions after every downstream shuffle.
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield spark.read.parquet(str(responses_dir)), watchlist_df


def measure_max_task_input_bytes(spark, action: Callable[[], object]) -> int:
    """Run an action and return the maximum bytes any single task read from files and caches."""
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
    tasks_by_stage = [
        scala_context.statusStore().taskList(stage_id, 0, 10_000)
        for stage_id in stage_ids
    ]
    tasks = [
        stage_tasks.apply(i)
        for stage_tasks in tasks_by_stage
        for i in range(stage_tasks.size())
    ]
    return max(
        task.taskMetrics().get().inputMetrics().bytesRead()
        for task in tasks
        if task.status() == "SUCCESS"
    )


def test_ingest_limits_input_bytes_per_task(spark, lake, delivery):
    assert (
        measure_max_task_input_bytes(
            spark, lambda: ingest(lake, *delivery, ["history"])
        )
        < PARSED_BYTES / 6
    )
    assert lake.table("source", "history").read().count() == 1_000 * DAYS
    assert collect_sorted_rows(
        lake.table("quarantine", "responses").read().select("ticker", "reason")
    ) == [("S1", "not_watched")]


def test_refresh_of_existing_tables_limits_input_bytes_per_task(spark, lake, delivery):
    lake.table("source", "history").replace(
        create_df(
            spark, BARS_SCHEMA, [("HOT", day("2024-11-08"), 9.0, 11.0, 8.0, 10.0, 1)]
        )
    )
    assert (
        measure_max_task_input_bytes(
            spark, lambda: refresh(lake, *delivery, day("2024-11-08"))
        )
        < PARSED_BYTES / 6
    )
    assert collect_sorted_rows(
        lake.table("gold", "variation").read().groupBy("pct_vs_7d").count()
    ) == [(0.0, 1), (50.0, 999)]


def test_partitions_stay_small_when_watchlist_is_not_broadcast(spark, delivery):
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "2",
        },
    ):
        partition_ids = (
            payloads.classify_responses(*delivery)
            .select("outcome", spark_partition_id().alias("task"))
            .toPandas()
            .task
        )
    assert (
        len(partition_ids) == FETCHES
        and partition_ids.value_counts().max() < FETCHES / 8
    )


def test_repartitioned_lookup_join_matches_lookup_join(spark):
    df = create_df(
        spark,
        "key bigint, value int",
        [(0, 1)] * 50 + [(None, 2)] * 30 + [(5, 3), (6, 4)],
    )
    lookup_df = create_df(
        spark, "key bigint, label int", [(0, 1), (0, 2), (None, 3), (5, 4), (-1, 5)]
    )
    assert collect_sorted_rows(
        repartitioned_lookup_join(df, lookup_df, ["key"], 4, lot_size=7)
    ) == collect_sorted_rows(lookup_join(df, lookup_df, ["key"]))
