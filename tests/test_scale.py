"""Tests for physical plan properties that determine how jobs scale on large and skewed data."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when, xxhash64

from quotelake.operators import merge
from quotelake.operators.joins import lookup_join, salted_lookup_join
from quotelake.operators.layout import skew_safe_sort
from quotelake.queries import feeds, ingestion, prices, quality
from tests.support import get_final_plan, create_df, settings, collect_sorted_rows

# Simulate large tables: disable automatic broadcast joins and lower the skewed partition threshold to a few kilobytes.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8KB",
}
# Expose the raw shuffle partitions: AQE coalescing is disabled, and the data is too small to trigger skew splitting.
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def hot_rows(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000)
    return spark.range(0, 60_000, 1, 8).select(
        key.alias("key"), xxhash64("id").alias("value")
    )


@pytest.fixture
def copies(spark):
    """Return a DataFrame where a third of the rows duplicate one row and a sixth duplicate a null-key row."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 6 != 1, col("id") % 1000)
    return spark.range(0, 30_000, 1, 16).select(key.alias("key"), key.alias("value"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_splits_skewed_partition_when_joining_an_aggregate(
    spark, hot_rows, how
):
    with settings(spark, LARGE_SCALE_CONF):
        assert "skew=true" in get_final_plan(
            lookup_join(hot_rows, hot_rows.groupBy("key").count(), ["key"], how)
        )


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, copies, how, nulls_match):
    lookup_df = create_df(
        spark, "key bigint, label int", [(0, 1), (0, 2), (None, 3), (5, 4), (-1, 5)]
    )
    expected = collect_sorted_rows(
        lookup_join(copies, lookup_df, ["key"], how, nulls_match)
    )
    with settings(spark, NO_BROADCAST_CONF):
        assert (
            collect_sorted_rows(
                salted_lookup_join(copies, lookup_df, ["key"], how, nulls_match)
            )
            == expected
        )


@pytest.mark.parametrize(
    "operation", [merge.upsert, merge.replace_keys, merge.keep_listed]
)
@pytest.mark.parametrize("stored", ["hot_rows", "copies"])
def test_merge_distributes_hot_target_key_across_partitions(
    request, spark, stored, operation
):
    target_df = request.getfixturevalue(stored)
    source_df = target_df.groupBy("key").agg(F.max("value").alias("value"))
    with settings(spark, NO_BROADCAST_CONF):
        partition_ids_pdf = (
            operation(target_df, source_df, ["key"])
            .pairs.select(spark_partition_id().alias("task"))
            .toPandas()
        )
    assert partition_ids_pdf.value_counts().max() < len(partition_ids_pdf) / 8


def test_sort_distributes_hot_key_across_partitions(spark, hot_rows):
    with settings(spark, NO_BROADCAST_CONF):
        sorted_pdf = (
            skew_safe_sort(hot_rows.select("key"), "key")
            .withColumn("task", spark_partition_id())
            .toPandas()
        )
    assert len(sorted_pdf) == 60_000 and sorted_pdf.key.is_monotonic_increasing
    assert sorted_pdf.task[sorted_pdf.key == 0].nunique() > 1


def test_trailing_averages_use_single_column_pruned_scan(spark, sample_dir):
    plan = get_final_plan(prices.trailing_averages(spark, sample_dir))
    assert re.findall(r"ReadSchema: (\S+)", plan) == [
        "struct<symbol:string,trade_date:date,close_price:double>"
    ]
    assert "partial_sum" in plan


def test_latest_changes_pushes_down_preimage_filter_and_aggregates_before_shuffle(
    spark, sample_dir
):
    plan = get_final_plan(feeds.latest_quote_changes(spark, sample_dir))
    assert "Not(EqualTo(_change_type,update_preimage))" in plan
    assert "partial_max" in plan and "Window" not in plan


def test_merge_does_not_rescan_change_feed_after_deduplication(spark, sample_dir):
    assert not any(
        "quote_changes" in file
        for file in feeds.quote_changes_merge(spark, sample_dir).inputFiles()
    )


def test_body_is_parsed_with_full_schema_once(spark, sample_dir):
    with settings(spark, {"spark.sql.debug.maxToStringFields": "1000"}):
        plan = get_final_plan(ingestion.payload_bars(spark, sample_dir))
    assert plan.count("StructField(date,LongType") == 1


def test_parsing_avoids_extra_json_wrapper_and_per_field_regex_on_schema_mismatch(
    spark, odd_dir
):
    with settings(spark, {"spark.sql.debug.maxToStringFields": "1000"}):
        plan = get_final_plan(ingestion.payload_bars(spark, odd_dir))
    assert set(re.findall(r'concat\(\{"values":(.)', plan)) == {"["}
    assert plan.count("regexp_replace(body") == 2


@pytest.mark.parametrize(
    "query",
    [
        feeds.history_changes_merge,
        feeds.closing_quote_snapshots,
        prices.price_variation,
        prices.quote_vs_previous_close,
        prices.history_forward_fill,
        prices.split_adjusted_history,
        prices.exponential_averages,
        quality.history_gaps,
        quality.fetch_health,
    ],
)
def test_plans_avoid_cartesian_joins_and_python_udfs(spark, odd_dir, query):
    with settings(spark, LARGE_SCALE_CONF):
        plan = query(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("CartesianProduct|NestedLoop|Python|InArrow|InPandas", plan)
