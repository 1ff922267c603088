"""Tests for merges and change feeds, using explicit examples and round-trip properties."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from quotelake.operators import changes, latest, merge
from quotelake.schemas import (
    CHANGE_METADATA_SCHEMA,
    COMMIT_TIMESTAMP,
    COMMIT_VERSION,
    DELETE,
    INSERT,
    POSTIMAGE,
    PREIMAGE,
)
from tests.support import at, create_df, sort_rows, collect_sorted_rows

TABLE_SCHEMA = "key string, value int"
CHANGE_FEED_SCHEMA = f"{TABLE_SCHEMA}, {CHANGE_METADATA_SCHEMA}"
NOON = at("2024-10-01 12:00")

table_states = st.dictionaries(st.sampled_from("abcdef"), st.none() | st.integers(0, 2))


def add_commit_metadata(feed_df):
    return feed_df.withColumns(
        {COMMIT_VERSION: lit(1), COMMIT_TIMESTAMP: lit(str(NOON)).cast("timestamp_ntz")}
    )


@pytest.mark.parametrize(
    "on_matched_insert, reinserted", [("ignore", 3), ("replace", 30)]
)
def test_applies_latest_change_per_key(spark, on_matched_insert, reinserted):
    target_df = create_df(
        spark,
        TABLE_SCHEMA,
        [("A", 1), ("B", 2), ("C", 3), ("D", 4), ("H", 8), ("I", 9)],
    )
    change_rows = [
        *[("A", 1, PREIMAGE, 1), ("A", 10, POSTIMAGE, 1), ("A", 11, POSTIMAGE, 2)],
        ("B", 2, DELETE, 1),
        *[("C", 3, DELETE, 1), ("C", 30, INSERT, 2)],
        ("E", 5, INSERT, 1),
        ("F", 6, POSTIMAGE, 1),
        *[("G", 7, INSERT, 1), ("G", 7, DELETE, 2)],
        ("H", 8, PREIMAGE, 1),
        ("I", None, POSTIMAGE, 1),
    ]
    batch_df = create_df(
        spark, CHANGE_FEED_SCHEMA, [(*row, NOON) for row in change_rows]
    )
    edits = changes.apply_changes(target_df, batch_df, ["key"], on_matched_insert)
    assert collect_sorted_rows(edits.rows()) == [
        ("A", 11),
        ("C", reinserted),
        ("D", 4),
        ("E", 5),
        ("F", 6),
        ("H", 8),
        ("I", None),
    ]


def test_latest_changes_orders_by_timestamp_before_version_and_prefers_writes_on_ties(
    spark,
):
    later = at("2024-10-01 12:01")
    change_rows = [
        ("A", 1, INSERT, 9, NOON),
        ("A", 2, INSERT, 1, later),
        ("B", 3, INSERT, 1, NOON),
        ("B", 4, DELETE, 1, NOON),
    ]
    latest_df = changes.latest_changes(
        create_df(spark, CHANGE_FEED_SCHEMA, change_rows), ["key"]
    )
    assert collect_sorted_rows(latest_df.select("key", "value")) == [("A", 2), ("B", 3)]


def test_rejects_unknown_on_matched_insert_option(spark):
    with pytest.raises(ValueError, match="on_matched_insert"):
        changes.apply_changes(
            create_df(spark, TABLE_SCHEMA, []),
            create_df(spark, CHANGE_FEED_SCHEMA, []),
            ["key"],
            "overwrite",
        )


@pytest.mark.parametrize(
    "operation, rows, feed",
    [
        (
            merge.upsert,
            [(None, 0), (None, 9), ("A", 1), ("B", None), ("B", None), ("C", 30)],
            [(None, 9, INSERT), ("C", 30, INSERT)]
            + [
                ("B", 2, PREIMAGE),
                ("B", None, POSTIMAGE),
                ("B", 3, PREIMAGE),
                ("B", None, POSTIMAGE),
            ],
        ),
        (
            merge.insert_missing,
            [(None, 0), (None, 9), ("A", 1), ("B", 2), ("B", 3), ("C", 30)],
            [(None, 9, INSERT), ("C", 30, INSERT)],
        ),
        (
            merge.replace_keys,
            [(None, 0), ("A", 1), ("B", None), ("C", 30)],
            [
                ("B", 2, DELETE),
                ("B", 3, DELETE),
                ("B", None, INSERT),
                ("C", 30, INSERT),
            ],
        ),
    ],
)
def test_merges_handle_duplicate_null_and_unchanged_keys(spark, operation, rows, feed):
    target_df = create_df(
        spark, TABLE_SCHEMA, [("A", 1), ("B", 2), ("B", 3), (None, 0)]
    )
    edits = operation(
        target_df,
        create_df(spark, TABLE_SCHEMA, [("A", 1), ("B", None), ("C", 30), (None, 9)]),
        ["key"],
    )
    assert collect_sorted_rows(edits.rows()) == rows
    assert collect_sorted_rows(edits.changes()) == sort_rows(feed)


def test_versioned_merge_ignores_stale_rows(spark):
    target_df = create_df(spark, TABLE_SCHEMA, [("A", 5), ("B", 5), ("C", None)])
    source_df = create_df(spark, TABLE_SCHEMA, [("A", 4), ("B", 6), ("C", 1), ("D", 1)])
    edits = merge.replace_keys(target_df, source_df, ["key"], newer_by=["value"])
    assert collect_sorted_rows(edits.rows()) == [("A", 5), ("B", 6), ("C", 1), ("D", 1)]


def test_update_uses_original_values_and_skips_null_conditions(spark):
    target_df = create_df(spark, "low int, high int", [(2, 1), (1, 2), (None, 3)])
    edits = merge.update_where(
        target_df, col("low") > col("high"), {"low": col("high"), "high": col("low")}
    )
    assert collect_sorted_rows(edits.rows()) == [(None, 3), (1, 2), (1, 2)]
    assert collect_sorted_rows(edits.changes()) == [(1, 2, POSTIMAGE), (2, 1, PREIMAGE)]
    with pytest.raises(ValueError, match="middle"):
        merge.update_where(target_df, lit(True), {"middle": 1})


def test_deduplication_change_feed_preserves_key_downstream(spark):
    edits = merge.keep_latest(
        create_df(spark, TABLE_SCHEMA, [("A", 1), ("A", 2), ("A", 2), ("B", 1)]),
        ["key"],
        ["value"],
    )
    downstream_df = create_df(spark, TABLE_SCHEMA, [("A", 1), ("B", 1)])
    downstream_edits = changes.apply_changes(
        downstream_df, add_commit_metadata(edits.changes()), ["key"], "replace"
    )
    assert (
        collect_sorted_rows(edits.rows())
        == collect_sorted_rows(downstream_edits.rows())
        == [("A", 2), ("B", 1)]
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(table_states, table_states)
def test_diff_round_trips_through_apply_and_undo(spark, old_rows, new_rows):
    old_df = create_df(spark, TABLE_SCHEMA, list(old_rows.items()))
    new_df = create_df(spark, TABLE_SCHEMA, list(new_rows.items()))
    feed_df = create_df(
        spark,
        CHANGE_FEED_SCHEMA,
        collect_sorted_rows(
            add_commit_metadata(merge.diff(old_df, new_df, ["key"]).changes())
        ),
    )
    assert collect_sorted_rows(
        changes.apply_changes(old_df, feed_df, ["key"]).rows()
    ) == sort_rows(new_rows.items())
    assert collect_sorted_rows(
        changes.undo_changes(new_df, feed_df, ["key"]).rows()
    ) == sort_rows(old_rows.items())


def test_split_latest_preserves_all_duplicate_rows(spark):
    df = spark.range(250_001).select(lit("hot").alias("key"), lit(7).alias("value"))
    df = df.union(
        create_df(spark, TABLE_SCHEMA, [("hot", 1), ("one", 1), (None, 1), (None, 2)])
    )
    latest_df, remaining_df = latest.split_latest(df, ["key"], ["value"])
    assert collect_sorted_rows(latest_df) == [(None, 2), ("hot", 7), ("one", 1)]
    assert collect_sorted_rows(remaining_df.groupBy("key", "value").count()) == [
        (None, 1, 1),
        ("hot", 1, 1),
        ("hot", 7, 250_000),
    ]
