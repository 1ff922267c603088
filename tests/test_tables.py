"""Tests for table storage: which files a write affects, and table state after a failed write."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit, raise_error, xxhash64

from quotelake.operators.merge import upsert
from quotelake.schemas import BAR_KEYS, COMMIT_TIMESTAMP, INSERT, POSTIMAGE, PREIMAGE
from quotelake.scratch import scratch_path
from quotelake.sources.files import Folder
from quotelake.sources.sinks import (
    append_unseen,
    insert_into,
    merge_into,
    replace_by_key,
)
from tests.support import HISTORY_SCHEMA, day, create_df, collect_sorted_rows

MAY = day("2024-05-02")
JUNE = day("2024-06-03")
JULY = day("2024-07-01")
ROWS = [("A", None, 0.0), ("A", MAY, 1.0), ("A", JUNE, 2.0)]


@pytest.fixture
def table(spark, lake):
    history = lake.table("silver", "history")
    history.replace(create_df(spark, HISTORY_SCHEMA, ROWS))
    return history


def test_merge_rewrites_only_affected_partitions_and_records_changes(spark, table):
    before_df = table.read()
    merge_into(
        table,
        create_df(spark, HISTORY_SCHEMA, [("A", JUNE, 3.0), ("B", JULY, 4.0)]),
        BAR_KEYS,
        upsert,
    )
    assert collect_sorted_rows(table.read()) == [
        *ROWS[:2],
        ("A", JUNE, 3.0),
        ("B", JULY, 4.0),
    ]
    assert collect_sorted_rows(before_df) == ROWS
    [replaced_file] = set(before_df.inputFiles()) - set(table.read().inputFiles())
    assert "trade_month=2024-06-01" in replaced_file
    expected_changes = [
        ("A", JUNE, 2.0, PREIMAGE, 1),
        ("A", JUNE, 3.0, POSTIMAGE, 1),
        ("B", JULY, 4.0, INSERT, 1),
    ]
    assert (
        collect_sorted_rows(table.changes().drop(COMMIT_TIMESTAMP)) == expected_changes
    )


def test_insert_only_merge_does_not_rewrite_files(spark, table):
    original_files = set(table.read().inputFiles())
    insert_into(
        table,
        create_df(spark, HISTORY_SCHEMA, [("A", JUNE, 3.0), ("B", JUNE, 4.0)]),
        BAR_KEYS,
    )
    assert collect_sorted_rows(table.read()) == [*ROWS, ("B", JUNE, 4.0)]
    assert original_files < set(table.read().inputFiles())


def test_replace_by_key_does_not_rewrite_insert_only_partitions(spark, table):
    original_files = set(table.read().inputFiles())
    replace_by_key(
        table,
        create_df(spark, HISTORY_SCHEMA, [("A", JUNE, 3.0), ("B", MAY, 4.0)]),
        BAR_KEYS,
    )
    assert collect_sorted_rows(table.read()) == [
        *ROWS[:2],
        ("A", JUNE, 3.0),
        ("B", MAY, 4.0),
    ]
    [replaced_file] = original_files - set(table.read().inputFiles())
    assert "trade_month=2024-06-01" in replaced_file


def test_append_unseen_deduplicates_rows_with_nulls(spark, table):
    batch_df = create_df(
        spark, HISTORY_SCHEMA, [*ROWS, ("B", None, None), ("B", None, None)]
    )
    for _attempt in range(2):
        append_unseen(table, batch_df, batch_df.columns)
    assert collect_sorted_rows(table.read()) == [*ROWS, ("B", None, None)]


def test_failed_write_leaves_table_unchanged(spark, table):
    with pytest.raises(SparkRuntimeException, match="disk full"):
        table.replace(
            table.read().withColumn(
                "price", raise_error(lit("disk full")).cast("double")
            )
        )
    assert collect_sorted_rows(table.read()) == ROWS


def test_change_feed_excludes_uncommitted_writes(spark, table, monkeypatch):
    def fail_write(*_args):
        raise OSError("lost the file system")

    monkeypatch.setattr(Folder, "write_text", fail_write)
    with pytest.raises(OSError):
        merge_into(
            table,
            create_df(spark, HISTORY_SCHEMA, [("B", JULY, 4.0)]),
            BAR_KEYS,
            upsert,
        )
    assert collect_sorted_rows(table.read()) == ROWS
    assert table.changes().isEmpty()


def test_partial_manifest_write_leaves_table_unchanged_and_writable(
    spark, table, monkeypatch
):
    original_write_text = Folder.write_text
    batch_df = create_df(spark, HISTORY_SCHEMA, [("B", JULY, 4.0)])

    def fail_after_partial_write(folder, name, text):
        original_write_text(folder, name, text[: len(text) // 2])
        raise OSError("lost the file system")

    table.append(batch_df)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "write_text", fail_after_partial_write)
        table.replace(batch_df)
    assert table.read().count() == 4
    table.append(batch_df)
    assert table.read().count() == 5


def test_table_retains_only_two_manifests_after_many_commits(table):
    version = table.version()
    for version_number in range(1, 200):
        table._publish(replace(version, number=version_number))
    assert table.version().number == 199
    assert {file.name for file in Path(table.path).iterdir()} == {
        "data",
        "note-0.json",
        "note-1.json",
    }


def test_empty_append_creates_no_version(spark, table):
    version = table.version()
    table.append(create_df(spark, HISTORY_SCHEMA, []))
    append_unseen(table, create_df(spark, HISTORY_SCHEMA, ROWS), BAR_KEYS)
    assert table.version() == version


def test_change_feed_recovers_committed_changes_after_crash(spark, table, monkeypatch):
    original_move = Folder.move

    def fail_change_feed_move(folder, name, new_name):
        if new_name.startswith("changes/"):
            raise OSError("lost the file system")
        original_move(folder, name, new_name)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "move", fail_change_feed_move)
        merge_into(
            table,
            create_df(spark, HISTORY_SCHEMA, [("B", JULY, 4.0)]),
            BAR_KEYS,
            upsert,
        )
    assert collect_sorted_rows(table.changes().drop(COMMIT_TIMESTAMP)) == [
        ("B", JULY, 4.0, INSERT, 1)
    ]


def test_write_coalesces_small_partitions(spark, lake):
    table = lake.table("bronze", "numbers")
    table.replace(spark.range(0, 10_000, 1, 50))
    assert len(table.read().inputFiles()) == 1


def test_sort_by_writes_sorted_rows(spark, lake):
    table = lake.table("gold", "numbers")
    table.replace(
        spark.range(0, 1000, 1, 4).select(xxhash64("id").alias("number")),
        sort_by=["number"],
    )
    assert table.read().toPandas().number.is_monotonic_increasing


def test_append_rejects_schema_mismatch(table):
    with pytest.raises(ValueError, match="does not match"):
        table.append(table.read().drop("price"))


def test_drop_does_not_delete_files(lake, table):
    original_files = set(Path(table.path).rglob("*"))
    table.drop()
    assert not table.exists() and lake.tables() == {}
    assert original_files < set(Path(table.path).rglob("*"))
    with pytest.raises(FileNotFoundError):
        table.read()


@pytest.mark.parametrize("layer, name", [("platinum", "quotes"), ("gold", "../quotes")])
def test_lake_rejects_unknown_layer_and_path_traversal(lake, layer, name):
    with pytest.raises(ValueError):
        lake.table(layer, name)


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert scratch_path(spark, "x").startswith(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(mock_spark, "x")
