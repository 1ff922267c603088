"""Tests for shard assignment, checked against a single-machine prefix sum."""

import random
import zlib
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from quotelake.llm import queries
from quotelake.llm.prefix_sums import key_range_id
from quotelake.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_conflicting_columns_preserved,
    assert_scalable_native_plan,
    create_docs_df,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows


def reference_assign_shards(texts, n_shards):
    sizes = [len((text or "").encode()) + 1 for text in texts]
    offset = 0
    total_size = sum(sizes)
    docs_per_shard = Counter()
    for doc_id, size in enumerate(sizes):
        shard = (2 * offset + size) * n_shards // (2 * total_size)
        yield doc_id, size, shard, docs_per_shard[shard]
        docs_per_shard[shard] += 1
        offset += size


@pytest.mark.parametrize("n_shards", [1, 7, 1000])
def test_shards_are_contiguous_ranges_by_cumulative_size(spark, n_shards):
    rng = random.Random(n_shards)
    texts = [rng.choice([None, "", "é" * rng.randrange(300)]) for _ in range(600)]
    sharded = assign_shards(create_docs_df(spark, texts).repartition(5), n_shards)
    assert collect_sorted_rows(sharded.drop("text")) == list(
        reference_assign_shards(texts, n_shards)
    )
    assert_scalable_native_plan(sharded)


def test_edge_case_rows_get_consecutive_slots_and_are_written_intact(spark, tmp_path):
    rows = (
        [(None, f"text {n}") for n in range(50)]
        + [(1, "same")] * 50
        + [(2, "long " * 200_000), (3, None)]
    )
    sharded = assign_shards(
        with_conflicting_columns(create_df(spark, DOCS_SCHEMA, rows), "size", "SHARD"),
        4,
    )
    assert_conflicting_columns_preserved(sharded)
    write_shards(sharded, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert Counter(collect_sorted_rows(written.select("doc_id", "text"))) == Counter(
        rows
    )
    assert collect_sorted_rows(written.select("shard", "slot")) == [
        *((0, slot) for slot in range(100)),
        (2, 0),
        (3, 0),
    ]
    assert {
        shard_dir.name for shard_dir in Path(tmp_path, "shards").glob("shard=*")
    } == {"shard=0", "shard=2", "shard=3"}


def test_key_ranges_balance_row_counts_for_skewed_keys(spark):
    keys = spark.range(30_000).selectExpr(
        "if(id < 100, -id * 1000000000000, id) AS key"
    )
    assert (
        keys.groupBy(key_range_id(keys).alias("range"))
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 1_500
    )


def test_empty_input_returns_no_rows_and_zero_shards_raises(spark):
    assert assign_shards(create_docs_df(spark, []), 8).count() == 0
    with pytest.raises(ValueError):
        assign_shards(create_docs_df(spark, []), 0)


def test_query_shards_all_documents(spark, sample_dir):
    texts = [
        text
        for _id, text in collect_sorted_rows(
            queries.read_table(spark, sample_dir, "documents").select("doc_id", "text")
        )
    ]
    expected = [
        (doc_id, size, zlib.crc32(texts[doc_id].encode()), "bytes", shard, slot, None)
        for doc_id, size, shard, slot in reference_assign_shards(
            texts, queries.SHARD_COUNT
        )
    ]
    assert collect_sorted_rows(queries.balanced_shards(spark, sample_dir)) == expected
