"""Tests for per-source word budgets and sampling in data mixing."""

import random
from collections import Counter

import pytest

from quotelake.llm.mixing import assign_cyclic_weights, plan_mix, apply_mix_plan
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    assert_scalable_native_plan,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import create_df, settings, collect_sorted_rows

SOURCE_DOCS_SCHEMA = "doc_id bigint, source string, text string"
WEIGHTS_SCHEMA = "source string, weight double"


def test_weights_cycle_by_code_point_with_null_last(spark):
    docs = create_df(
        spark,
        "source string",
        [("b",), (None,), ("B",), ("b",), ("é",), ("",), ("a10",), ("a2",)],
    )
    expected = {"": 5, "B": 2, "a10": 1, "a2": 5, "b": 2, "é": 1, None: 5}
    assert dict(assign_cyclic_weights(docs, (5, 2, 1)).collect()) == expected


def test_redistributes_excess_budget_from_capped_sources(spark):
    sizes = {"tiny": 10, "small": 100, None: 790, "unlisted": 100, "blank": 0}
    docs = create_df(
        spark,
        SOURCE_DOCS_SCHEMA,
        [(n, source, "w " * size) for n, (source, size) in enumerate(sizes.items())],
    )
    weights = create_df(
        spark,
        WEIGHTS_SCHEMA,
        [("tiny", 5.0), ("small", 2.0), (None, 1.0), ("blank", 9.0)],
    )
    plan = {
        row.source: (row.target, row.taken) for row in plan_mix(docs, weights).collect()
    }
    assert plan == {
        "tiny": (30, 30),
        "small": (300, 300),
        None: (670, 670),
        "unlisted": (0, 0),
        "blank": (0, 0),
    }


def test_each_source_meets_exact_budget_regardless_of_partitioning(spark):
    rng = random.Random(0)
    sources = rng.choices(["hot", "b", "c", None], [6, 2, 1, 1], k=400)
    rows = [
        (n, source, generate_text(n, rng.randrange(1, 40)))
        for n, source in enumerate(sources)
    ]
    docs = create_df(spark, SOURCE_DOCS_SCHEMA, rows)
    weights = create_df(
        spark, WEIGHTS_SCHEMA, [("hot", 3.0), ("b", 3.0), ("c", 2.0), (None, 0.5)]
    )
    plan = plan_mix(docs, weights)
    plan_rows = plan.collect()
    for source in set(sources):
        source_rows = [row for row in plan_rows if row.source == source]
        assert sum(row.taken for row in source_rows) == round(source_rows[0].target)
        assert sum(row.taken % row.size > 0 for row in source_rows) <= 1
        epochs = [row.taken / row.size for row in source_rows]
        assert max(epochs) - min(epochs) <= 1 and max(epochs) <= 3
    assert_scalable_native_plan(plan)

    with settings(spark, {"spark.sql.shuffle.partitions": "37"}):
        assert collect_sorted_rows(
            plan_mix(docs.repartition(3), weights)
        ) == collect_sorted_rows(plan)
    assert collect_sorted_rows(plan_mix(docs, weights, seed=1)) != collect_sorted_rows(
        plan
    )


def test_mix_matches_planned_word_counts_for_edge_case_rows(spark):
    long_text = " \n" + generate_text(0, 100_000).replace(" ", " \t")
    rows = [
        (1, "a", long_text),
        (2, "a", None),
        (3, "a", ""),
        *[(None, "b", generate_text(1, 7_000))] * 3,
    ]
    docs = with_conflicting_columns(
        create_df(spark, SOURCE_DOCS_SCHEMA, rows), "size", "Taken", "epoch"
    )
    mix = apply_mix_plan(
        plan_mix(docs, create_df(spark, WEIGHTS_SCHEMA, [("a", 1.0), ("b", 1.0)]))
    )
    word_counts = Counter()
    for row in mix.collect():
        word_counts[row.source] += len(split_words(row.text))
        assert (long_text if row.source == "a" else rows[3][2]).startswith(row.text)
    assert word_counts == {"a": 60_500, "b": 60_500}
    assert_conflicting_columns_preserved(mix)


def test_empty_input_returns_no_rows(spark):
    docs = create_df(spark, SOURCE_DOCS_SCHEMA, [])
    assert (
        apply_mix_plan(plan_mix(docs, assign_cyclic_weights(docs, (1,)))).count() == 0
    )


def test_rejects_max_epochs_below_one(spark):
    with pytest.raises(ValueError):
        plan_mix(
            create_df(spark, SOURCE_DOCS_SCHEMA, []),
            create_df(spark, WEIGHTS_SCHEMA, []),
            max_epochs=0,
        )
