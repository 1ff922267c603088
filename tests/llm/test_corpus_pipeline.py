"""End-to-end pipeline tests on synthetic documents with low-quality text, duplicates and benchmark contamination."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from quotelake.llm.queries import read_table
from quotelake.scratch import materialize
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import create_arrow_table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PASSAGE = generate_text(900, 20)

CLEAN_TEXTS = {doc_id: generate_text(doc_id, 100) for doc_id in range(30)} | {
    30: generate_text(30, 20_000)
}
DIRTY_TEXTS = {
    40: None,
    41: "",
    42: "buy now " * 100,
    43: f"Home | News | Sport\n{generate_text(43, 100)}",
    44: CLEAN_TEXTS[1],
    45: f"{CLEAN_TEXTS[2]} More.",
    46: f"{generate_text(46, 100)} {PASSAGE}",
}


def write_tables(data_dir, texts):
    rows = [
        (doc_id, text, None, ("a", "b", None)[(doc_id or 0) % 3], len(text or ""))
        for doc_id, text in texts
    ]
    pq.write_table(
        create_arrow_table(DOCUMENTS_SCHEMA, rows), data_dir / "documents.parquet"
    )
    pq.write_table(
        create_arrow_table("item_id bigint, text string", [(1, PASSAGE)]),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    texts = [
        *CLEAN_TEXTS.items(),
        *DIRTY_TEXTS.items(),
        (3, CLEAN_TEXTS[3]),
        (None, generate_text(50, 100)),
    ]
    data_dir = write_tables(tmp_path_factory.mktemp("corpus"), texts)
    docs = with_conflicting_columns(
        read_table(spark, data_dir, "documents"), "size", "kept", "taken", "spans"
    )
    results = {"input": docs}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = materialize(stage(spark, docs, data_dir), name)
    return results


def collect_texts_by_id(docs):
    return dict(docs.select("doc_id", "text").collect())


def test_all_stages_except_last_preserve_schema(outputs):
    *earlier_outputs, final_output = outputs.values()
    for docs in earlier_outputs:
        assert docs.dtypes == outputs["input"].dtypes
        assert all(
            row.n_chars == len(row.text or "") and row.size == "mine"
            for row in docs.collect()
        )
    assert_conflicting_columns_preserved(final_output)


def test_filters_quality_then_deduplicates_then_decontaminates(outputs):
    cleaned = CLEAN_TEXTS | {
        None: generate_text(50, 100),
        43: generate_text(43, 100),
        46: DIRTY_TEXTS[46],
    }
    assert collect_texts_by_id(outputs["quality_rules"]) == cleaned | {
        44: DIRTY_TEXTS[44],
        45: DIRTY_TEXTS[45],
    }
    assert collect_texts_by_id(outputs["jaccard_join"]) == cleaned and outputs[
        "jaccard_join"
    ].count() == len(cleaned)
    assert collect_texts_by_id(outputs["decontamination"]) == cleaned | {
        46: f"{generate_text(46, 100)} ."
    }


def test_mixing_rebalances_sources_and_sharding_preserves_all_rows(outputs):
    def count_words_by_source(docs):
        return Counter(
            row.source for row in docs.collect() for _word in split_words(row.text)
        )

    before = count_words_by_source(outputs["decontamination"])
    after = count_words_by_source(outputs["mixing"])
    assert after.total() == pytest.approx(before.total(), abs=1)
    assert after["b"] == 3 * before["b"] and after["a"] < before["a"]
    assert count_words_by_source(outputs["sharding"]) == after
    assert (
        outputs["sharding"].select("shard", "slot").distinct().count()
        == outputs["mixing"].count()
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [])).count() == 0
