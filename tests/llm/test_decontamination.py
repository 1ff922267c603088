"""Tests for the FM-index and benchmark decontamination, checked against a brute-force scan."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotelake.llm import queries, queries_sql
from quotelake.llm.decontamination import (
    SearchSettings,
    find_contamination,
    remove_contamination,
)
from quotelake.llm.fm_index import NO_SYMBOL, FmIndex, WaveletTree, suffix_array
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_conflicting_columns_preserved,
    assert_matches_sql,
    collect_by_id,
    create_docs_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows

ITEMS_SCHEMA = "item_id bigint, text string"
TOKEN_SEQUENCES = st.lists(st.integers(1, 5), min_size=1, max_size=150)


def words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def scan(text, items, window_words):
    doc_words = words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = words(item_text)
        size = min(window_words, len(item_words))
        ngrams = (
            [item_words[pos : pos + size] for pos in range(len(item_words) - size + 1)]
            if size
            else []
        )
        for pos in range(len(doc_words)):
            if doc_words[pos : pos + size] in ngrams:
                hit_positions.update(range(pos, pos + size))
                matched_ids.add(item_id)
    return len(doc_words), hit_positions, sorted(matched_ids - {None})


@settings(deadline=None)
@given(TOKEN_SEQUENCES)
def test_suffix_array_and_wavelet_ranks_match_brute_force(symbols):
    text = np.array([*symbols, 0])
    assert suffix_array(text).tolist() == sorted(
        range(len(text)), key=lambda pos: text[pos:].tolist()
    )
    expected_ranks = [
        (text < symbol).sum() + (text[:pos] == symbol).sum()
        for pos, symbol in enumerate(text)
    ]
    assert (
        WaveletTree(text).sorted_rank(np.arange(len(text))).tolist() == expected_ranks
    )


@settings(deadline=None)
@given(TOKEN_SEQUENCES, st.integers(1, 20), st.data())
def test_fm_index_finds_all_occurrences(text, sample_every, data):
    phrases = data.draw(
        st.lists(
            st.lists(st.sampled_from(text), min_size=1, max_size=4),
            min_size=1,
            max_size=6,
        )
    )
    padded = np.array([phrase + [NO_SYMBOL] * (4 - len(phrase)) for phrase in phrases])
    expected = [
        (i, pos)
        for i, phrase in enumerate(phrases)
        for pos in range(len(text))
        if text[pos : pos + len(phrase)] == phrase
    ]
    assert sorted(zip(*FmIndex(np.array(text), sample_every).find(padded))) == expected


@pytest.mark.parametrize(
    "search", [SearchSettings(4), SearchSettings(4, shard_bytes=200, block_bytes=150)]
)
def test_hits_match_brute_force_regardless_of_shard_and_block_size(spark, search):
    rng = random.Random(1)

    def generate_random_text(n_words):
        vocabulary = ["a", "A", "b", "7", "É", "é", "🙂x"]
        separators = [" ", "_", ", ", "\n", "\x00"]
        return "".join(
            rng.choice(vocabulary) + rng.choice(separators) for _ in range(n_words)
        )

    texts = [
        None,
        "",
        " .. ",
        *(generate_random_text(rng.randrange(60)) for _ in range(150)),
    ]
    items = [(n, generate_random_text(rng.randrange(2, 9))) for n in range(12)] + [
        (20, None),
        (21, "?!"),
        (None, "b 7 b"),
    ]
    results_by_id = collect_by_id(
        find_contamination(
            create_docs_df(spark, texts),
            create_df(spark, ITEMS_SCHEMA, items + items[:2]),
            search,
        )
    )
    for doc_id, text in enumerate(texts):
        n_words, hit_positions, item_ids = scan(text, items, search.window_words)
        row = results_by_id[doc_id]
        assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == (
            n_words,
            len(hit_positions),
            item_ids,
            bool(hit_positions),
        )
        assert [span.start_word for span in row.spans] == sorted(
            pos for pos in hit_positions if pos - 1 not in hit_positions
        )
        for span in row.spans:
            span_text = text.encode()[span.start_byte : span.end_byte].decode()
            assert words(span_text) == words(text)[span.start_word : span.end_word]


def test_removes_contaminated_spans_and_leaves_no_matching_ngrams(spark):
    first_passage = generate_text(1, 12)[:-1]
    second_passage = generate_text(2, 10)[:-1]
    long_text = generate_text(3, 100_000)
    second_words = second_passage.split()
    rows = [
        (
            0,
            f"Über all: {first_passage.upper().replace('É', 'é').replace('Ü', 'ü')}, and on.",
        ),
        (1, first_passage),
        (2, " ".join([*second_words[:5], first_passage, *second_words[5:]])),
        (3, " ".join(second_words[:5])),
        (4, " ".join(second_words[5:])),
        (5, f"{long_text} {second_passage}"),
        (None, None),
        (6, ""),
        (6, ""),
    ]
    docs = with_conflicting_columns(
        create_df(spark, DOCS_SCHEMA, rows).coalesce(1), "spans"
    )
    decontaminated = remove_contamination(
        docs, create_df(spark, ITEMS_SCHEMA, [(1, first_passage), (2, second_passage)])
    )
    expected = [
        (None, None),
        (0, "Über all: , and on."),
        rows[3],
        rows[4],
        (5, f"{long_text} "),
        (6, ""),
        (6, ""),
    ]
    assert collect_sorted_rows(decontaminated.select("doc_id", "text")) == expected
    assert decontaminated.columns == docs.columns
    assert_conflicting_columns_preserved(decontaminated)


def test_repeated_word_matches_merge_into_one_span(spark):
    [row] = find_contamination(
        create_docs_df(spark, ["na " * 50_000]),
        create_df(spark, ITEMS_SCHEMA, [(1, "na " * 30)]),
    ).collect()
    assert (row.n_hit, len(row.spans)) == (50_000, 1)


def test_empty_tables(spark):
    assert (
        not find_contamination(
            create_docs_df(spark, ["a b"]), create_df(spark, ITEMS_SCHEMA, [])
        )
        .first()
        .contaminated
    )
    assert (
        remove_contamination(
            create_docs_df(spark, []), create_df(spark, ITEMS_SCHEMA, [(1, "a")])
        ).count()
        == 0
    )


def test_query_matches_reference_sql(spark, sample_dir):
    result = queries.benchmark_contamination(spark, sample_dir)
    assert_matches_sql(result, queries_sql.BENCHMARK_CONTAMINATION, sample_dir)
