"""Tests for the Jaccard similarity join, checked against a brute-force pairwise comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotelake.llm import jaccard, queries, queries_sql
from quotelake.llm.jaccard import SimilarityConfig, drop_near_duplicates, jaccard_join
from quotelake.llm.jaccard_tiles import SortedSets, overlap_upper_bounds
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_conflicting_columns_preserved,
    assert_matches_sql,
    create_docs_df,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import create_df, collect_sorted_rows


def brute_force_jaccard_clusters(texts, similarity):
    def build_shingles(text):
        words = split_words((text or "").encode().lower().decode())
        width = similarity.shingle_words
        return {
            tuple(words[pos : pos + width])
            for pos in range(max(len(words) - width + 1, min(len(words), 1)))
        }

    def is_similar(left, right):
        return bool(left) and 100 * len(left & right) >= similarity.min_percent * len(
            left | right
        )

    shingle_sets = [build_shingles(text) for text in texts]
    adjacency = [
        [
            j
            for j, right in enumerate(shingle_sets)
            if j != i and is_similar(left, right)
        ]
        for i, left in enumerate(shingle_sets)
    ]
    component_ids, previous_ids = list(range(len(texts))), None
    while component_ids != previous_ids:
        component_ids, previous_ids = [
            min(component_ids[j] for j in (i, *neighbors))
            for i, neighbors in enumerate(adjacency)
        ], component_ids
    return [
        (i, len(shingle_sets[i]), component_ids[i], len(adjacency[i]))
        for i in range(len(texts))
    ]


def generate_near_duplicate_texts(seed):
    """Generate chains of near-duplicates of varying length, about half of which share a common passage."""
    rng = random.Random(seed)
    passage = generate_text(999, 40).split()
    texts = [None, "", " \n", "Word", "word ", "É", "é"]
    for group_id in range(25):
        versions = [
            generate_text(group_id, rng.choice([2, 6, 12, 30, 80, 200])).split()
            + passage * (group_id % 2)
        ]
        for _ in range(rng.choice([1, 4, 30])):
            edited = list(rng.choice(versions))
            pos = rng.randrange(len(edited) + 1)
            edited[pos : pos + rng.choice([0, 1, 8])] = rng.choices(
                ["x", "y"], k=rng.randrange(3)
            )
            versions.append(edited)
        texts += [" ".join(version) for version in versions]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(block_shingles=400),
        SimilarityConfig(2, 50),
        SimilarityConfig(1, 100),
    ],
)
def test_links_and_components_match_brute_force(spark, similarity):
    texts = generate_near_duplicate_texts(similarity.min_percent)
    assert collect_sorted_rows(
        jaccard_join(create_docs_df(spark, texts), similarity)
    ) == brute_force_jaccard_clusters(texts, similarity)


def test_large_clusters_of_varying_similarity_match_brute_force(spark):
    rng, texts = random.Random(4), []
    original = generate_text(1, 150).split()
    # The second cluster is similar enough to the first that the two cliques share tiles.
    for base_words in (
        original,
        original[:135] + generate_text(2, 15).split(),
        generate_text(3, 110).split(),
    ):
        for _ in range(120):
            edited = list(base_words)
            for _ in range(rng.choice([1, 1, 1, 2, 3, 6])):
                pos = rng.randrange(len(edited))
                edited[pos : pos + rng.randrange(3)] = rng.choices(
                    ["x", "y"], k=rng.randrange(2)
                )
            texts.append(" ".join(edited))
    assert collect_sorted_rows(
        jaccard_join(create_docs_df(spark, texts))
    ) == brute_force_jaccard_clusters(texts, SimilarityConfig())


def test_links_near_duplicate_cluster_without_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "link_tile", None)
    boilerplate = generate_text(1, 100)
    joined = jaccard_join(
        create_docs_df(spark, [f"{boilerplate} visitor {n}" for n in range(3_000)])
    )
    assert collect_sorted_rows(joined.groupBy("component_id", "n_links").count()) == [
        (0, 2_999, 3_000)
    ]


def test_threshold_is_inclusive_and_similarity_uses_full_text(spark):
    words = generate_text(1, 104).split()
    long_text = generate_text(2, 60_000)
    texts = [
        " ".join(words),
        " ".join(words[:84]),
        " ".join(words[21:]),
        f"{long_text} a",
        f"b {long_text}",
    ]
    texts.append(f"{long_text} {generate_text(3, 30_000)}")
    expected = [(0, 1), (0, 1), (2, 0), (3, 1), (3, 1), (5, 0)]
    assert [
        row[2:]
        for row in collect_sorted_rows(jaccard_join(create_docs_df(spark, texts)))
    ] == expected


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    text_a = generate_text(1, 100)
    text_b = generate_text(2, 100)
    text_c = generate_text(3, 100)
    rows = [
        (None, text_a),
        (5, text_a),
        (5, text_a),
        (9, f"{text_a} more"),
        (5, text_b),
    ]
    rows += [(None, text_c), (7, None), (8, None), (8, "")]
    docs = with_conflicting_columns(
        create_df(spark, DOCS_SCHEMA, rows), "size", "digest", "repeat"
    )
    deduplicated = drop_near_duplicates(docs)
    assert set(collect_sorted_rows(deduplicated.select("doc_id", "text"))) == {
        (5, text_a),
        (5, text_b),
        *rows[5:],
    }
    assert deduplicated.count() == 6 and deduplicated.columns == docs.columns
    assert_conflicting_columns_preserved(deduplicated)


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(create_docs_df(spark, [])).count() == 0


def test_rejects_zero_threshold():
    with pytest.raises(ValueError):
        SimilarityConfig(min_percent=0)


@settings(deadline=None)
@given(st.lists(st.sets(st.integers(-300, 300), min_size=1), min_size=2, max_size=6))
def test_bitmaps_never_underestimate_overlap(sets):
    sorted_sets = SortedSets(pa.chunked_array([[sorted(values) for values in sets]]))
    candidate_indices = np.arange(1, len(sets))
    exact_overlaps = [len(sets[0] & other) for other in sets[1:]]
    assert (
        sorted_sets.overlaps(sorted_sets[0], candidate_indices).tolist()
        == exact_overlaps
    )
    assert (
        overlap_upper_bounds(
            sorted_sets.sizes, sorted_sets.bitmaps(), 0, candidate_indices
        )
        >= exact_overlaps
    ).all()


def test_query_matches_reference_sql(spark, sample_dir):
    result = queries.near_duplicate_components(spark, sample_dir)
    assert_matches_sql(result, queries_sql.NEAR_DUPLICATE_COMPONENTS, sample_dir)
