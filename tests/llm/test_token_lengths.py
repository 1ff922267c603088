"""Tests for the token length histogram, using tiktoken on the full text as the reference."""

import base64
import math
import os
from pathlib import Path

import pytest
import tiktoken

from quotelake.llm.token_lengths import (
    DEFAULT_RANKS_FILE,
    SPLIT_PATTERN,
    count_tokens,
    length_histogram,
    length_quantiles,
    truncation_costs,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_docs_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

TEXTS = [
    None,
    "",
    "<|endoftext|>",
    "it's  \n\n 2024 🙂 日本語\xa0\x1c\x85 x",
    generate_text(0, 50_000),
]
TEXTS += [generate_text(n % 150, n % 150) for n in range(195)]


@pytest.fixture(scope="module")
def lengths():
    entries = map(
        bytes.split,
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    encoding = tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return sorted(len(encoding.encode_ordinary(text or "")) for text in TEXTS)


@pytest.fixture(scope="module")
def histogram(spark):
    return length_histogram(
        with_conflicting_columns(create_docs_df(spark, TEXTS), "n_tokens")
    )


def test_histogram_aggregates_match_reference(histogram, lengths):
    def compute_expected_row(length):
        longer = [other for other in lengths if other > length]
        quantile = (len(lengths) - len(longer)) / len(lengths)
        retained_tokens = sum(min(other, length) for other in lengths)
        return (
            length,
            lengths.count(length),
            len(longer),
            sum(longer),
            len(lengths),
            sum(lengths),
            quantile,
            retained_tokens,
        )

    assert collect_sorted_rows(histogram) == [
        compute_expected_row(length) for length in sorted(set(lengths))
    ]


def test_quantiles_are_exact(histogram, lengths):
    expected = [
        (percent / 100, lengths[max(math.ceil(percent * len(lengths) / 100), 1) - 1])
        for percent in range(101)
    ]
    assert (
        collect_sorted_rows(
            length_quantiles(histogram, [quantile for quantile, _length in expected])
        )
        == expected
    )


def test_truncation_costs_support_arbitrary_context_limits(histogram, lengths):
    def compute_expected_cost(limit):
        retained_tokens = sum(min(length, limit) for length in lengths)
        return (
            limit,
            sum(length > limit for length in lengths),
            retained_tokens,
            sum(lengths) - retained_tokens,
        )

    limits = sorted({0, 1, 100, lengths[100], 2048, 10**9})
    assert collect_sorted_rows(truncation_costs(histogram, limits)) == [
        compute_expected_cost(limit) for limit in limits
    ]


def test_count_tokens_handles_very_long_whitespace_run(spark):
    token_counts_df = count_tokens(
        with_conflicting_columns(create_docs_df(spark, [" " * 1_100_000 + "a"]))
    )
    assert token_counts_df.first().n_tokens == 1_100_000
    assert_conflicting_columns_preserved(token_counts_df)


def test_empty_input_returns_empty_histogram(spark):
    assert length_histogram(create_docs_df(spark, [])).count() == 0
