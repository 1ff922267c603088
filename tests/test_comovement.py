"""Tests for tiled correlation and locality-sensitive hashing (LSH) against brute-force pairwise comparison."""

from datetime import timedelta

import numpy as np
import pytest

from quotelake.analytics import comovement
from quotelake.operators.tiles import pearson_scorer
from quotelake.queries import layers, market_sql
from quotelake.sources.inputs import Inputs
from tests.support import (
    HISTORY_SCHEMA,
    assert_matches_sql,
    day,
    create_df,
    collect_sorted_rows,
)


@pytest.mark.parametrize(
    "report, sql",
    [
        (comovement.peer_correlations, market_sql.PEER_CORRELATIONS),
        (comovement.correlation_clusters, market_sql.CORRELATION_CLUSTERS),
    ],
    ids=["correlations", "clusters"],
)
def test_small_block_size_matches_reference_sql(spark, sample_dir, report, sql):
    history_df = layers.silver_history(spark, sample_dir)
    watchlist_df = Inputs(spark, sample_dir).read("watchlist")
    assert_matches_sql(report(history_df, watchlist_df, block_size=2), sql, sample_dir)


def test_correlation_is_nan_for_series_constant_on_overlapping_days():
    constant = [0.1, 0.1, 0.1, -0.2, -0.2, -0.2, -0.2]
    near_constant = [0.1, 0.1 + 1e-9, 0.1 + 2e-9, -0.2, -0.2, -0.2, -0.2]
    scores, overlap_counts = pearson_scorer(3)(
        np.array([constant, near_constant]),
        np.array([[0.01, 0.02, 0.03, *[np.nan] * 4]]),
    )
    assert overlap_counts.tolist() == [[3], [3]]
    assert np.isnan(scores[0, 0]) and scores[1, 0] == pytest.approx(1)


def test_lsh_has_high_recall_at_threshold_and_no_false_positives(spark):
    rng = np.random.default_rng(0)
    base_returns = rng.normal(0, 0.02, (400, 80))
    perturbed_returns = base_returns + rng.normal(0, 0.0064, base_returns.shape)
    returns = np.vstack(
        [base_returns, perturbed_returns, np.repeat(base_returns[:1], 5, axis=0)]
    )
    prices = np.cumprod(np.hstack([np.ones((len(returns), 1)), 1 + returns]), axis=1)
    rows = [
        (f"S{s:04}", day("2024-01-01") + timedelta(n), price)
        for (s, n), price in np.ndenumerate(prices)
    ]

    unit_vectors = returns / np.linalg.norm(returns, axis=1, keepdims=True)
    cosines = np.triu(unit_vectors @ unit_vectors.T, 1)
    expected = {
        (f"S{a:04}", f"S{b:04}"): cosines[a, b]
        for a, b in zip(*np.nonzero(cosines >= 0.95))
    }
    actual = collect_sorted_rows(
        comovement.find_similar_symbols(
            create_df(spark, HISTORY_SCHEMA, rows), bucket_size=2
        )
    )
    assert len(expected) > 200 and len(actual) >= 0.98 * len(expected)
    assert [score for _a, _b, score in actual] == pytest.approx(
        [expected[a, b] for a, b, _score in actual], abs=1e-9
    )
