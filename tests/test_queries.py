"""Tests that built-in queries with exact results match their reference SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from quotelake.queries import (
    catalog,
    layers,
)


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected tests' queries, run concurrently because planning dominates on small tables."""
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    cases = dict.fromkeys(
        (params["query"], params["tables"]) for params in selected_params
    )
    data_dirs = {
        fixture_name: request.getfixturevalue(fixture_name)
        for _query, fixture_name in cases
    }

    def run_query(query, fixture_name):
        return query(spark, data_dirs[fixture_name]).toArrow()

    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "query", [layers.gold_trailing_averages, layers.gold_price_variation]
)
@pytest.mark.parametrize("tables", ["odd_dir"])
def test_gold_results_are_sorted_by_symbol(results, query, tables):
    symbols = results[query, tables].result()["symbol"].to_pylist()
    assert symbols == sorted(symbols)
