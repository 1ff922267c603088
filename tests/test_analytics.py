"""Tests for analytics against hand-computed results and reference recurrences."""

import math
import random
from datetime import timedelta

import pytest

from quotelake.analytics import averages, risk, series
from tests.support import HISTORY_SCHEMA, day, create_df, collect_sorted_rows

AS_OF = day("2024-04-30")


@pytest.fixture
def history(spark):
    closes = {
        "AAA": {
            "04-30": 12.0,
            "04-23": 10.0,
            "04-22": 8.0,
            "03-31": 6.0,
            "03-30": 4.0,
            "01-31": 2.0,
            "01-30": 1000.0,
        },
        "BBB": {"04-01": 20.0, "04-29": None, "04-30": math.nan},
        "CCC": {"01-02": 5.0},
        "DDD": {"04-28": 1.0, "04-29": 1.01},
        "EEE": {"05-02": 30.0},
        "ZZZ": {"04-30": 0.0},
    }
    rows = [
        (symbol, day(f"2024-{month_day}"), price)
        for symbol, prices in closes.items()
        for month_day, price in prices.items()
    ]
    return create_df(spark, HISTORY_SCHEMA, rows)


def create_daily_history(spark, prices):
    return create_df(
        spark,
        HISTORY_SCHEMA,
        [("A", AS_OF + timedelta(n), float(price)) for n, price in enumerate(prices)],
    )


def test_trailing_windows_have_inclusive_start_and_no_upper_bound(history):
    assert collect_sorted_rows(averages.trailing_averages(history, AS_OF)) == [
        ("AAA", 7.0, 9.0, 11.0),
        ("BBB", 20.0, 20.0, None),
        ("CCC", None, None, None),
        ("DDD", 1.01, 1.01, 1.01),
        ("EEE", 30.0, 30.0, 30.0),
        ("ZZZ", 0.0, 0.0, 0.0),
    ]


def test_price_variation_inner_joins_rounded_averages(spark, history):
    prices = [
        ("AAA", 12.1),
        ("BBB", 19.0),
        ("CCC", 5.0),
        ("DDD", 1.01),
        ("FFF", 3.0),
        ("ZZZ", 1.0),
    ]
    assert collect_sorted_rows(
        averages.price_variation(
            history, create_df(spark, "symbol string, price double", prices), AS_OF
        )
    ) == [
        ("AAA", 12.1, 10.0, 34.44, 72.86),
        ("BBB", 19.0, None, -5.0, -5.0),
        ("CCC", 5.0, None, None, None),
        ("DDD", 1.01, 0.0, 0.0, 0.0),
        ("ZZZ", 1.0, None, None, None),
    ]


def test_exponential_moving_averages_match_recurrence_on_long_history(spark):
    rng, spans = random.Random(0), (2, 7, 2000)
    prices = [10 ** rng.uniform(-2, 6) for _ in range(8000)]
    rows = collect_sorted_rows(
        series.exponential_moving_averages(create_daily_history(spark, prices), spans)
    )
    for column_index, span in enumerate(spans, start=2):
        expected = [prices[0]]
        for price in prices[1:]:
            expected.append(expected[-1] + 2 / (span + 1) * (price - expected[-1]))
        assert [row[column_index] for row in rows] == pytest.approx(expected, rel=1e-11)


@pytest.mark.parametrize(
    "prices, drawdown, offsets",
    [
        ([5, 10, 10, 5, 8, 10, 20, 10], 0.5, (1, 3, 5)),
        ([10, 9, 12, 3, 11], 0.75, (2, 3, None)),
        ([1, 1, 2], 0.0, (None, None, None)),
    ],
)
def test_max_drawdown_returns_earliest_maximum(spark, prices, drawdown, offsets):
    expected_dates = [
        None if offset is None else AS_OF + timedelta(offset) for offset in offsets
    ]
    assert collect_sorted_rows(
        risk.max_drawdown(create_daily_history(spark, prices))
    ) == [("A", drawdown, *expected_dates)]
