"""Tests for reports and jobs on small synthetic inputs with hand-calculated expected results."""

import pytest

from quotelake.queries import feeds, layers, prices, quality, streams
from quotelake.schemas import DELETE, INSERT, POSTIMAGE, PREIMAGE
from quotelake.sources.lake import Lake
from tests import odd_tables
from tests.support import at, day, sort_rows, collect_sorted_rows


def october_date(day_of_month: int):
    return day(f"2024-10-{day_of_month:02}")


def october_timestamp(hour: int, day_of_month: int = 1):
    return at(f"2024-10-{day_of_month:02} {hour:02}:00")


def bar(symbol, date, close, volume=1):
    return symbol, date, close, close, close, close, volume


def quote(symbol, price):
    return symbol, None, None, price, None, None


def feed(*changes):
    """Build sequentially numbered change feed rows from ``(symbol, price, change type, version, commit time)``."""
    return [
        (change_id, *quote(symbol, price), *commit)
        for change_id, (symbol, price, *commit) in enumerate(changes)
    ]


TRADING_CALENDAR = [
    (october_date(day_of_month), october_timestamp(20, day_of_month))
    for day_of_month in (1, 2, 3, 4, 7, 8)
]


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: collect_sorted_rows(
        query(spark, odd_tables.write(tmp_path, tables))
    )


def test_gold_aggregates_include_extreme_finite_prices(run):
    bars = [
        bar("A", october_date(10), 2e16),
        bar("A", october_date(30), 8.0),
        *[bar("B", october_date(30), 1.5e308)] * 2,
    ]
    bars += [bar("C", october_date(30), close) for close in (3e20, -3e20, 10.0)]
    tables = {
        "daily_bars": bars,
        "stored_quotes": [quote("A", 3e16), quote("B", 7.5e307)],
    }
    expected_averages = [
        ("A", 1e16 + 4, 1e16 + 4, 8.0),
        ("B", 1.5e308, 1.5e308, 1.5e308),
        ("C", 3.33, 3.33, 3.33),
    ]
    assert run(layers.gold_trailing_averages, **tables) == expected_averages
    expected_variation = [
        ("A", 3e16, pytest.approx(3.75e17), 200.0, 200.0),
        ("B", 7.5e307, -50.0, -50.0, -50.0),
    ]
    assert run(layers.gold_price_variation, **tables) == expected_variation


def test_extreme_price_outside_window_does_not_affect_averages(run):
    bars = [
        bar("A", october_date(1), 1e300),
        bar("A", october_date(10), 2e16),
        bar("A", october_date(20), 1.25),
    ]
    assert [
        row[-1] for row in run(prices.trailing_averages_backfill, daily_bars=bars)
    ] == [1e300, 2e16, 1.25]


def test_streaming_averages_handle_inserts_and_deletes_of_extreme_prices(run):
    first_date = day("2024-11-27")
    second_date = day("2024-11-28")
    bars = [
        bar("A", first_date, 1e300),
        bar("A", second_date, 2e16),
        bar("B", first_date, 8.0),
        bar("C", first_date, 1.0),
    ]
    changes = [
        (bars[0], DELETE),
        (bar("B", second_date, 2e16), INSERT),
        (bars[3], DELETE),
    ]
    rows = [
        (change_id, *row, change_type, 1, october_timestamp(9))
        for change_id, (row, change_type) in enumerate(changes)
    ]
    expected = [("A", *[2e16] * 3), ("B", *[1e16 + 4] * 3)]
    assert (
        run(streams.stream_gold_averages, daily_bars=bars, bar_changes=rows) == expected
    )


def test_quote_version_is_valid_until_value_change_or_delete(run):
    changes = feed(
        ("A", 1.0, INSERT, 1, october_timestamp(1)),
        ("A", 1.0, POSTIMAGE, 2, october_timestamp(2)),
        ("A", 1.0, PREIMAGE, 3, october_timestamp(3)),
        ("A", None, POSTIMAGE, 3, october_timestamp(3)),
        ("A", None, DELETE, 4, october_timestamp(3)),
        ("A", None, INSERT, 5, october_timestamp(5)),
    )
    assert run(feeds.quote_versions, quote_changes=changes * 2) == [
        ("A", 1, None, None, 1.0, october_timestamp(1), october_timestamp(3)),
        ("A", 2, None, None, None, october_timestamp(3), october_timestamp(3)),
        ("A", 3, None, None, None, october_timestamp(5), None),
    ]


def test_closing_quote_is_latest_commit_as_of_market_close(run):
    changes = feed(
        ("A", 1.0, INSERT, 1, october_timestamp(20)),
        ("A", 2.0, POSTIMAGE, 2, october_timestamp(21)),
        ("A", 2.0, DELETE, 3, october_timestamp(9, 4)),
    )
    assert run(
        feeds.closing_quote_snapshots,
        quote_changes=changes,
        trading_days=TRADING_CALENDAR,
    ) == [
        (october_date(1), "A", 1.0, None, october_timestamp(20)),
        (october_date(2), "A", 2.0, None, october_timestamp(21)),
        (october_date(3), "A", 2.0, None, october_timestamp(21)),
    ]


def test_change_feed_audit_counts_each_anomaly_type(run):
    changes = feed(
        ("A", 1.0, INSERT, 1, october_timestamp(1)),
        ("A", 9.0, PREIMAGE, 2, october_timestamp(2)),
        ("A", 2.0, POSTIMAGE, 3, october_timestamp(3)),
        ("A", 3.0, INSERT, 4, october_timestamp(4)),
        ("B", None, INSERT, 1, october_timestamp(1)),
        ("B", None, PREIMAGE, 2, october_timestamp(2)),
        ("B", 5.0, POSTIMAGE, 2, october_timestamp(2)),
    )
    expected = [("A", 4, 2, 1, 1, 1, 1), ("B", 3, 0, 0, 0, 0, 0)]
    assert (
        run(quality.change_feed_audit, quote_changes=changes + changes[:1] * 2)
        == expected
    )


def test_history_gap_spans_missing_trading_days_between_closes(run):
    bars = [
        bar("A", october_date(2), 1.0),
        bar("A", october_date(4), None),
        bar("A", october_date(5), 1.0),
        bar("A", october_date(8), 1.0),
    ]
    gaps = run(
        quality.history_gaps,
        daily_bars=[*bars, bar("B", october_date(3), 1.0)],
        trading_days=TRADING_CALENDAR,
    )
    assert gaps == [("A", october_date(3), october_date(7), 3)]


def test_failures_exactly_five_minutes_apart_belong_to_same_outage(run):
    times = [
        at(f"2024-11-01 10:{time}")
        for time in ("04:59", "07:00", "09:59", "14:59.000001")
    ]
    responses = [
        (i, "A", time, status, None)
        for i, (time, status) in enumerate(zip(times, (429, 200, None, 500)))
    ]
    expected = [("A", times[0], times[2], 2, 1), ("A", times[3], times[3], 1, 0)]
    assert run(streams.stream_fetch_outages, api_responses=responses * 2) == expected


def test_validation_splits_bars_into_clean_and_rejected_tables(run, lake, monkeypatch):
    monkeypatch.setattr(Lake, "scratch", lambda _spark: lake)
    clean_bars = [
        bar("A", october_date(1), 5.0, volume=2),
        bar("B", october_date(1), 5.0, volume=0),
    ]
    rejected_bars = [
        (*bar("A", None, -1.0), "no_date"),
        (*bar("A", october_date(5), 5.0), "not_trading_day"),
        (*bar("A", october_date(1), 0.0, volume=9), "bad_price"),
        ("A", october_date(2), 5.0, 6.0, 4.0, 7.0, None, "bad_range"),
        (*bar("A", october_date(2), 5.0, volume=-1), "bad_volume"),
        (*bar("A", october_date(1), 9.0), "repeated"),
        (*clean_bars[0], "repeated"),
    ]
    bars = clean_bars + [row[:-1] for row in rejected_bars]
    assert run(
        quality.bar_validation, daily_bars=bars, trading_days=TRADING_CALENDAR
    ) == sort_rows(rejected_bars)
    assert collect_sorted_rows(lake.table("silver", "clean_bars").read()) == clean_bars
