"""Tests for column expressions against exact arithmetic and hand-computed results."""

import math
import random
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, count

from quotelake.functions import prices, text, times
from tests.support import at, day, create_df


def evaluate_column(spark, schema, rows, column):
    return create_df(spark, schema, rows).select(column).toArrow().column(0).to_pylist()


def six_places(price: float) -> Fraction:
    return Fraction(Decimal(repr(price)).quantize(Decimal("0.000001"), ROUND_HALF_UP))


def round_half_up_to_cents(value: Fraction) -> float:
    return math.copysign(math.floor(abs(value) * 100 + Fraction(1, 2)), value) / 100


def generate_random_price(rng: random.Random) -> float:
    return round(
        rng.choice([1, 1, -1]) * 10 ** rng.uniform(-3, 7), rng.choice([2, 2, 3, 6, 8])
    )


def test_percent_change_matches_exact_arithmetic(spark):
    rng = random.Random(0)
    rounding_ties = [
        (cents / 100, base)
        for cents in range(-500, 3000)
        for base in (0.32, 8.0, -8.0, 200.0)
    ]
    near_ties = [
        (base * 1.00125 + offset, base)
        for base in (0.08, 8.0, 8e6)
        for offset in (-6e-7, -4e-7, 4e-7, 6e-7)
    ]
    pairs = (
        rounding_ties
        + near_ties
        + [
            (generate_random_price(rng), generate_random_price(rng))
            for _ in range(20_000)
        ]
    )
    pairs = [(price, base) for price, base in pairs if base]
    expected = [
        round_half_up_to_cents((six_places(price) / six_places(base) - 1) * 100)
        for price, base in pairs
    ]
    assert (
        evaluate_column(
            spark, "p double, b double", pairs, prices.percent_change("p", "b")
        )
        == expected
    )


def test_percent_change_is_null_when_undefined(spark):
    pairs = [
        (1.0, 0.0),
        (1.0, 1e-9),
        (None, 1.0),
        (1.0, None),
        (math.nan, 1.0),
        (1.0, math.inf),
        (math.inf, 1.0),
    ]
    assert evaluate_column(
        spark, "p double, b double", pairs, prices.percent_change("p", "b")
    ) == [None] * len(pairs)


def test_percent_change_does_not_round_to_negative_zero(spark):
    [change] = evaluate_column(
        spark, "p double, b double", [(999.99, 1000.0)], prices.percent_change("p", "b")
    )
    assert str(change) == "0.0"


def test_mean_price_matches_exact_arithmetic(spark):
    rng = random.Random(0)
    groups = [
        [1.0, 1.01],
        [-1.0, -1.01],
        [1.005],
        [4e13, 4e13 + 0.25, 5e13],
        [0.0049995],
        [0.0049994],
    ]
    groups += [
        [generate_random_price(rng) for _ in range(rng.randint(1, 6))]
        for _ in range(3000)
    ]
    rows = [
        (n, price)
        for n, group in enumerate(groups)
        for price in [*group, None, math.nan, -math.inf]
    ]
    price_micros = prices.to_micros("price")
    grouped = create_df(spark, "n int, price double", [*rows, (-1, None)]).groupBy("n")
    expected = {
        n: round_half_up_to_cents(sum(map(six_places, group)) / len(group))
        for n, group in enumerate(groups)
    }
    mean = prices.mean_price(
        F.sum(price_micros), count(price_micros), F.sum(prices.oversize("price"))
    )
    assert dict(grouped.agg(mean).collect()) == {**expected, -1: None}


def test_parses_iso_timestamps_to_utc(spark):
    cases = {
        "2024-03-05T01:30:00.750Z": at("2024-03-05 01:30:00.750"),
        "2024-03-09T23:30:00-03:00": at("2024-03-10 02:30"),
        "2024-03-05T01:30+0530": at("2024-03-04 20:00"),
        "2024-03-05T01:30-03:00": at("2024-03-05 04:30"),
        "2024-03-10 02:30:00": at("2024-03-10 02:30"),
        "2024-03-05": at("2024-03-05"),
        **dict.fromkeys(["2024-02-30T00:00:00Z", "2024", "12:30:00", "now", "", None]),
    }
    assert evaluate_column(
        spark, "t string", [(t,) for t in cases], times.parse_utc_timestamp("t")
    ) == list(cases.values())


def test_local_date_and_time_use_given_timezone_not_session_timezone(spark):
    rows = [(at("2024-10-08 01:30:00.900"),), (at("2024-03-10 02:30"),), (None,)]

    def format_in_timezone(timezone):
        local_datetime = concat_ws(
            " ",
            times.to_local_date("t", timezone),
            times.format_local_time("t", timezone),
        )
        return evaluate_column(spark, "t timestamp_ntz", rows, local_datetime)

    assert format_in_timezone("UTC") == [
        "2024-10-08 01:30:00",
        "2024-03-10 02:30:00",
        "",
    ]
    assert format_in_timezone("America/Sao_Paulo") == [
        "2024-10-07 22:30:00",
        "2024-03-09 23:30:00",
        "",
    ]


def test_converts_epoch_seconds_to_local_dates(spark):
    rows = [(1709602200,), (-1,), (1709602200000,), (2**62,)]

    def to_local_dates(timezone):
        return evaluate_column(
            spark, "s bigint", rows, times.epoch_to_local_date(col("s"), timezone)
        )

    assert to_local_dates("UTC") == [day("2024-03-05"), day("1969-12-31"), None, None]
    assert to_local_dates("America/Sao_Paulo") == [
        day("2024-03-04"),
        day("1969-12-31"),
        None,
        None,
    ]


def test_floor_minutes_uses_half_open_intervals(spark):
    rows = [
        (at("2024-03-10 02:14:59.999999"),),
        (at("2024-03-10 02:15"),),
        (at("1969-12-31 23:59"),),
    ]
    expected_starts = [
        at("2024-03-10 02:00"),
        at("2024-03-10 02:15"),
        at("1969-12-31 23:45"),
    ]
    assert (
        evaluate_column(spark, "t timestamp_ntz", rows, times.floor_minutes("t", 15))
        == expected_starts
    )


def test_normalize_code_only_uppercases_ascii_and_trims_spaces(spark):
    assert evaluate_column(
        spark, "c string", [(" abcd4 ",), ("ação\t",)], text.normalize_code("c")
    ) == ["ABCD4", "AçãO\t"]


def test_parse_range_bounds_accepts_either_order_and_returns_null_if_malformed(spark):
    rows = [
        ("8.10 - 14.75",),
        ("14,75-8",),
        ("8.10 - ",),
        ("-1 - 2",),
        ("1. - 2",),
        (None,),
    ]
    bounds = evaluate_column(
        spark, "r string", rows, array(*text.parse_range_bounds("r"))
    )
    assert bounds == [[8.1, 14.75], [8.0, 14.75], *[[None, None]] * 4]
