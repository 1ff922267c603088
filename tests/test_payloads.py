"""Tests for API response parsing. All response bodies, valid or malformed, are synthetic."""

import json
import random
import re

import pytest

from quotelake.quality.api import detect_schema_drift
from quotelake.schemas import RESPONSES_SCHEMA, WATCHLIST_SCHEMA
from quotelake.sources import payloads
from tests.support import at, day, create_df, collect_sorted_rows

FETCHED_AT = at("2024-03-05 13:00")
VALID_BODY = '{"results":[{"symbol":"AAA"}]}'


def responses(spark, bodies):
    return create_df(
        spark,
        RESPONSES_SCHEMA,
        [
            (response_id, "AAA", FETCHED_AT, 200, body)
            for response_id, body in enumerate(bodies)
        ],
    )


def triage(spark, responses_df, with_history=True):
    return payloads.classify_responses(
        responses_df,
        create_df(spark, WATCHLIST_SCHEMA, [("AAA", None, None)]),
        with_history,
    )


def parse_payload_with_fields(spark, **fields):
    return triage(
        spark,
        responses(
            spark,
            [json.dumps({"results": [{"symbol": "AAA", **fields}, {"symbol": "B"}]})],
        ),
    )


@pytest.mark.parametrize("with_history", [True, False])
def test_classifies_body_by_first_matching_outcome(spark, with_history):
    bad_json = [None, "", " ", "null", "7", f"[{VALID_BODY}]", VALID_BODY[:-1]]
    bad_json += [
        f"{VALID_BODY} x",
        VALID_BODY * 2,
        f"{VALID_BODY},{VALID_BODY}",
        f"{VALID_BODY}]}}",
    ]
    bad_json += [
        VALID_BODY.replace('"', "'"),
        VALID_BODY.replace("}]", ',"a":NaN}]'),
        VALID_BODY.replace("}]", ",}]"),
    ]
    bad_json += [
        VALID_BODY + suffix
        for suffix in (
            '],"x":[1',
            '],"complete":true}<html>',
            '},"complete":true}',
            ',"x":1',
        )
    ]
    quoted_results = [
        json.dumps({"results": [text]})
        for text in ('{"symbol":"AAA"}', ' {"symbol":"AAA"}')
    ]
    expected = {
        **dict.fromkeys(
            [*quoted_results, '{"results":[[{"symbol":"AAA"}]]}'], "no_symbol"
        ),
        **dict.fromkeys(bad_json, "bad_json"),
        **dict.fromkeys(
            [
                "{}",
                '{"results":null}',
                '{"results":[]}',
                '{"results":{"symbol":"AAA"}}',
            ],
            "no_result",
        ),
        **dict.fromkeys(
            ['{"results":"[1]"}', VALID_BODY.replace("results", "Results")], "no_result"
        ),
        **dict.fromkeys(
            ['{"results":[null]}', '{"results":[[]]}', VALID_BODY.replace("[", "[7,")],
            "no_symbol",
        ),
        **dict.fromkeys(
            [VALID_BODY.replace('"AAA"', value) for value in ("7", "null", '["AAA"]')],
            "no_symbol",
        ),
        **dict.fromkeys(
            [VALID_BODY, f" {VALID_BODY}\n", VALID_BODY.replace("]", ",7]")], "accepted"
        ),
        VALID_BODY.replace("[{", '[{"symbol":7,'): "accepted",
    }
    classified_df = triage(spark, responses(spark, expected), with_history)
    assert (
        dict(
            zip(
                expected,
                [
                    row[1]
                    for row in collect_sorted_rows(
                        classified_df.select("response_id", "outcome")
                    )
                ],
            )
        )
        == expected
    )


def reference_parse_body(body: str) -> tuple:
    """Parse a body with Python's json module and return its outcome, symbol, price and closing prices."""

    def get_typed_field(obj, name, *types):
        value = obj.get(name) if isinstance(obj, dict) else None
        return value if type(value) in types else None

    try:
        document = json.loads(body)
    except ValueError:
        document = None
    results = get_typed_field(document, "results", list)
    if not results:
        return (
            "no_result" if isinstance(document, dict) else "bad_json",
            None,
            None,
            None,
        )
    if get_typed_field(results[0], "symbol", str) is None:
        return "no_symbol", None, None, None
    bars = get_typed_field(results[0], "historicalDataPrice", list)
    closes = bars and [get_typed_field(bar, "close", int, float) for bar in bars]
    return (
        "accepted",
        results[0]["symbol"],
        get_typed_field(results[0], "regularMarketPrice", int, float),
        closes,
    )


@pytest.mark.parametrize("date", [1709688600, "1709688600"], ids=["fitting", "misfit"])
def test_parsing_matches_reference_parser_on_fuzzed_bodies(spark, date):
    bars = [{"date": 1709602200, "close": 1.5, "volume": 7}, {"date": date, "close": 2}]
    result = {
        "regularMarketPrice": 12.5,
        "historicalDataPrice": bars,
        "venue": {"lot": [1]},
        "symbol": "AAA",
    }
    tokens = re.findall(
        r'"[^"]*"|[0-9.]+|\S',
        json.dumps({"results": [result, {"symbol": "B"}], "next": 1}),
    )
    fuzz_tokens = [
        *'{}[],:"\\ x-',
        "",
        "null",
        "true",
        "{}",
        "[]",
        "[[1]]",
        '""',
        '"7"',
        "07",
        "1e2",
        '{"close":3}',
    ]
    rng, bodies = random.Random(0), []
    for _ in range(6000):
        mutated_tokens = list(tokens)
        for i in rng.sample(range(len(tokens)), rng.choice([1, 1, 2])):
            mutated_tokens[i] = rng.choice(fuzz_tokens) + rng.choice(
                ["", "", mutated_tokens[i]]
            )
        bodies.append("".join(mutated_tokens))

    classified_df = triage(spark, responses(spark, bodies))
    parsed_df = classified_df.select("response_id", "outcome").join(
        payloads.extract_quote_records(classified_df), "response_id", "left"
    )
    for response_id, *actual in collect_sorted_rows(
        parsed_df.select(
            "response_id", "outcome", "symbol", "price", "history.close_price"
        )
    ):
        assert tuple(actual) == reference_parse_body(bodies[response_id]), bodies[
            response_id
        ]


def test_ticker_and_status_are_checked_before_the_body(spark):
    rows = [
        (1, "aaa", FETCHED_AT, 404, None),
        (2, "AAA", FETCHED_AT, None, VALID_BODY),
        (3, "AAA", FETCHED_AT, 500, VALID_BODY),
    ]
    rejected_df = payloads.get_rejected_responses(
        triage(spark, create_df(spark, RESPONSES_SCHEMA, rows))
    )
    assert collect_sorted_rows(rejected_df) == [
        (*rows[0], "not_watched"),
        (*rows[1], "bad_status"),
        (*rows[2], "bad_status"),
    ]


def test_parses_valid_response_into_typed_quote(spark):
    fields = {
        "shortName": 'Ação "A"',
        "currency": "BRL",
        "regularMarketPrice": 12,
        "fiftyTwoWeekRange": "8.00 - 14.00",
    }
    quotes_df = payloads.quotes(
        parse_payload_with_fields(
            spark, **fields, regularMarketTime="2024-03-04T22:30:00-03:00"
        )
    )
    assert collect_sorted_rows(quotes_df) == [
        (
            0,
            FETCHED_AT,
            "AAA",
            'Ação "A"',
            "BRL",
            12.0,
            "8.00 - 14.00",
            at("2024-03-05 01:30"),
        )
    ]


def test_mistyped_fields_become_null_without_affecting_other_fields(spark):
    classified_df = parse_payload_with_fields(
        spark,
        shortName=7,
        regularMarketPrice="12",
        historicalDataPrice={"date": 1},
        currency="BRL",
    )
    assert collect_sorted_rows(payloads.extract_quote_records(classified_df)) == [
        (0, FETCHED_AT, "AAA", None, "BRL", None, None, None, None)
    ]


def test_preserves_positions_of_valid_and_invalid_bars(spark):
    dates = [1709602200, "01709602200", 1709602200.5, -5, "-5", "n/d", True, None]
    classified_df = parse_payload_with_fields(
        spark,
        historicalDataPrice=[
            *({"date": d, "close": 9, "open": "9"} for d in dates),
            None,
            7,
        ],
    )
    expected_dates = [*[day("2024-03-05")] * 3, day("1969-12-31"), *[None] * 6]
    expected_closes = [9.0] * 8 + [None] * 2
    bars_df = payloads.bars(classified_df).select(
        "bar_no", "trade_date", "close_price", "open_price"
    )
    assert collect_sorted_rows(bars_df) == list(
        zip(range(1, 11), expected_dates, expected_closes, [None] * 10)
    )
    expected_epochs = [
        "1709602200",
        "01709602200",
        "1709602200",
        "-5",
        "-5",
        "n/d",
        *[None] * 4,
    ]
    assert collect_sorted_rows(
        payloads.extract_quote_records(classified_df).select("history.bar_epoch")
    ) == [(expected_epochs,)]


def test_string_encoded_bar_has_null_fields(spark):
    bar = {"date": 1709602200, "close": 9}
    classified_df = parse_payload_with_fields(
        spark, shortName='["a", "b"]', historicalDataPrice=[json.dumps(bar), bar]
    )
    columns = ["short_name", "history.bar_epoch", "history.close_price"]
    assert collect_sorted_rows(
        payloads.extract_quote_records(classified_df).select(*columns)
    ) == [('["a", "b"]', [None, "1709602200"], [None, 9.0])]


def test_large_integer_dates_keep_full_precision(spark):
    dates = [12345678901234567890123, -(10**50), 2**53 + 1]
    classified_df = parse_payload_with_fields(
        spark, historicalDataPrice=[{"date": date} for date in dates]
    )
    assert collect_sorted_rows(
        payloads.extract_quote_records(classified_df).select("history.bar_epoch")
    ) == [([str(date) for date in dates],)]


@pytest.mark.parametrize("neighbour", ["2", '"2"'], ids=["fitting", "misfit"])
def test_bar_parsing_is_independent_of_other_bars_and_unknown_fields(spark, neighbour):
    bars_json = f'[{{"date":1,"date as text":"x","open":3,"close":1e400}},{{"date":{neighbour}}}]'
    fields_json = f'"symbol":"AAA","regularMarketPrice":1e400,"date_texts":["x"],"historicalDataPrice":{bars_json}'
    records_df = payloads.extract_quote_records(
        triage(spark, responses(spark, [f'{{"results":[{{{fields_json}}}]}}']))
    )
    columns = [
        "price",
        "history.bar_epoch",
        "history.open_price",
        "history.close_price",
    ]
    assert collect_sorted_rows(records_df.select(*columns)) == [
        (None, ["1", "2"], [3.0, None], [None, None])
    ]


def test_bar_dates_use_given_timezone(spark):
    bars_df = payloads.bars(
        parse_payload_with_fields(spark, historicalDataPrice=[{"date": 1709602200}]),
        "America/Sao_Paulo",
    )
    assert collect_sorted_rows(bars_df.select("trade_date")) == [(day("2024-03-04"),)]


@pytest.mark.parametrize("history", [None, []])
def test_accepts_quote_without_history(spark, history):
    classified_df = parse_payload_with_fields(spark, historicalDataPrice=history)
    assert collect_sorted_rows(
        payloads.extract_quote_records(classified_df).select("symbol", "history")
    ) == [("AAA", history)]
    assert payloads.bars(classified_df).isEmpty()


@pytest.mark.parametrize("nested", ['{"a":1}', '{"a":1,"a":"x\\":"}'])
def test_schema_drift_reports_raw_json_types_and_uses_last_duplicate_key(spark, nested):
    fields_json = f'"symbol":"1","n":1.5e3,"twice":"x","twice":[],"N":null,"b":false,"s":"{{","o":{nested},"l":[null]'
    non_object_results = [
        json.dumps({"results": [result]}) for result in (7, '{"quoted":1}')
    ]
    drift_df = detect_schema_drift(
        responses(spark, [f'{{"results":[{{{fields_json}}}]}}', *non_object_results])
    )
    json_types = {
        "symbol": "string",
        "n": "number",
        "twice": "array",
        "N": "null",
        "b": "boolean",
        "s": "string",
    }
    expected = [
        (name, json_type, 1, name == "symbol")
        for name, json_type in {**json_types, "o": "object", "l": "array"}.items()
    ]
    assert collect_sorted_rows(
        drift_df.select("field_name", "json_type", "responses", "is_declared")
    ) == sorted(expected)
