"""DuckDB reference SQL for the ``ingestion`` queries."""

from quotelake.queries.common_sql import (
    BAR_COLUMNS_SQL,
    QUOTE_COLUMNS_SQL,
    top_row_per_key,
    upsert_sql,
)

_INTEGER = "'BIGINT', 'UBIGINT'"
_NUMBER = f"{_INTEGER}, 'DOUBLE'"


def _extract_json_field(
    json_col: str, field_name: str, json_types: str = "'VARCHAR'", cast: str = "VARCHAR"
) -> str:
    path = f"'$.{field_name}'"
    return f"CASE WHEN json_type({json_col}, {path}) IN ({json_types}) THEN try_cast({json_col} ->> {path} AS {cast}) END"


_BAR_VALUES = {
    **{
        f"{name}_price": _extract_json_field("bar", name, _NUMBER, "DOUBLE")
        for name in ("open", "high", "low", "close")
    },
    "volume": _extract_json_field("bar", "volume", _INTEGER, "BIGINT"),
}

DOCUMENTS = """(SELECT DISTINCT response_id, ticker, fetched_at, http_status,
    CASE WHEN json_valid(body) THEN body END::JSON AS document FROM api_responses)"""

CLASSIFIED_RESPONSES = f"""(SELECT *, document -> '$.results[0]' AS result, CASE
        WHEN ticker NOT IN (SELECT symbol FROM watchlist) THEN 'not_watched'
        WHEN http_status IS DISTINCT FROM 200 THEN 'bad_status'
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
        WHEN coalesce(json_array_length(document, '$.results'), 0) = 0 THEN 'no_result'
        WHEN json_type(document, '$.results[0].symbol') IS DISTINCT FROM 'VARCHAR' THEN 'no_symbol'
        ELSE 'accepted' END AS outcome
    FROM {DOCUMENTS})"""

FETCHED_QUOTES = f"""(SELECT response_id, fetched_at,
        {_extract_json_field("result", "symbol")} AS symbol,
        {_extract_json_field("result", "shortName")} AS short_name,
        {_extract_json_field("result", "currency")} AS currency,
        {_extract_json_field("result", "regularMarketPrice", _NUMBER, "DOUBLE")} AS price,
        {_extract_json_field("result", "fiftyTwoWeekRange")} AS range_52w,
        timezone('UTC', {_extract_json_field("result", "regularMarketTime", cast="TIMESTAMPTZ")}) AS quoted_at,
        CASE WHEN json_type(result, '$.historicalDataPrice') = 'ARRAY'
            THEN json_extract(result, '$.historicalDataPrice[*]') END AS bars
    FROM {CLASSIFIED_RESPONSES} WHERE outcome = 'accepted')"""

FETCHED_BARS = f"""(SELECT response_id, bar_no::INT AS bar_no, fetched_at, symbol,
        to_timestamp(coalesce({_extract_json_field("bar", "date", _NUMBER, "DOUBLE")},
            try_cast(regexp_extract(bar ->> '$.date', '^[0-9]+$') AS DOUBLE))) AS moment,
        timezone('UTC', moment)::DATE AS trade_date,
        {", ".join(f"{value} AS {name}" for name, value in _BAR_VALUES.items())}
    FROM (SELECT response_id, fetched_at, symbol, unnest(bars) AS bar, generate_subscripts(bars, 1) AS bar_no
        FROM {FETCHED_QUOTES}))"""

LAST_FETCHED_QUOTES = top_row_per_key(
    FETCHED_QUOTES, "symbol", ["fetched_at", "response_id"]
)

FIRST_FETCHED_BARS = f"""(SELECT * FROM {FETCHED_BARS} WHERE trade_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY fetched_at, response_id, bar_no) = 1)"""

RESPONSE_OUTCOMES = f"""
SELECT response_id, ticker, outcome, CASE WHEN outcome = 'accepted' THEN result ->> '$.symbol' END AS symbol
FROM {CLASSIFIED_RESPONSES}"""

PARSED_RESPONSES = f"""
SELECT response_id, {QUOTE_COLUMNS_SQL}, list_transform(bars, lambda bar: struct_pack(
    bar_epoch := {_extract_json_field("bar", "date", _INTEGER + ", 'VARCHAR'")},
    {", ".join(f"{name} := {value}" for name, value in _BAR_VALUES.items())})) AS history
FROM {FETCHED_QUOTES}"""

RESPONSE_BARS = f"SELECT response_id, bar_no, {BAR_COLUMNS_SQL} FROM {FETCHED_BARS}"

RESPONSE_QUOTES = (
    f"SELECT response_id, fetched_at, {QUOTE_COLUMNS_SQL} FROM {FETCHED_QUOTES}"
)

BARS_IN_EXCHANGE_TIMEZONE = f"""
SELECT DISTINCT {BAR_COLUMNS_SQL}
FROM (SELECT * REPLACE (timezone('America/Sao_Paulo', moment)::DATE AS trade_date) FROM {FETCHED_BARS})"""

LAST_QUOTE_PER_SYMBOL = f"SELECT {QUOTE_COLUMNS_SQL} FROM {LAST_FETCHED_QUOTES}"

INGESTED_QUOTES = f"SELECT * FROM {upsert_sql('stored_quotes', LAST_FETCHED_QUOTES, 'symbol', QUOTE_COLUMNS_SQL)}"

INGESTED_HISTORY = f"""
SELECT {BAR_COLUMNS_SQL} FROM daily_bars
UNION ALL SELECT {BAR_COLUMNS_SQL} FROM {FIRST_FETCHED_BARS} ANTI JOIN daily_bars USING (symbol, trade_date)"""

RESTATED_HISTORY = f"""
WITH complete AS (SELECT * FROM {FETCHED_BARS} WHERE trade_date IS NOT NULL AND close_price IS NOT NULL),
restated AS {top_row_per_key("complete", "symbol, trade_date", ["fetched_at", "response_id", "bar_no"])}
SELECT {BAR_COLUMNS_SQL} FROM daily_bars ANTI JOIN restated USING (symbol, trade_date)
UNION ALL SELECT {BAR_COLUMNS_SQL} FROM restated"""

CAPTURED_QUOTE_CHANGES = f"""
WITH writes AS (
    SELECT response_id, fetched_at, struct_pack({QUOTE_COLUMNS_SQL}) AS written,
        lag(struct_pack({QUOTE_COLUMNS_SQL})) OVER (PARTITION BY symbol ORDER BY fetched_at, response_id) AS replaced
    FROM {FETCHED_QUOTES})
SELECT response_id, unnest(written), if(replaced IS NULL, 'insert', 'update_postimage') AS _change_type,
    fetched_at AS _commit_timestamp
FROM writes WHERE written IS DISTINCT FROM replaced
UNION ALL SELECT response_id, unnest(replaced), 'update_preimage', fetched_at
FROM writes WHERE replaced IS NOT NULL AND written IS DISTINCT FROM replaced"""
