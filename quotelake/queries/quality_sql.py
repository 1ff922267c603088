"""DuckDB SQL equivalents of the queries in ``quality``."""

import string

from quotelake.queries.common_sql import (
    BAR_COLUMNS_SQL,
    COMMIT_ORDER,
    DATED_BAR_CHANGES,
    IS_WRITE,
    TICKS,
    top_row_per_key,
    latest_changes,
    positive,
)
from quotelake.queries.ingestion_sql import (
    DOCUMENTS,
    FETCHED_BARS,
    CLASSIFIED_RESPONSES,
)
from quotelake.schemas import BAR_PRICES, BAR_VALUES

_VALUES = f"struct_pack({', '.join(BAR_VALUES)})"


def _normalize_code(code: str) -> str:
    return f"translate(trim({code}, ' '), '{string.ascii_lowercase}', '{string.ascii_uppercase}')"


REPLICA_ISSUES = f"""
WITH due AS (SELECT *, {_VALUES} AS sent FROM {DATED_BAR_CHANGES} WHERE _commit_timestamp < '2024-11-01'),
compared AS (
    SELECT symbol, trade_date, change_id, _change_type, count(held) AS stored_rows,
        bool_or(held IS DISTINCT FROM sent) AS differs
    FROM {latest_changes("due", "symbol, trade_date")}
    LEFT JOIN (SELECT symbol, trade_date, {_VALUES} AS held FROM daily_bars) USING (symbol, trade_date) GROUP BY ALL)
SELECT symbol, trade_date, CASE
        WHEN _change_type = 'delete' THEN if(stored_rows > 0, 'not_deleted', NULL)
        WHEN stored_rows = 0 THEN 'missing' WHEN stored_rows > 1 THEN 'repeated' WHEN differs THEN 'different'
    END AS issue, stored_rows, change_id
FROM compared WHERE issue IS NOT NULL"""

QUOTE_FEED_AUDIT = f"""
WITH distinct_rows AS (
    SELECT symbol, {COMMIT_ORDER}, _change_type AS kind, (price, quoted_at) AS quote, count(*) AS copies
    FROM quote_changes GROUP BY ALL),
linked AS (
    SELECT *, lag(kind) OVER feed AS last_kind, lag(quote) OVER feed AS last_quote,
        lag((kind, _commit_version)) OVER feed AS last_row, lead((kind, _commit_version)) OVER feed AS next_row
    FROM distinct_rows WINDOW feed AS (PARTITION BY symbol ORDER BY {COMMIT_ORDER}))
SELECT symbol, count(*) AS changes, sum(copies - 1)::BIGINT AS redelivered,
    count(*) FILTER (kind = 'update_preimage' AND next_row IS DISTINCT FROM ('update_postimage', _commit_version))
        AS lone_preimages,
    count(*) FILTER (kind = 'update_postimage' AND last_row IS DISTINCT FROM ('update_preimage', _commit_version))
        AS lone_postimages,
    count(*) FILTER (kind IN ('update_preimage', 'delete') AND last_kind IN ('insert', 'update_postimage')
        AND quote IS DISTINCT FROM last_quote) AS broken_links,
    count(*) FILTER (kind = 'insert' AND last_kind <> 'delete') AS double_inserts
FROM linked GROUP BY symbol"""

CHANGE_ACTIVITY = """
SELECT table_name, _commit_timestamp::DATE AS commit_date,
    count(DISTINCT _commit_version) AS commits, count(DISTINCT symbol) AS symbols,
    count(DISTINCT change_id) FILTER (_change_type = 'insert') AS inserts,
    count(DISTINCT change_id) FILTER (_change_type = 'update_postimage') AS updates,
    count(DISTINCT change_id) FILTER (_change_type = 'delete') AS deletes
FROM (SELECT *, 'quotes' AS table_name FROM quote_changes
    UNION ALL BY NAME SELECT *, 'history' AS table_name FROM bar_changes)
GROUP BY ALL"""

_CORRECTIONS_BY_FIELD = " UNION ALL ".join(
    f"""SELECT symbol, trade_date, _commit_version, '{name}' AS field_name, pre.{name}::DOUBLE AS old_value,
        post.{name}::DOUBLE AS new_value, post._commit_timestamp AS committed_at
    FROM images pre JOIN images post USING (symbol, trade_date, _commit_version)
    WHERE pre._change_type = 'update_preimage' AND post._change_type = 'update_postimage'
        AND pre.{name} IS DISTINCT FROM post.{name}"""
    for name in BAR_VALUES
)

BAR_CORRECTIONS = f"""
WITH images AS {top_row_per_key("bar_changes", "symbol, trade_date, _commit_version, _change_type", ["change_id"])}
{_CORRECTIONS_BY_FIELD}"""

QUOTE_REGRESSIONS = f"""
WITH seen AS (
    SELECT change_id, symbol, price, quoted_at, max(quoted_at) OVER (PARTITION BY symbol ORDER BY {COMMIT_ORDER}
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_seen
    FROM (SELECT DISTINCT * FROM quote_changes WHERE {IS_WRITE}))
SELECT *, (epoch_us(newest_seen) - epoch_us(quoted_at)) // 1000000 AS behind_seconds
FROM seen WHERE quoted_at < newest_seen"""

REJECTED_BARS = f"""
WITH judged AS (
    SELECT *, CASE
        WHEN trade_date IS NULL THEN 'no_date'
        WHEN trade_date NOT IN (SELECT trade_date FROM trading_days) THEN 'not_trading_day'
        WHEN ({" AND ".join(map(positive, BAR_PRICES))}) IS NOT TRUE THEN 'bad_price'
        WHEN open_price NOT BETWEEN low_price AND high_price OR close_price NOT BETWEEN low_price AND high_price
            THEN 'bad_range'
        WHEN volume IS NULL OR volume < 0 THEN 'bad_volume' END AS fault
    FROM daily_bars)
SELECT {BAR_COLUMNS_SQL}, coalesce(fault, 'repeated') AS reason FROM judged
QUALIFY fault IS NOT NULL OR row_number() OVER (PARTITION BY symbol, trade_date, fault
    ORDER BY volume DESC, close_price DESC, open_price DESC, high_price DESC, low_price DESC) > 1"""

HISTORY_GAPS = """
WITH calendar AS (SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS n FROM trading_days),
covered AS (
    SELECT symbol, n, lead(n) OVER (PARTITION BY symbol ORDER BY n) AS next_n
    FROM (SELECT DISTINCT symbol, n FROM daily_bars JOIN calendar USING (trade_date) WHERE close_price IS NOT NULL))
SELECT symbol, opening.trade_date AS gap_start, closing.trade_date AS gap_end, next_n - covered.n - 1 AS missing_days
FROM covered JOIN calendar opening ON opening.n = covered.n + 1 JOIN calendar closing ON closing.n = next_n - 1
WHERE next_n > covered.n + 1"""

ENRICHED_QUOTES = f"""
WITH quotes AS (SELECT * REPLACE ({_normalize_code("symbol")} AS symbol) FROM stored_quotes),
closes AS (
    SELECT {_normalize_code("symbol")} AS symbol, trade_date, close_price FROM daily_bars
    WHERE {positive("close_price")} AND trade_date <= '2024-10-31')
SELECT symbol, nullif(regexp_replace(trim(short_name, ' '), ' +', ' ', 'g'), '') AS short_name,
    nullif({_normalize_code("currency")}, '') AS currency, if({positive("q.price")}, q.price, close_price) AS price,
    CASE WHEN {positive("q.price")} THEN 'quote' WHEN close_price > 0 THEN 'history' ELSE 'none' END AS price_source,
    quoted_at, sector
FROM {top_row_per_key("quotes", "symbol", ["quoted_at", "price", "short_name", "currency"])} q
LEFT JOIN {top_row_per_key("closes", "symbol", ["trade_date", "close_price"])} USING (symbol)
LEFT JOIN watchlist USING (symbol)"""

QUOTE_FRESHNESS = """
WITH seen AS (
    SELECT symbol,
        (SELECT max(quoted_at) FROM stored_quotes WHERE symbol = w.symbol AND price IS NOT NULL) AS last_quoted_at,
        (SELECT max(trade_date) FROM daily_bars
            WHERE symbol = w.symbol AND close_price IS NOT NULL AND trade_date <= '2024-10-31') AS last_bar_date
    FROM watchlist w)
SELECT *, CASE
    WHEN last_quoted_at IS NULL THEN if(last_bar_date IS NULL, 'no_data', 'no_quote')
    WHEN last_bar_date IS NULL THEN 'no_history'
    WHEN last_quoted_at < '2024-10-24' THEN 'stale_quote'
    WHEN last_bar_date < '2024-10-24' THEN 'stale_history'
    ELSE 'fresh' END AS freshness
FROM seen"""

QUOTE_OUTLIERS = f"""
WITH ticks AS {TICKS},
days AS (
    SELECT symbol, quote_date, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price
    FROM ticks GROUP BY ALL HAVING count(*) >= 3)
SELECT symbol, quoted_at, price, median_price FROM ticks JOIN days USING (symbol, quote_date)
WHERE price > 2 * median_price OR price < median_price / 2"""

TICKS_OUTSIDE_BARS = f"""
WITH bounds AS (
    SELECT symbol, trade_date AS quote_date, min(low_price) FILTER ({positive("low_price")}) AS bar_low,
        max(high_price) FILTER ({positive("high_price")}) AS bar_high
    FROM daily_bars GROUP BY ALL)
SELECT symbol, quote_date, count(*) AS ticks, bar_low, bar_high,
    if(bar_low + bar_high IS NULL, NULL, count(*) FILTER (price < bar_low OR price > bar_high)) AS ticks_outside
FROM {TICKS} LEFT JOIN bounds USING (symbol, quote_date) GROUP BY symbol, quote_date, bar_low, bar_high"""

FETCH_HEALTH = f"""
SELECT fetched_at::DATE AS fetch_date, count(*) AS requests,
    count(*) FILTER (outcome = 'accepted') AS accepted,
    count(*) FILTER (outcome = 'not_watched') AS unwatched,
    count(*) FILTER (outcome = 'bad_status') AS http_failures,
    requests - accepted - unwatched - http_failures AS bad_bodies,
    (SELECT count(*) FROM watchlist) - count(DISTINCT ticker) FILTER (outcome = 'accepted') AS tickers_missed
FROM {CLASSIFIED_RESPONSES} GROUP BY fetch_date"""

RESTATED_BARS = f"""
SELECT symbol, trade_date, first(close_price ORDER BY fetched_at, response_id, bar_no) AS first_close,
    last(close_price ORDER BY fetched_at, response_id, bar_no) AS last_close,
    count(*) AS times_seen, max(fetched_at) AS last_fetched_at
FROM {FETCHED_BARS} WHERE trade_date IS NOT NULL
GROUP BY symbol, trade_date HAVING first_close IS DISTINCT FROM last_close"""

PAYLOAD_FIELDS = f"""
WITH results AS (
    SELECT response_id, fetched_at, document -> '$.results[0]' AS result FROM {DOCUMENTS}
    WHERE http_status = 200 AND json_type(document, '$.results[0]') = 'OBJECT'),
fields AS (
    SELECT response_id, fetched_at, unnest(json_keys(result)) AS field_name, unnest(json_type(result, '$.*')) AS kind,
        generate_subscripts(json_keys(result), 1) AS place
    FROM results)
SELECT field_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind) END AS json_type,
    count(*) AS responses, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
    field_name IN ('symbol', 'shortName', 'currency', 'regularMarketPrice', 'fiftyTwoWeekRange', 'regularMarketTime',
        'historicalDataPrice') AS is_declared
FROM {top_row_per_key("fields", "response_id, field_name", ["place"])} GROUP BY ALL"""
