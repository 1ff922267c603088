"""DuckDB reference SQL for the ``layers`` queries."""

from quotelake.queries.common_sql import (
    BAR_COLUMNS_SQL,
    QUOTE_COLUMNS_SQL,
    SYNCED_BARS,
    SYNCED_QUOTES,
    averages,
    pct_vs_average_columns,
    top_row_per_key,
    positive,
    apply_changes_sql,
    silver_quote_columns,
    variation,
)
from quotelake.queries.ingestion_sql import (
    FIRST_FETCHED_BARS,
    INGESTED_HISTORY,
    INGESTED_QUOTES,
    LAST_FETCHED_QUOTES,
)

_EXCHANGE_TIME = "timezone('America/Sao_Paulo', timezone('UTC', quoted_at))"

STORED_QUOTES = f"SELECT {QUOTE_COLUMNS_SQL} FROM stored_quotes"
STORED_BARS = f"SELECT {BAR_COLUMNS_SQL} FROM daily_bars"

SYNCED_BRONZE_QUOTES = f"SELECT * FROM {SYNCED_QUOTES}"
SYNCED_BRONZE_HISTORY = f"SELECT * FROM {SYNCED_BARS}"

SILVER_QUOTES = f"SELECT {silver_quote_columns()} FROM stored_quotes"
SILVER_QUOTES_IN_EXCHANGE_TIMEZONE = (
    f"SELECT {silver_quote_columns(_EXCHANGE_TIME)} FROM stored_quotes"
)
SILVER_HISTORY = "SELECT symbol, trade_date, close_price AS price FROM daily_bars"

SYNCED_SILVER_QUOTES = f"SELECT {silver_quote_columns()} FROM {SYNCED_QUOTES}"
SYNCED_SILVER_QUOTES_IN_EXCHANGE_TIMEZONE = (
    f"SELECT {silver_quote_columns(_EXCHANGE_TIME)} FROM {SYNCED_QUOTES}"
)
SYNCED_SILVER_HISTORY = (
    f"SELECT symbol, trade_date, close_price AS price FROM {SYNCED_BARS}"
)

PRICED_QUOTES_AND_TURNOVER = f"""
SELECT 'priced_quotes' AS table_name, symbol AS ticker, quoted_at::DATE AS day, price AS amount
FROM {SYNCED_QUOTES} WHERE price > 0
UNION ALL SELECT 'turnover', symbol, trade_date, close_price * volume
FROM {SYNCED_BARS} WHERE close_price > 0 AND volume > 0"""

TRAILING_AVERAGES = (
    f"SELECT * FROM {averages('daily_bars', '2024-10-31')} ORDER BY symbol"
)
PRICE_VARIATION = f"SELECT * FROM {variation('daily_bars', 'stored_quotes', '2024-10-31')} ORDER BY symbol"

MONTHLY_RANGE = f"""
SELECT symbol, price AS current_price, min(close_price) AS low_30d, max(close_price) AS high_30d,
    count(*) AS closes_30d, price > max(close_price) AS is_new_high
FROM daily_bars JOIN {top_row_per_key(f"({SILVER_QUOTES})", "symbol", ["quote_date", "quote_time", "price"])}
    USING (symbol)
WHERE trade_date BETWEEN '2024-10-01' AND '2024-10-31' AND close_price > 0
GROUP BY symbol, price"""

GOLD_FROM_RESPONSES = f"""
SELECT symbol, price AS current_price, avg_90d, avg_30d, avg_7d, {pct_vs_average_columns("price")}
FROM {LAST_FETCHED_QUOTES} JOIN {averages(FIRST_FETCHED_BARS, "2024-11-07")} USING (symbol)"""

VARIATION_AFTER_INGEST = f"SELECT * FROM {variation(f'({INGESTED_HISTORY})', f'({INGESTED_QUOTES})', '2024-11-07')}"

LIQUIDITY_FROM_RESPONSES = f"""
SELECT symbol, price AS current_price, count(*) AS traded_days, max(trade_date) AS last_trade_date,
    avg(close_price * volume) AS avg_turnover
FROM {FIRST_FETCHED_BARS} LEFT JOIN {LAST_FETCHED_QUOTES} USING (symbol)
WHERE {positive("close_price")} AND volume > 0 AND trade_date >= DATE '2024-11-07' - 30
GROUP BY symbol, price"""


def _changes(before: str, after: str) -> str:
    """Build SQL to diff snapshots by symbol: an update if each has exactly one row, otherwise deletes and inserts."""
    return f"""(SELECT * EXCLUDE (is_new),
            if(count_if(is_new) OVER own = 1 AND count(*) OVER own = 2,
                if(is_new, 'update_postimage', 'update_preimage'), if(is_new, 'insert', 'delete')) AS _change_type
        FROM (SELECT *, false AS is_new FROM {before} UNION ALL SELECT *, true FROM {after})
        SEMI JOIN ((FROM {before} EXCEPT ALL FROM {after}) UNION ALL (FROM {after} EXCEPT ALL FROM {before})) USING (symbol)
        WINDOW own AS (PARTITION BY symbol))"""


BRONZE_QUOTE_CHANGES = f"""
WITH early AS (FROM quote_changes WHERE _commit_timestamp < '2024-11-28'),
    loaded AS ({STORED_QUOTES}),
    once AS {apply_changes_sql("loaded", "early", "symbol", QUOTE_COLUMNS_SQL)},
    twice AS {SYNCED_QUOTES}
SELECT 1 AS run_no, * FROM {_changes("loaded", "once")} UNION ALL SELECT 2, * FROM {_changes("once", "twice")}"""

GOLD_CHANGES = f"""
WITH averages_1 AS {averages("daily_bars", "2024-10-31")},
    averages_2 AS {averages(SYNCED_BARS, "2024-11-28")},
    variation_1 AS {variation("daily_bars", "stored_quotes", "2024-10-31")},
    variation_2 AS {variation(SYNCED_BARS, SYNCED_QUOTES, "2024-11-28")}
SELECT * EXCLUDE (_change_type), _change_type FROM (
    SELECT 1 AS run_no, 'averages' AS table_name, *, 'insert' AS _change_type FROM averages_1
    UNION ALL BY NAME SELECT 1 AS run_no, 'variation' AS table_name, *, 'insert' AS _change_type FROM variation_1
    UNION ALL BY NAME SELECT 2 AS run_no, 'averages' AS table_name, * FROM {_changes("averages_1", "averages_2")}
    UNION ALL BY NAME SELECT 2 AS run_no, 'variation' AS table_name, * FROM {_changes("variation_1", "variation_2")})"""
