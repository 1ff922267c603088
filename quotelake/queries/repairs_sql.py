"""DuckDB SQL equivalents of the queries in ``repairs``."""

from quotelake.queries.common_sql import (
    BAR_COLUMNS_SQL,
    COMMIT_ORDER,
    DATED_BAR_CHANGES,
    LATEST_QUOTES,
    averages,
    pct_vs_average_columns,
)
from quotelake.queries.ingestion_sql import RESTATED_HISTORY

LATEST_QUOTE_PER_SYMBOL = f"SELECT * FROM {LATEST_QUOTES}"

CORRECTED_QUOTES = (
    "SELECT * REPLACE (if(symbol = 'ZUVEX11', 50, price) AS price) FROM stored_quotes"
)

BARS_WITH_ORDERED_RANGES = """
SELECT * REPLACE (
    if(high_price < low_price, low_price, high_price) AS high_price,
    if(high_price < low_price, high_price, low_price) AS low_price)
FROM daily_bars"""

WATCHED_BARS = "SELECT * FROM daily_bars WHERE symbol IN (SELECT symbol FROM watchlist)"

RESTORED_HISTORY = f"""
WITH undone AS (
    SELECT * FROM {DATED_BAR_CHANGES}
    WHERE _change_type <> 'update_postimage' AND _commit_timestamp >= '2024-10-16' AND _commit_timestamp < '2024-11-01'
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY {COMMIT_ORDER}) = 1)
SELECT {BAR_COLUMNS_SQL} FROM daily_bars ANTI JOIN undone USING (symbol, trade_date)
UNION ALL SELECT {BAR_COLUMNS_SQL} FROM undone WHERE _change_type <> 'insert'"""

GOLD_AFTER_REPAIRS = f"""
WITH bars AS (FROM ({RESTATED_HISTORY}) WHERE trade_date IS NULL OR symbol IN (SELECT symbol FROM watchlist)),
    quotes AS (SELECT symbol, if(symbol = 'ZUVEX11', 50, price) AS price FROM {LATEST_QUOTES})
SELECT symbol, quotes.symbol IS NOT NULL AS has_quote, price AS current_price, avg_90d, avg_30d, avg_7d,
    {pct_vs_average_columns("price")}
FROM {averages("bars", "2024-10-31")} LEFT JOIN quotes USING (symbol)"""
