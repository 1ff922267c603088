"""DuckDB SQL equivalents of the final tables produced by ``streams``."""

from quotelake.queries.common_sql import (
    QUOTE_COLUMNS_SQL,
    SYNCED_BARS,
    TICKS,
    averages,
    top_row_per_key,
    latest_changes,
    percent_change,
)
from quotelake.queries.ingestion_sql import FETCHED_QUOTES
from quotelake.queries.prices_sql import PRIOR_AVERAGES

BAR_CHANGE_ARCHIVE = """
SELECT DISTINCT *, _commit_timestamp::DATE AS commit_date FROM bar_changes WHERE _commit_version >= 0"""

QUOTE_CHANGE_ARCHIVE = """
SELECT DISTINCT *, _commit_timestamp::DATE AS commit_date FROM quote_changes WHERE _commit_version >= 0"""

QUOTES_FROM_FEED = f"SELECT {QUOTE_COLUMNS_SQL} FROM {latest_changes('quote_changes', 'symbol')} WHERE _change_type <> 'delete'"

LATEST_QUOTES_BY_MARKET_TIME = f"""
SELECT {QUOTE_COLUMNS_SQL}, response_id
FROM {top_row_per_key(FETCHED_QUOTES, "symbol", ["quoted_at", "fetched_at", "response_id"])}"""

FETCH_OUTAGES = """
WITH failures AS (
    SELECT DISTINCT response_id, ticker, fetched_at, http_status FROM api_responses
    WHERE http_status IS DISTINCT FROM 200),
marked AS (
    SELECT *, fetched_at > lag(fetched_at) OVER (PARTITION BY ticker ORDER BY fetched_at) + INTERVAL 5 MINUTES AS opens
    FROM failures)
SELECT ticker, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS failures,
    count(*) FILTER (http_status = 429) AS throttled
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY ticker ORDER BY fetched_at) AS outage FROM marked)
GROUP BY ticker, outage"""

AVERAGES_AFTER_FEED = f"SELECT * FROM {averages(SYNCED_BARS, '2024-11-28')}"

TICK_HISTORY = f"SELECT * FROM {TICKS}"

QUOTE_CANDLES = f"""
SELECT symbol, time_bucket(INTERVAL 15 MINUTES, quoted_at) AS window_start,
    first(price ORDER BY quoted_at, price) AS open_price, max(price) AS high_price, min(price) AS low_price,
    last(price ORDER BY quoted_at, price) AS close_price, count(*) AS ticks
FROM {TICKS} GROUP BY ALL"""

SLIDING_AVERAGES = f"""
SELECT symbol, quote_date - age::INT AS window_start, count(*) AS ticks, avg(price) AS avg_price
FROM (SELECT *, unnest(range(7)) AS age FROM {TICKS}) GROUP BY ALL"""

VARIATION_ALERTS = f"""
WITH compared AS (
    SELECT *, {percent_change("price", "avg_30d")} AS pct
    FROM {TICKS} JOIN {PRIOR_AVERAGES} USING (symbol, quote_date) WHERE avg_30d > 0)
SELECT symbol, quote_date, if(pct > 0, 'above', 'below') AS direction, quoted_at, price, avg_30d, pct
FROM compared WHERE abs(pct) >= 10
QUALIFY row_number() OVER (PARTITION BY symbol, quote_date, direction ORDER BY quoted_at, price) = 1"""

PRICE_MOVES = f"""
WITH images AS (SELECT DISTINCT * FROM quote_changes WHERE isfinite(price) AND price >= 0.01)
SELECT pre.change_id AS pre_change_id, post.change_id AS post_change_id, symbol, _commit_timestamp,
    pre.price AS old_price, post.price AS new_price, {percent_change("post.price", "pre.price")} AS move_pct
FROM images pre JOIN images post USING (symbol, _commit_version, _commit_timestamp)
WHERE pre._change_type = 'update_preimage' AND post._change_type = 'update_postimage' AND abs(move_pct) >= 2"""
