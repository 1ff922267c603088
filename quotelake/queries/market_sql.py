"""DuckDB reference SQL for the ``market`` queries with exact results."""

from quotelake.queries.common_sql import (
    CLIPPED_RETURNS,
    CLOSES,
    LATEST_QUOTES,
    averages,
    top_row_per_key,
    mean_price,
    percent_change,
    positive,
)
from quotelake.queries.prices_sql import trailing_window

_VARIATION_BY_WINDOW = f"""(SELECT symbol, window_days, price, {percent_change("price", "average")} AS pct
    FROM (SELECT symbol, price, unnest([7, 30, 90]) AS window_days, unnest([avg_7d, avg_30d, avg_90d]) AS average
        FROM {LATEST_QUOTES} JOIN {averages("daily_bars", "2024-10-31")} USING (symbol))
    WHERE {positive("price")} AND average > 0)"""

TOP_MOVERS = f"""
SELECT window_days, if(pct > 0, 'above', 'below') AS direction,
    row_number() OVER (PARTITION BY window_days, direction ORDER BY abs(pct) DESC, symbol)::INT AS place,
    symbol, price AS current_price, pct
FROM {_VARIATION_BY_WINDOW} WHERE pct <> 0 QUALIFY place <= 10"""

SECTOR_VARIATION_ROLLUP = f"""
SELECT CASE grouping(sector, peer_group_id) WHEN 0 THEN 'peer_group' WHEN 1 THEN 'sector' ELSE 'all' END AS scope_name,
    sector, peer_group_id, count(*) AS symbols, count(*) FILTER (pct > 0) AS above, median(pct) AS median_pct
FROM {_VARIATION_BY_WINDOW} JOIN watchlist USING (symbol) WHERE window_days = 30
GROUP BY ROLLUP (sector, peer_group_id) HAVING count(*) > 0"""

MARKET_BREADTH = f"""
WITH days AS (
    SELECT *, lag(price) OVER (PARTITION BY symbol ORDER BY trade_date) AS previous,
        {mean_price("price", trailing_window(30))} AS average
    FROM {CLOSES}),
counts AS (
    SELECT trade_date, count(*) AS symbols, count(*) FILTER (price > previous) AS advancers,
        count(*) FILTER (price < previous) AS decliners, count(*) FILTER (price > average) AS above_avg_30d
    FROM days GROUP BY trade_date)
SELECT *, sum(advancers - decliners) OVER (ORDER BY trade_date)::BIGINT AS advance_decline FROM counts"""

RANGE_52W_POSITION = f"""
WITH parsed AS (
    SELECT symbol, price, CASE WHEN regexp_full_match(range_52w, ' *[0-9]+([.,][0-9]+)? *- *[0-9]+([.,][0-9]+)? *')
        THEN list_sort(string_split(replace(range_52w, ',', '.'), '-')::DOUBLE[]) END AS ends
    FROM {top_row_per_key("stored_quotes", "symbol", ["quoted_at", "price", "range_52w"])}),
seen AS (
    SELECT symbol, min(close_price) AS seen_low, max(close_price) AS seen_high FROM daily_bars
    WHERE {positive("close_price")} AND trade_date BETWEEN '2023-11-02' AND '2024-10-31' GROUP BY symbol)
SELECT symbol, price, ends[1] AS range_low, ends[2] AS range_high,
    CASE WHEN isfinite(price) AND ends[1] < ends[2] THEN (price - ends[1]) / (ends[2] - ends[1]) END AS range_position,
    seen_low, seen_high
FROM parsed LEFT JOIN seen USING (symbol)"""

SECTOR_INDEX = f"""
SELECT sector, trade_date, count(*) AS members,
    100 * product(1 + avg(r)) OVER (PARTITION BY sector ORDER BY trade_date) AS index_level
FROM {CLIPPED_RETURNS} JOIN watchlist USING (symbol) WHERE sector IS NOT NULL GROUP BY sector, trade_date"""

MARKET_BETA = f"""
SELECT symbol, count(*) AS return_days,
    CASE WHEN min(m) = max(m) THEN NULL WHEN min(r) = max(r) THEN 0 ELSE regr_slope(r, m) END AS beta,
    CASE WHEN min(m) < max(m) AND min(r) < max(r) THEN corr(r, m) END AS correlation
FROM (SELECT *, avg(r) OVER (PARTITION BY trade_date) AS m FROM {CLIPPED_RETURNS})
GROUP BY symbol HAVING count(*) >= 30"""

PEER_CORRELATIONS = f"""
WITH peers AS (SELECT * FROM {CLIPPED_RETURNS} JOIN watchlist USING (symbol))
SELECT peer_group_id, a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS shared_days, corr(a.r, b.r) AS correlation
FROM peers a JOIN peers b USING (peer_group_id, trade_date) WHERE a.symbol < b.symbol
GROUP BY ALL HAVING count(*) >= 60 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r)"""

CORRELATION_CLUSTERS = f"""
WITH RECURSIVE strong AS MATERIALIZED (SELECT * FROM ({PEER_CORRELATIONS}) WHERE correlation >= 0.7),
links AS (SELECT symbol_a AS here, symbol_b AS there FROM strong UNION ALL SELECT symbol_b, symbol_a FROM strong),
reach (symbol, reached) AS (
    SELECT symbol, symbol FROM watchlist UNION SELECT symbol, there FROM reach JOIN links ON reached = here)
SELECT symbol, min(reached) AS cluster_symbol, count(*) AS cluster_size FROM reach GROUP BY symbol"""
