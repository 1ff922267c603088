"""DuckDB reference SQL for the ``prices`` queries."""

from quotelake.queries.common_sql import (
    CLOSES,
    RETURNS,
    TICKS,
    pct_vs_average_columns,
    top_row_per_key,
    mean_price,
    positive,
)
from quotelake.schemas import BAR_PRICES


def trailing_window(days: int) -> str:
    """Build an OVER clause for a per-symbol window that looks back ``days`` calendar days."""
    return f"OVER (PARTITION BY symbol ORDER BY trade_date RANGE INTERVAL {days} DAYS PRECEDING)"


def _prior_mean(days: int) -> str:
    return mean_price(
        "close_price",
        f"FILTER (trade_date BETWEEN quote_date - {days} AND quote_date - 1)",
    )


def _ema(span: int) -> str:
    alpha = f"2 / {span + 1}"
    return f"list_reduce(so_far, lambda ema, price: {alpha} * price + (1 - {alpha}) * ema) AS ema_{span}"


PRIOR_AVERAGES = f"""(SELECT symbol, quote_date, {", ".join(f"{_prior_mean(n)} AS avg_{n}d" for n in (7, 30, 90))}
    FROM (SELECT DISTINCT symbol, quote_date FROM {TICKS}) JOIN daily_bars USING (symbol)
    GROUP BY symbol, quote_date)"""

DATED_AVERAGES = f"""
SELECT DISTINCT symbol, trade_date AS as_of,
    {", ".join(f"{mean_price('close_price', trailing_window(n))} AS avg_{n}d" for n in (90, 30, 7))}
FROM daily_bars WHERE trade_date IS NOT NULL"""

DATED_VARIATION = f"""
SELECT symbol, quoted_at, price, {pct_vs_average_columns("price")} FROM {TICKS} JOIN {PRIOR_AVERAGES} USING (symbol, quote_date)"""

AVERAGE_CROSSOVERS = f"""
WITH averaged AS (
    SELECT symbol, trade_date, {mean_price("price", trailing_window(7))} AS avg_7d,
        {mean_price("price", trailing_window(30))} AS avg_30d
    FROM {CLOSES})
SELECT symbol, trade_date, if(avg_7d > avg_30d, 'up', 'down') AS direction, avg_7d, avg_30d
FROM averaged WHERE avg_7d <> avg_30d
QUALIFY direction <> lag(direction) OVER (PARTITION BY symbol ORDER BY trade_date)"""

EXPONENTIAL_AVERAGES = f"""
SELECT symbol, trade_date, {", ".join(map(_ema, (7, 30, 90)))}
FROM (SELECT symbol, trade_date, list(price) OVER (PARTITION BY symbol ORDER BY trade_date) AS so_far FROM {CLOSES})"""

FILLED_HISTORY = f"""
WITH closes AS {CLOSES},
wanted AS (
    SELECT symbol, trade_date
    FROM (SELECT symbol, min(trade_date) AS listed, max(trade_date) AS delisted FROM closes GROUP BY symbol)
    JOIN trading_days ON trade_date BETWEEN listed AND delisted)
SELECT w.symbol, w.trade_date, price, c.trade_date AS price_date, c.trade_date <> w.trade_date AS is_filled
FROM wanted w ASOF JOIN closes c ON w.symbol = c.symbol AND w.trade_date >= c.trade_date"""

SPLIT_ADJUSTED_HISTORY = f"""
WITH announced AS (
    SELECT * FROM corporate_actions
    WHERE action_type = 'split' AND {positive("split_ratio")} AND effective_date <= '2024-10-31')
SELECT c.symbol, trade_date, price, coalesce(product(split_ratio), 1) AS split_factor,
    price / split_factor AS adjusted_price
FROM {CLOSES} c LEFT JOIN {top_row_per_key("announced", "symbol, effective_date", ["action_id"])} s
    ON c.symbol = s.symbol AND effective_date > trade_date
GROUP BY c.symbol, trade_date, price"""

SYMBOL_LINEAGE = f"""
WITH RECURSIVE renames AS (SELECT * FROM corporate_actions WHERE action_type = 'rename' AND new_symbol <> symbol),
successors AS {top_row_per_key("renames", "symbol", ["effective_date", "action_id"])},
symbols AS (SELECT symbol FROM daily_bars UNION SELECT symbol FROM renames UNION SELECT new_symbol FROM renames),
lineage (symbol, current_symbol, hops) AS (
    SELECT symbol, symbol, 0 FROM symbols ANTI JOIN successors USING (symbol)
    UNION ALL SELECT s.symbol, current_symbol, hops + 1 FROM lineage l JOIN successors s ON new_symbol = l.symbol)
SELECT symbol, current_symbol, hops,
    if(hops IS NULL, NULL, sum(coalesce(bars, 0)) OVER (PARTITION BY current_symbol))::BIGINT AS lineage_bars
FROM symbols LEFT JOIN lineage USING (symbol)
LEFT JOIN (SELECT symbol, count(*) AS bars FROM daily_bars GROUP BY symbol) USING (symbol)"""

_BAR_RANK = ["volume", "close_price", "open_price", "high_price", "low_price"]

PERIOD_BARS = f"""
WITH usable AS (SELECT * FROM daily_bars WHERE trade_date IS NOT NULL AND {" AND ".join(map(positive, BAR_PRICES))}),
best AS {top_row_per_key("usable", "symbol, trade_date", _BAR_RANK)}
SELECT symbol, period_type, date_trunc(period_type, trade_date)::DATE AS period_start,
    arg_min(open_price, trade_date) AS open_price, max(high_price) AS high_price, min(low_price) AS low_price,
    arg_max(close_price, trade_date) AS close_price, coalesce(sum(volume) FILTER (volume > 0), 0)::BIGINT AS volume,
    count(*) AS bar_count
FROM (SELECT *, unnest(['week', 'month']) AS period_type FROM best) GROUP BY ALL"""

CHANGE_ON_PREVIOUS_CLOSE = f"""
SELECT t.symbol, quoted_at, t.price, trade_date AS previous_date, c.price AS previous_close,
    (t.price - c.price) / c.price * 100 AS change_pct
FROM {TICKS} t ASOF LEFT JOIN {CLOSES} c ON t.symbol = c.symbol AND quote_date > trade_date"""

TIME_WEIGHTED_PRICES = f"""
WITH timed AS (
    SELECT *, epoch_us(lead(quoted_at) OVER (PARTITION BY symbol, quote_date ORDER BY quoted_at, price))
        - epoch_us(quoted_at) AS weight
    FROM {TICKS})
SELECT symbol, quote_date, count(*) AS ticks,
    coalesce(sum(price * weight) / nullif(sum(weight), 0), last(price ORDER BY quoted_at, price)) AS weighted_price
FROM timed GROUP BY ALL"""

ROLLING_VOLATILITY = f"""
SELECT symbol, trade_date, daily_return, stddev_samp(daily_return) {trailing_window(30)} AS volatility_30d,
    stddev_samp(daily_return) {trailing_window(90)} AS volatility_90d
FROM {RETURNS}"""

MAX_DRAWDOWN = f"""
WITH days AS (SELECT *, max(price) OVER (PARTITION BY symbol ORDER BY trade_date) AS peak FROM {CLOSES}),
deepest AS (SELECT * FROM days QUALIFY price / peak - min(price / peak) OVER (PARTITION BY symbol) <= 1e-12),
troughs AS (SELECT * FROM deepest QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY trade_date) = 1)
SELECT symbol, 1 - t.price / t.peak AS drawdown,
    min(d.trade_date) FILTER (t.price < t.peak AND d.price = t.peak) AS peak_date,
    min(t.trade_date) FILTER (t.price < t.peak) AS trough_date,
    min(d.trade_date) FILTER (t.price < t.peak AND d.price >= t.peak AND d.trade_date > t.trade_date) AS recovery_date
FROM troughs t JOIN days d USING (symbol) GROUP BY ALL"""
