"""Shared DuckDB SQL fragments for expected results. Price arithmetic uses 128-bit integers."""

from collections.abc import Sequence

QUOTE_COLUMNS_SQL = "symbol, short_name, currency, price, range_52w, quoted_at"
BAR_COLUMNS_SQL = (
    "symbol, trade_date, open_price, high_price, low_price, close_price, volume"
)
COMMIT_ORDER = "_commit_timestamp, _commit_version, change_id"
COMMIT_ORDER_DESC = "_commit_timestamp DESC, _commit_version DESC, change_id DESC"
IS_WRITE = "_change_type IN ('insert', 'update_postimage')"


def positive(value: str) -> str:
    """Build a predicate that checks whether ``value`` is positive and finite."""
    return f"({value} > 0 AND isfinite({value}))"


def to_micros(price: str) -> str:
    """Build an expression that converts a price to integer millionths, or null if it is not finite."""
    return f"(try_cast({price} AS DECIMAL(30, 6)) * 1000000)::HUGEINT"


def round_to_two_decimals(hundredths: str, divisor: str) -> str:
    """Build an expression that rounds ``hundredths / divisor`` half away from zero, then divides by 100."""
    magnitude = (
        f"(2 * abs({hundredths}) + abs({divisor})) // (2 * abs(nullif({divisor}, 0)))"
    )
    return f"((sign({hundredths}) * sign({divisor}) * ({magnitude}))::DOUBLE / 100)"


def mean_price(price: str, clause: str = "") -> str:
    """Build an expression for the rounded mean price, with an optional FILTER or OVER clause."""
    return round_to_two_decimals(
        f"sum({to_micros(price)}) {clause}",
        f"10000 * count({to_micros(price)}) {clause}",
    )


def percent_change(price: str, base: str) -> str:
    """Build an expression for the rounded percent change from ``base`` to ``price``."""
    return round_to_two_decimals(
        f"10000 * ({to_micros(price)} - {to_micros(base)})", to_micros(base)
    )


def pct_vs_average_columns(price: str) -> str:
    """Build the ``pct_vs_<n>d`` select list from the 7-, 30- and 90-day average columns."""
    return ", ".join(
        f"{percent_change(price, f'avg_{n}d')} AS pct_vs_{n}d" for n in (7, 30, 90)
    )


def averages(bars: str, as_of: str) -> str:
    """Build a subquery for each symbol's 7-, 30- and 90-day trailing average close."""
    lookback_filters = {
        n: f"FILTER (WHERE trade_date >= DATE '{as_of}' - {n})" for n in (90, 30, 7)
    }
    avg_cols = ", ".join(
        f"{mean_price('close_price', clause)} AS avg_{n}d"
        for n, clause in lookback_filters.items()
    )
    return f"(SELECT symbol, {avg_cols} FROM {bars} GROUP BY symbol)"


def variation(bars: str, quotes: str, as_of: str) -> str:
    """Build a subquery for each quote's percent change from its symbol's trailing averages."""
    return f"""(SELECT symbol, price AS current_price, {pct_vs_average_columns("price")}
        FROM {quotes} JOIN {averages(bars, as_of)} USING (symbol))"""


def silver_quote_columns(timestamp: str = "quoted_at") -> str:
    """Build the select list for silver quotes."""
    return f"symbol, price, ({timestamp})::DATE AS quote_date, strftime({timestamp}, '%H:%M:%S') AS quote_time"


def latest_changes(feed: str, keys: str) -> str:
    """Build a subquery for the latest change per key, excluding pre-images."""
    return f"""(SELECT * FROM {feed} WHERE _change_type <> 'update_preimage'
        QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {COMMIT_ORDER_DESC}) = 1)"""


def apply_changes_sql(target: str, feed: str, keys: str, columns: str) -> str:
    """Build a subquery that applies only the latest change per key in ``feed`` to ``target``."""
    return f"""(SELECT {columns} FROM {target} ANTI JOIN {latest_changes(feed, keys)} USING ({keys})
        UNION ALL SELECT {columns} FROM {latest_changes(feed, keys)} WHERE _change_type <> 'delete')"""


def upsert_sql(target: str, source: str, keys: str, columns: str) -> str:
    """Build a subquery that upserts ``source`` into ``target``, updating every row with a matching key."""
    return f"""(SELECT {columns} FROM {target} ANTI JOIN {source} USING ({keys})
        UNION ALL SELECT {columns} FROM {source} LEFT JOIN (SELECT {keys} FROM {target}) USING ({keys}))"""


def top_row_per_key(relation: str, keys: str, order_cols: Sequence[str]) -> str:
    """Build a subquery for the top row per key, ordered by ``order_cols`` descending with nulls last."""
    order_by = ", ".join(f"{column} DESC NULLS LAST" for column in order_cols)
    return f"(SELECT * FROM {relation} QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order_by}) = 1)"


DATED_BAR_CHANGES = "(SELECT * FROM bar_changes WHERE trade_date IS NOT NULL)"
SYNCED_QUOTES = apply_changes_sql(
    "stored_quotes", "quote_changes", "symbol", QUOTE_COLUMNS_SQL
)
SYNCED_BARS = apply_changes_sql(
    "daily_bars", DATED_BAR_CHANGES, "symbol, trade_date", BAR_COLUMNS_SQL
)
LATEST_QUOTES = top_row_per_key(
    "stored_quotes",
    "symbol",
    ["quoted_at", "price", "short_name", "currency", "range_52w"],
)

TICKS = f"""(SELECT DISTINCT symbol, quoted_at, price, quoted_at::DATE AS quote_date FROM quote_changes
    WHERE {IS_WRITE} AND quoted_at IS NOT NULL AND {positive("price")})"""

CLOSES = f"""(SELECT symbol, trade_date, max(close_price) AS price FROM daily_bars
    WHERE trade_date IS NOT NULL AND {positive("close_price")} GROUP BY ALL)"""

RETURNS = f"""(SELECT *, price / lag(price) OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS daily_return
    FROM {CLOSES})"""

CLIPPED_RETURNS = f"""(SELECT symbol, trade_date, greatest(least(daily_return, 0.2), -0.2) AS r
    FROM {RETURNS} WHERE daily_return IS NOT NULL)"""
