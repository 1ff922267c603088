"""DuckDB reference SQL for the ``feeds`` queries."""

from quotelake.queries.common_sql import (
    BAR_COLUMNS_SQL,
    COMMIT_ORDER,
    DATED_BAR_CHANGES,
    IS_WRITE,
    LATEST_QUOTES,
    QUOTE_COLUMNS_SQL,
    latest_changes,
    apply_changes_sql,
    silver_quote_columns,
    upsert_sql,
)

_METADATA = "_change_type, _commit_version, _commit_timestamp"
_QUOTES = ("stored_quotes", "quote_changes", "symbol", QUOTE_COLUMNS_SQL)
_BARS = ("daily_bars", "bar_changes", "symbol, trade_date", BAR_COLUMNS_SQL)


def _merge_pairs(target: str, feed: str, keys: str, columns: str) -> str:
    """Build SQL pairing each row before (``was``) and after (``now``) merging one batch of changes."""
    return f"""(SELECT was, CASE
            WHEN _change_type = 'delete' THEN NULL
            WHEN _change_type = 'update_postimage' OR was IS NULL THEN sent
            ELSE was END AS now
        FROM (SELECT {keys}, struct_pack({columns}) AS was FROM {target})
        FULL JOIN (SELECT {keys}, _change_type, struct_pack({columns}) AS sent FROM {latest_changes(feed, keys)})
            USING ({keys}))"""


def _state_pairs(snapshot: str, feed: str, keys: str, columns: str) -> str:
    """Build SQL pairing each key's row before (``was``) and after (``now``) applying a change feed."""
    return f"""(SELECT was, now FROM (SELECT {keys}, struct_pack({columns}) AS was FROM {snapshot})
        FULL JOIN (SELECT {keys}, struct_pack({columns}) AS now FROM {apply_changes_sql(snapshot, feed, keys, columns)})
            USING ({keys}))"""


def _images(pairs: str) -> str:
    return f"""SELECT unnest(was), if(now IS NULL, 'delete', 'update_preimage') AS _change_type
        FROM {pairs} WHERE was IS NOT NULL AND was IS DISTINCT FROM now
        UNION ALL SELECT unnest(now), if(was IS NULL, 'insert', 'update_postimage')
        FROM {pairs} WHERE now IS NOT NULL AND was IS DISTINCT FROM now"""


MERGED_QUOTES = (
    f"SELECT unnest(now) FROM {_merge_pairs(*_QUOTES)} WHERE now IS NOT NULL"
)
MERGED_HISTORY = f"SELECT unnest(now) FROM {_merge_pairs(*_BARS)} WHERE now IS NOT NULL"
QUOTE_MERGE_EFFECTS = _images(_merge_pairs(*_QUOTES))
HISTORY_MERGE_EFFECTS = _images(_merge_pairs(*_BARS))
MERGED_SILVER_QUOTES = f"SELECT {silver_quote_columns()} FROM ({MERGED_QUOTES})"
MERGED_SILVER_HISTORY = (
    f"SELECT symbol, trade_date, close_price AS price FROM ({MERGED_HISTORY})"
)

UPSERTED_QUOTES = f"""
WITH writes AS (SELECT * FROM quote_changes WHERE {IS_WRITE})
SELECT * FROM {upsert_sql("stored_quotes", latest_changes("writes", "symbol"), "symbol", QUOTE_COLUMNS_SQL)}"""

HISTORY_WITH_MISSING_BARS = f"""
SELECT {BAR_COLUMNS_SQL} FROM daily_bars
UNION ALL SELECT {BAR_COLUMNS_SQL} FROM {DATED_BAR_CHANGES} ANTI JOIN daily_bars USING (symbol, trade_date) WHERE {IS_WRITE}
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY {COMMIT_ORDER}) = 1"""

BAR_CHANGES_WITHOUT_PREIMAGES = (
    "SELECT * FROM bar_changes WHERE _change_type <> 'update_preimage'"
)

SILVER_QUOTE_FEED = f"""
SELECT change_id, {silver_quote_columns()}, {_METADATA} FROM quote_changes WHERE _change_type <> 'update_preimage'"""

SILVER_HISTORY_FEED = f"SELECT change_id, symbol, trade_date, close_price AS price, {_METADATA} FROM bar_changes"

LATEST_QUOTE_CHANGES = f"SELECT * FROM {latest_changes('quote_changes', 'symbol')}"

LATEST_SILVER_HISTORY_CHANGES = (
    f"SELECT * FROM {latest_changes(f'({SILVER_HISTORY_FEED})', 'symbol, trade_date')}"
)

COMPACTED_BAR_FEED = f"""
WITH counted AS (
    SELECT *, count(DISTINCT change_id) OVER (PARTITION BY symbol, trade_date) - 1 AS superseded
    FROM ({BAR_CHANGES_WITHOUT_PREIMAGES}))
SELECT * FROM {latest_changes("counted", "symbol, trade_date")}"""

HISTORY_SNAPSHOT_DIFF = f"""
WITH prices AS (
    SELECT symbol, trade_date, max(close_price) FILTER (WHERE isfinite(close_price)) AS price
    FROM daily_bars WHERE trade_date IS NOT NULL GROUP BY ALL),
feed AS (SELECT *, CASE WHEN isfinite(close_price) THEN close_price END AS price FROM {DATED_BAR_CHANGES})
{_images(_state_pairs("prices", "feed", "symbol, trade_date", "symbol, trade_date, price"))}"""

QUOTES_SNAPSHOT_DIFF = _images(
    _state_pairs(LATEST_QUOTES, "quote_changes", "symbol", QUOTE_COLUMNS_SQL)
)

QUOTE_VERSIONS = f"""
WITH states AS (
    SELECT DISTINCT *, (short_name, currency, price, _change_type = 'delete') AS state
    FROM quote_changes WHERE _change_type <> 'update_preimage'),
marked AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER feed AS starts, lead(_commit_timestamp) OVER feed AS next_commit
    FROM states WINDOW feed AS (PARTITION BY symbol ORDER BY {COMMIT_ORDER})),
numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY symbol ORDER BY {COMMIT_ORDER})::BIGINT AS version_no
    FROM marked WHERE _change_type <> 'delete')
SELECT symbol, version_no, short_name, currency, price, min(_commit_timestamp) AS valid_from,
    CASE WHEN count(next_commit) = count(*) THEN max(next_commit) END AS valid_to
FROM numbered GROUP BY ALL"""

CLOSING_QUOTE_SNAPSHOTS = f"""
WITH moments AS {latest_changes("quote_changes", "symbol, _commit_timestamp")},
spans AS (
    SELECT *, lead(_commit_timestamp, 1, 'infinity') OVER (PARTITION BY symbol ORDER BY _commit_timestamp) AS ends_at
    FROM moments)
SELECT trade_date, symbol, price, quoted_at, _commit_timestamp AS committed_at
FROM spans JOIN trading_days ON _commit_timestamp <= closes_at AND closes_at < ends_at
WHERE _change_type <> 'delete'"""
