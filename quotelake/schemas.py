"""Schemas and change feed constants shared across jobs.

All timestamps are UTC values stored as ``timestamp_ntz``, so results do not depend on the session time zone.
"""

QUOTE_KEYS = ("symbol",)
QUOTE_VALUES = ("short_name", "currency", "price", "range_52w", "quoted_at")
QUOTE_COLUMNS = (*QUOTE_KEYS, *QUOTE_VALUES)
QUOTES_SCHEMA = "symbol string, short_name string, currency string, price double, range_52w string, quoted_at timestamp_ntz"

BAR_KEYS = ("symbol", "trade_date")
BAR_PRICES = ("open_price", "high_price", "low_price", "close_price")
BAR_VALUES = (*BAR_PRICES, "volume")
BAR_COLUMNS = (*BAR_KEYS, *BAR_VALUES)
BARS_SCHEMA = (
    "symbol string, trade_date date, open_price double, high_price double, low_price double, "
    "close_price double, volume bigint"
)

RESPONSES_SCHEMA = "response_id bigint, ticker string, fetched_at timestamp_ntz, http_status int, body string"
WATCHLIST_SCHEMA = "symbol string, sector string, peer_group_id bigint"
TRADING_DAYS_SCHEMA = "trade_date date, closes_at timestamp_ntz"
CORPORATE_ACTIONS_SCHEMA = "action_id bigint, symbol string, action_type string, effective_date date, split_ratio double, new_symbol string"

CHANGE_ID = "change_id"
CHANGE_TYPE = "_change_type"
COMMIT_VERSION = "_commit_version"
COMMIT_TIMESTAMP = "_commit_timestamp"
CHANGE_METADATA_SCHEMA = (
    f"{CHANGE_TYPE} string, {COMMIT_VERSION} bigint, {COMMIT_TIMESTAMP} timestamp_ntz"
)
COMMIT_ORDER = (COMMIT_TIMESTAMP, COMMIT_VERSION, CHANGE_ID)

# CHANGE_TYPE values. Inserts and post-images contain new values; pre-images and deletes contain old values.
INSERT = "insert"
PREIMAGE = "update_preimage"
POSTIMAGE = "update_postimage"
DELETE = "delete"

QUOTE_CHANGES_SCHEMA = f"{CHANGE_ID} bigint, {QUOTES_SCHEMA}, {CHANGE_METADATA_SCHEMA}"
BAR_CHANGES_SCHEMA = f"{CHANGE_ID} bigint, {BARS_SCHEMA}, {CHANGE_METADATA_SCHEMA}"

# Replica metadata column, hidden from readers. Stores the feed ``position`` of the last change applied
# to the row and a ``deleted`` tombstone flag.
APPLIED_COLUMN = "_applied"
