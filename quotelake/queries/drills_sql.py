"""Expected results for ``drills`` in DuckDB SQL."""

from quotelake.queries.common_sql import (
    BAR_COLUMNS_SQL,
    DATED_BAR_CHANGES,
    SYNCED_BARS,
    SYNCED_QUOTES,
    apply_changes_sql,
)
from quotelake.queries.ingestion_sql import FETCHED_QUOTES, FIRST_FETCHED_BARS

ROW_COUNTS_AROUND_FAILURE = f"""
WITH bars AS {FIRST_FETCHED_BARS},
arrivals AS (
    SELECT 'quotes' AS kind, min(fetched_at) AS fetched_at FROM {FETCHED_QUOTES} GROUP BY symbol
    UNION ALL SELECT 'history', fetched_at FROM bars
    UNION ALL SELECT 'gold', min(fetched_at) FROM bars GROUP BY symbol),
stored (layer, table_name, kind) AS (VALUES
    ('source', 'quotes', 'quotes'), ('source', 'history', 'history'),
    ('bronze', 'quotes', 'quotes'), ('bronze', 'history', 'history'),
    ('silver', 'quotes', 'quotes'), ('silver', 'history', 'history'),
    ('gold', 'averages', 'gold'), ('gold', 'variation', 'gold'))
SELECT layer, table_name,
    count(fetched_at) FILTER (WHERE layer IN ('source', 'bronze') OR fetched_at < '2024-11-05') AS rows_at_failure,
    count(fetched_at) AS rows_at_end
FROM stored LEFT JOIN arrivals USING (kind) GROUP BY ALL"""

TOTALS_PER_SYNC_RUN = f"""
WITH early AS (SELECT * FROM {DATED_BAR_CHANGES} WHERE _commit_timestamp < '2024-11-11')
SELECT 1 AS run_no,
    (SELECT count(DISTINCT change_id) FROM bar_changes WHERE _commit_timestamp < '2024-11-11') AS new_changes,
    count(*) AS table_rows, coalesce(sum(volume), 0)::BIGINT AS total_volume
FROM {apply_changes_sql("daily_bars", "early", "symbol, trade_date", BAR_COLUMNS_SQL)}
UNION ALL SELECT 2, (SELECT count(DISTINCT change_id) FROM bar_changes WHERE _commit_timestamp >= '2024-11-11'),
    count(*), coalesce(sum(volume), 0)::BIGINT FROM {SYNCED_BARS}
UNION ALL SELECT 3, 0, count(*), coalesce(sum(volume), 0)::BIGINT FROM {SYNCED_BARS}"""

RELOADED_AND_REPLAYED_QUOTES = f"""
SELECT 'reloaded' AS stage, symbol, price, quoted_at FROM stored_quotes
UNION ALL SELECT 'replayed', symbol, price, quoted_at FROM {SYNCED_QUOTES}"""
