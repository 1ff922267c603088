"""Fixed dates and timestamps used by the built-in queries. The underlying jobs take these as arguments."""

from datetime import date, datetime

# Snapshot time of the stored quotes and bars, and the last trading day they cover.
SNAPSHOT_TIMESTAMP = datetime(2024, 11, 1)
LAST_STORED_DAY = date(2024, 10, 31)

# Start of the second batch of API responses, and the date of the last response.
SECOND_DELIVERY = datetime(2024, 11, 5)
LAST_FETCH_DAY = date(2024, 11, 7)

# Start of the second batch of changes, the last trading day in the feeds, and the start of that day's batch.
SECOND_FEED_DELIVERY = datetime(2024, 11, 11)
LAST_FEED_DAY = date(2024, 11, 28)
LAST_FEED_DELIVERY = datetime(2024, 11, 28)

RESTORE_POINT = datetime(2024, 10, 16)
TRAINING_CUTOFF = date(2024, 8, 1)
EXCHANGE_TIMEZONE = "America/Sao_Paulo"
