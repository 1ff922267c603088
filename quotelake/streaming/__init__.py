"""Structured Streaming jobs. State is stored in tables, so late-arriving data is never dropped."""
