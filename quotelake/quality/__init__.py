"""Data quality and pipeline health checks."""
