"""Data sources and sinks: API payloads, input files and lake tables."""
