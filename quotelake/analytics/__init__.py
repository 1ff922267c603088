"""Market analytics implemented as DataFrame transformations.

A ``history`` argument is silver history (``symbol``, ``trade_date``, ``price``), which may contain duplicates and
invalid values. It is aggregated to one row per symbol and day before any window function runs, so each per-symbol
window is bounded by the number of calendar days regardless of the symbol's row count.
"""
