"""A lakehouse for market quotes on plain PySpark and Parquet."""

__version__ = "0.2.0"
