"""Built-in queries that run each job and report against a directory of input tables.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables use a new lake in
the session's checkpoint directory and return the written data. Each module has a companion ``<module>_sql`` that
defines the expected results in DuckDB SQL for the tests.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    "ingestion",
    "layers",
    "drills",
    "repairs",
    "feeds",
    "quality",
    "prices",
    "streams",
    "models",
)


def catalog() -> dict[str, Query]:
    """Return all built-in queries, keyed by function name."""
    modules = [importlib.import_module(f"{__name__}.{name}") for name in _MODULES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(member).parameters
    }
