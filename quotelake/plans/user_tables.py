"""User-defined silver and gold tables, refreshed as tasks of the daily job."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from graphlib import TopologicalSorter
from importlib.resources.abc import Traversable
from typing import Literal

from quotelake.plans import bronze, gold, silver
from quotelake.sources.lake import Lake

_COMMENT_OR_STRING = re.compile(r"--[^\n]*|/\*.*?\*/|'(?:[^'\\]|\\.)*'", re.DOTALL)


@dataclass(frozen=True)
class UserTable:
    """A table defined by SQL: a row-wise query on one bronze table (silver), or a query on any lake tables (gold).

    If a silver query renames its source's key columns, ``keys`` holds their output names.
    """

    layer: Literal["silver", "gold"]
    name: str
    query: str
    keys: tuple[str, ...] = ()

    def __post_init__(self):
        if self.layer not in ("silver", "gold"):
            raise ValueError(
                f"a table of your own is silver or gold, not {self.layer!r}"
            )
        if self.layer == "silver" and len(self._sources()) != 1:
            raise ValueError(
                f"the query of {self.name!r} must read either bronze_quotes or bronze_history"
            )

    @classmethod
    def from_file(
        cls, layer: str, name: str, file: Traversable, keys: Sequence[str] = ()
    ) -> UserTable:
        """Load a table definition from a SQL file."""
        return cls(layer, name, file.read_text(encoding="utf-8"), tuple(keys))

    def reads(self, layer: str, name: str) -> bool:
        """Return whether the query references the given table, ignoring comments and string literals."""
        return f"{layer}_{name}".lower() in re.findall(
            r"\w+", _COMMENT_OR_STRING.sub(" ", self.query).lower()
        )

    def refresh(self, lake: Lake, as_of: date) -> None:
        """Sync a silver table from its own checkpoint, or overwrite a gold table."""
        if self.layer == "gold":
            gold.publish_query(lake, self.name, self.query, as_of)
        else:
            [source] = self._sources()
            silver.build_query_replica(
                lake, self.name, self.query, source, self.keys
            ).sync(lake.table("bronze", source))

    def _sources(self) -> list[str]:
        return [name for name in bronze.TABLES if self.reads("bronze", name)]


def sort_by_dependencies(tables: Sequence[UserTable]) -> list[UserTable]:
    """Sort tables topologically, dependencies first. Raises ``ValueError`` on a cycle or a duplicate table."""
    if len({(table.layer, table.name) for table in tables}) < len(tables):
        raise ValueError("a table of your own is given twice")
    dependencies = {
        table: [
            other
            for other in tables
            if other != table and table.reads(other.layer, other.name)
        ]
        for table in tables
    }
    return list(TopologicalSorter(dependencies).static_order())
