"""Column expressions for words, lines and arrays that run in time linear in the text length."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    lit,
    regexp_extract_all,
    sequence,
    split,
    transform,
    translate,
    when,
)

from quotelake.functions.columns import ColumnOrName

SPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_as_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def find_all_matches(text: ColumnOrName, pattern: str) -> Column:
    """Return all regex matches in order. Null input returns an empty array."""
    return regexp_extract_all(null_as_empty(text), lit(pattern), 0)


def words(text: ColumnOrName) -> Column:
    """Split text into words on ASCII whitespace. Null input returns an empty array."""
    return find_all_matches(text, WORD_PATTERN)


def split_lines(text: ColumnOrName) -> Column:
    """Split text on line feeds. Null input returns one empty line."""
    return split(null_as_empty(text), "\n")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it on each loop iteration."""
    return transform(array(value), lambda x: body(x))[0]


def index_range(count: Column) -> Column:
    """Return an array of the integers from 0 to ``count`` (exclusive)."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def total(values: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to each array element and return the sum as a long."""
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + func(x))
