"""Normalization and parsing of quote text fields."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    greatest,
    least,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    translate,
    trim,
)

from quotelake.functions.columns import ColumnOrName

_NUMBER_PATTERN = r" *([0-9]+(?:[.,][0-9]+)?) *"
_RANGE_PATTERN = rf"\A{_NUMBER_PATTERN}-{_NUMBER_PATTERN}\z"


def normalize_code(code: ColumnOrName) -> Column:
    """Trim a ticker or currency code and uppercase its ASCII letters."""
    return translate(trim(code), string.ascii_lowercase, string.ascii_uppercase)


def collapse_spaces(text: ColumnOrName) -> Column:
    """Trim text and collapse consecutive spaces into one."""
    return regexp_replace(trim(text), " +", " ")


def empty_as_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def parse_range_bounds(text: ColumnOrName) -> tuple[Column, Column]:
    """Parse a range such as ``8.10 - 14,75``, in either order, into ``(low, high)``. Invalid input returns nulls."""
    bounds = [
        translate(regexp_extract(text, _RANGE_PATTERN, group), ",", ".").try_cast(
            "double"
        )
        for group in (1, 2)
    ]
    return least(*bounds), greatest(*bounds)
