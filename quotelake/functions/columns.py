"""Helpers for writing column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Return a Column from either a Column or a column name, as Spark's built-in functions accept both."""
    return F.col(col) if isinstance(col, str) else col


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, truncated towards zero."""
    return call_function("div", dividend, lit(divisor))


def has_multiple_values(col: ColumnOrName) -> Column:
    """Return an aggregate that checks whether a group has more than one distinct value.

    Unlike a variance check, this is not affected by floating-point error.
    """
    return F.min(col) < F.max(col)
