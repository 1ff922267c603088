"""Helpers for passing input rows through an operator without column name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    inline,
    md5,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)


def pack_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``columns``, so temporary names cannot collide with them."""
    return df.select(
        struct("*").alias("row"),
        *[value.alias(name) for name, value in columns.items()]
    )


def unpack_rows(df: DataFrame, *result_cols: str) -> DataFrame:
    """Reverse ``pack_rows`` and add ``result_cols``, replacing any input columns with the same names."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    return df.select(
        *(columns | {name.lower(): col(name) for name in result_cols}).values()
    )


def document_key() -> Column:
    """Return a 16-byte hash key of a row's id and text. It is never null and is shared only by duplicate rows."""
    text_hash = when(col("text").isNotNull(), xxhash64("text"))
    return unhex(md5(to_json(struct("doc_id", text_hash.alias("text")))))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of an expensive struct as columns, evaluating it once per row regardless of downstream filters."""
    return df.select("*", inline(array(struct_col)))
