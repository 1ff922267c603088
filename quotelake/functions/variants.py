"""Type-strict accessors for JSON values stored as variants."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    is_variant_null,
    lower,
    schema_of_variant,
    try_variant_get,
    when,
)


def variant_as_string(value: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def variant_as_double(value: Column) -> Column:
    """Return the value as a double if it is a JSON number, otherwise null."""
    return when(
        ~schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def json_type(value: Column) -> Column:
    """Return the JSON type name: ``string``, ``number``, ``boolean``, ``array``, ``object`` or ``null``."""
    schema = schema_of_variant(value)
    return (
        when(value.isNull() | is_variant_null(value), "null")
        # Checking for a first element avoids schema inference on a long array, which scans every element.
        .when(
            try_variant_get(value, "$[0]", "variant").isNotNull()
            | schema.startswith("ARRAY"),
            "array",
        )
        .when(schema.startswith("OBJECT"), "object")
        .when(schema.isin("STRING", "BOOLEAN"), lower(schema))
        .otherwise("number")
    )
