"""The envelope of an API response, ``{"results": [{...}]}``, of which only the first result counts."""

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    exists,
    from_json,
    get,
    inline,
    lit,
    regexp_replace,
    struct,
    transform,
    when,
)

from quotelake.functions.columns import ColumnOrName

HTTP_OK = 200

# Options for Spark's JSON reader: accept only standard JSON, and flag records that do not match the schema.
STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}

# Matches the contents of a JSON string, excluding the enclosing quotes.
STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'
_JSON_STRING_PATTERN = rf'(:\s*+"{STRING_CONTENT_PATTERN}"|"{STRING_CONTENT_PATTERN}"(?=\s*+:))|("){STRING_CONTENT_PATTERN}(")'

# Randomized like a multipart boundary, so this field name cannot collide with a body. Never included in the output.
_SENTINEL = f"mark_{secrets.token_hex(16)}"


def has_failed() -> Column:
    """Check whether a request timed out or returned a non-200 status."""
    return ~col("http_status").eqNullSafe(HTTP_OK)


def with_first_result(
    responses: DataFrame,
    schema: str,
    fallback_parser: Callable[[Column], Column],
    widen: Callable[[Column], Column] = lambda result: result,
) -> DataFrame:
    """Add each body's first ``result``, parsed with ``schema``, and a ``fault`` code for responses without one.

    A body that matches the schema is parsed once. Spark discards an entire array if one element has the wrong type,
    so for other bodies the first result is extracted as raw JSON and passed to ``fallback_parser``. String elements
    of arrays are emptied first, so that a string containing JSON is not mistaken for an object. If ``fallback_parser``
    returns a wider type than ``schema``, ``widen`` converts the other results to that type.
    """
    document = col("_document")
    sanitized_body = regexp_replace("body", _JSON_STRING_PATTERN, "$1$2$3")
    matches_schema = document["misfit"].isNull()
    results = _get_results(document)
    raw_results = _get_results(_parse_body(sanitized_body, "string"))
    # Spark may continue past a syntax error in a field that it decodes, but not in one that it skips.
    is_valid = when(matches_schema, _is_single_object(document)).otherwise(
        exists(array(_parse_body("body", None)), _is_single_object)
    )
    result_count = when(matches_schema, array_size(results)).otherwise(
        array_size(raw_results)
    )
    fault = (
        when(has_failed(), "bad_status")
        .when(~is_valid.eqNullSafe(True), "bad_json")
        .when(coalesce(result_count, lit(0)) == 0, "no_result")
    )
    # Bind the raw JSON to a lambda argument so it is extracted once, however often ``fallback_parser`` references it.
    fallback_result = get(
        transform(
            F.slice(raw_results, 1, 1), lambda raw_json: fallback_parser(raw_json)
        ),
        0,
    )
    result = when(matches_schema, widen(get(results, 0))).otherwise(fallback_result)
    parsed = _with_columns_evaluated_once(
        responses, _document=_parse_body("body", schema)
    )
    return _with_columns_evaluated_once(parsed, fault=fault, result=result).drop(
        "_document"
    )


def _parse_body(body: ColumnOrName, result_schema: str | None) -> Column:
    """Parse a body into a ``values`` array between two sentinels. Without ``result_schema``, skip all its fields.

    Spark ignores anything after the first JSON value, so the body is wrapped in an array whose closing sentinel is
    reached only if the body is complete and has no trailing content. A body that closes the array itself leaves
    that sentinel outside the array.
    """
    sentinel = f'{{"{_SENTINEL}":true}}'
    wrapped_body = when(
        ~has_failed(),
        concat(lit(f'{{"values":[{sentinel},'), body, lit(f",{sentinel}]}}")),
    )
    results_ddl = f", results: array<{result_schema}>" if result_schema else ""
    return from_json(
        wrapped_body,
        f"values array<struct<{_SENTINEL}: boolean{results_ddl}>>, misfit string",
        STRICT_JSON,
    )


def _is_single_object(document: Column) -> Column:
    """Check whether a body parsed without errors to exactly one object between the sentinels."""
    values = document["values"]
    has_single_value = (
        (array_size(values) == 3)
        & get(values, 0)[_SENTINEL]
        & get(values, 2)[_SENTINEL]
    )
    return document["misfit"].isNull() & has_single_value & get(values, 1).isNotNull()


def _get_results(document: Column) -> Column:
    return get(document["values"], 1)["results"]


def _with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Like ``withColumns``, but use a generator so predicate pushdown does not repeat the parsing in each filter."""
    return df.select(
        "*",
        inline(
            array(struct(*[column.alias(name) for name, column in columns.items()]))
        ),
    )
