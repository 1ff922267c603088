"""Data quality reports on quote API responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    count,
    count_distinct,
    count_if,
    element_at,
    explode,
    from_json,
    map_keys,
    map_values,
    max_by,
    min_by,
    regexp_replace,
    reverse,
    struct,
    transform,
    transform_values,
    try_parse_json,
    when,
)

from quotelake.functions.times import to_local_date
from quotelake.functions.variants import json_type
from quotelake.operators.layout import repartition_if_small
from quotelake.schemas import BAR_KEYS
from quotelake.sources import payloads
from quotelake.sources.bodies import STRING_CONTENT_PATTERN, with_first_result


def summarize_fetch_health(responses: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return daily counts of requests by outcome and of watchlist tickers with no accepted response."""
    classified_df = payloads.classify_responses(
        responses, watchlist, with_history=False
    )
    requests = classified_df.select(
        "response_id",
        to_local_date("fetched_at").alias("fetch_date"),
        "ticker",
        "outcome",
    ).distinct()
    outcome = col("outcome")
    daily_counts = requests.groupBy("fetch_date").agg(
        count("*").alias("requests"),
        count_if(outcome == payloads.ACCEPTED).alias("accepted"),
        count_if(outcome == "not_watched").alias("unwatched"),
        count_if(outcome == "bad_status").alias("http_failures"),
        count_if(outcome.isin("bad_json", "no_result", "no_symbol")).alias(
            "bad_bodies"
        ),
        count_distinct(when(outcome == payloads.ACCEPTED, col("ticker"))).alias(
            "refreshed"
        ),
    )
    watchlist_size = watchlist.agg(count("*")).scalar()
    return daily_counts.withColumn(
        "tickers_missed", watchlist_size - col("refreshed")
    ).drop("refreshed")


def find_restated_bars(responses: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return bars whose close price differs between the first and the latest fetch."""
    accepted_df = payloads.deduplicate_responses(
        payloads.classify_responses(responses, watchlist)
    )
    fetched_bars = payloads.bars(accepted_df).filter(col("trade_date").isNotNull())
    sort_key = struct(*payloads.BAR_ORDER)
    summary = fetched_bars.groupBy(*BAR_KEYS).agg(
        min_by("close_price", sort_key).alias("first_close"),
        max_by("close_price", sort_key).alias("last_close"),
        count("*").alias("times_seen"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    return summary.filter(~col("first_close").eqNullSafe(col("last_close")))


def detect_schema_drift(responses: DataFrame) -> DataFrame:
    """Report each field and JSON type in the responses' first results, when it was seen, and whether it is declared."""
    parsed_df = with_first_result(
        repartition_if_small(responses),
        "map<string, variant>",
        _parse_fields_with_empty_values,
    )
    field_names = map_keys("result")
    field_types = transform(map_values("result"), json_type)
    observed_schemas = (
        parsed_df.filter(col("fault").isNull())
        .select(
            "response_id",
            "fetched_at",
            field_names.alias("names"),
            field_types.alias("types"),
        )
        .distinct()
        .groupBy("names", "types")
        .agg(
            count("*").alias("responses"),
            F.min("fetched_at").alias("first"),
            F.max("fetched_at").alias("last"),
        )
    )
    # For duplicate JSON keys, use the type of the last occurrence.
    last_type = element_at(
        "types", -array_position(reverse("names"), col("field_name")).cast("int")
    )
    return (
        observed_schemas.withColumn("field_name", explode(array_distinct("names")))
        .groupBy("field_name", last_type.alias("json_type"))
        .agg(
            F.sum("responses").alias("responses"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
        .withColumn(
            "is_declared",
            col("field_name").isin(*payloads.QUOTE_FIELDS, payloads.HISTORY_FIELD),
        )
    )


def _parse_fields_with_empty_values(text: Column) -> Column:
    """Parse JSON fields as variants, emptying strings, arrays and objects because variants reject duplicate keys."""
    stripped_json = regexp_replace(
        text,
        rf'("{STRING_CONTENT_PATTERN}"\s*:)|("){STRING_CONTENT_PATTERN}(")',
        "$1$2$3",
    )

    def to_placeholder_variant(_name: Column, value: Column) -> Column:
        empty_json = (
            when(value == "", '""')
            .when(value.startswith("["), "[]")
            .when(value.startswith("{"), "{}")
        )
        return try_parse_json(empty_json.otherwise(value))

    return transform_values(
        from_json(stripped_json, "map<string, string>"), to_placeholder_variant
    )
