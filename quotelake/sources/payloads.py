"""Parse stored quote API responses into typed quotes and daily bars.

Missing fields, mistyped fields and numbers that overflow a double become null without affecting other fields. All
parsing is done by Spark's JSON reader.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    from_json,
    get,
    lit,
    posexplode,
    regexp_extract,
    struct,
    transform,
    when,
)

from quotelake.functions.prices import is_finite
from quotelake.functions.times import UTC, epoch_to_local_date, parse_utc_timestamp
from quotelake.functions.variants import variant_as_double, variant_as_string
from quotelake.operators.joins import repartitioned_lookup_join, salted_lookup_join
from quotelake.operators.layout import repartition_if_small, estimate_num_tasks
from quotelake.schemas import BAR_VALUES, QUOTE_COLUMNS
from quotelake.sources.bodies import STRICT_JSON, with_first_result

# API field names for results and bars. String fields are declared as variant because Spark coerces any JSON value into
# a string field, whereas a variant preserves the original type.
QUOTE_FIELDS = (
    "symbol",
    "shortName",
    "currency",
    "regularMarketPrice",
    "fiftyTwoWeekRange",
    "regularMarketTime",
)
HISTORY_FIELD = "historicalDataPrice"
_BAR_NUMERIC_FIELDS = (
    "open: double, high: double, low: double, close: double, volume: bigint"
)
_BAR_FIELD_TO_COLUMN = dict(zip(("open", "high", "low", "close", "volume"), BAR_VALUES))

# Bar dates are almost always integers, so the fast path reads them as bigint. Any other type is a schema mismatch and
# the body is reparsed leniently. Only that fallback populates the result's extra field with the raw date strings.
_RAW_DATES_FIELD = "date_texts"
_BAR_SCHEMA = f"struct<date: bigint, {_BAR_NUMERIC_FIELDS}>"
_LENIENT_BAR_SCHEMA = f"struct<date: variant, {_BAR_NUMERIC_FIELDS}>"

# Price history is highly compressible: this many bytes on disk expand to about 40 MB once parsed.
_FILE_BYTES_PER_TASK = 2 * 2**20
_RESPONSES_PER_LOT = 1_000

ACCEPTED = "accepted"
FETCH_ORDER = ("fetched_at", "response_id")
BAR_ORDER = (*FETCH_ORDER, "bar_no")


def classify_responses(
    responses: DataFrame, watchlist: DataFrame, with_history: bool = True
) -> DataFrame:
    """Add the parsed ``result`` and an ``outcome`` (``accepted`` or the first rejection reason) to each response.

    Accepted responses get the ``symbol`` returned by the API, and their ``body`` is nulled as it is no longer needed.
    If ``with_history`` is false, bars are not decoded, which is much faster. Otherwise, large inputs are first
    repartitioned into fixed-size chunks, since a single input split can hold gigabytes of bars.
    """
    quote_ddl = ", ".join(f"{name}: variant" for name in QUOTE_FIELDS)

    def build_schema(bar_type: str) -> str:
        return (
            f"struct<{quote_ddl}, {HISTORY_FIELD}: array<{bar_type}>>"
            if with_history
            else f"struct<{quote_ddl}>"
        )

    def parse_leniently(result_json: Column) -> Column:
        result = from_json(result_json, build_schema("string"), STRICT_JSON)
        # Outside a lambda, ``withField`` would reparse the JSON once per retained field.
        return (
            get(transform(array(result), _with_lenient_bars), 0)
            if with_history
            else result
        )

    def with_null_raw_dates(result: Column) -> Column:
        return (
            result.withField(_RAW_DATES_FIELD, lit(None).cast("array<string>"))
            if with_history
            else result
        )

    def parse_responses(df: DataFrame) -> DataFrame:
        return with_first_result(
            df, build_schema(_BAR_SCHEMA), parse_leniently, with_null_raw_dates
        )

    tickers_df = watchlist.select(
        col("symbol").alias("ticker"), lit(True).alias("watched")
    )
    symbol = variant_as_string(col("result.symbol"))
    outcome = (
        when(col("watched").isNull(), "not_watched")
        .when(col("fault").isNotNull(), col("fault"))
        .when(symbol.isNull(), "no_symbol")
        .otherwise(ACCEPTED)
    )
    num_tasks = estimate_num_tasks(responses, _FILE_BYTES_PER_TASK)
    if (
        with_history
        and num_tasks > 2 * responses.sparkSession.sparkContext.defaultParallelism
    ):
        joined_df = parse_responses(
            repartitioned_lookup_join(
                responses, tickers_df, ["ticker"], num_tasks, _RESPONSES_PER_LOT
            )
        )
    else:
        joined_df = salted_lookup_join(
            parse_responses(repartition_if_small(responses)),
            tickers_df,
            ["ticker"],
            like=responses,
        )
    classified_df = joined_df.select(
        *responses.columns, outcome.alias("outcome"), "result"
    )
    is_accepted = _is_accepted()
    return classified_df.withColumns(
        {"symbol": when(is_accepted, symbol), "body": when(~is_accepted, col("body"))}
    )


def deduplicate_responses(classified_df: DataFrame) -> DataFrame:
    """Return accepted responses deduplicated by ID. Doing this before exploding the bars shuffles far fewer rows."""
    return classified_df.filter(_is_accepted()).dropDuplicates(["response_id"])


def get_rejected_responses(classified_df: DataFrame) -> DataFrame:
    """Return the rejected responses with their rejection ``reason``."""
    return classified_df.filter(~_is_accepted()).select(
        "response_id",
        "ticker",
        "fetched_at",
        "http_status",
        "body",
        col("outcome").alias("reason"),
    )


def quotes(classified_df: DataFrame) -> DataFrame:
    """Extract the quote from each accepted response, along with ``response_id`` and ``fetched_at``."""
    return extract_quote_records(classified_df, with_history=False).select(
        "response_id", "fetched_at", *QUOTE_COLUMNS
    )


def extract_quote_records(
    classified_df: DataFrame, with_history: bool = True
) -> DataFrame:
    """Return one quote per accepted response, optionally with a ``history`` array of bars in payload order."""
    result = col("result")
    columns = [
        col("symbol"),
        variant_as_string(result["shortName"]).alias("short_name"),
        variant_as_string(result["currency"]).alias("currency"),
        _finite_or_null(variant_as_double(result["regularMarketPrice"])).alias("price"),
        variant_as_string(result["fiftyTwoWeekRange"]).alias("range_52w"),
        parse_utc_timestamp(variant_as_string(result["regularMarketTime"])).alias(
            "quoted_at"
        ),
    ]
    if with_history:
        history = transform(
            result[HISTORY_FIELD],
            lambda bar, i: _build_bar_struct(bar, get(result[_RAW_DATES_FIELD], i)),
        )
        columns.append(history.alias("history"))
    return classified_df.filter(_is_accepted()).select(
        "response_id", "fetched_at", *columns
    )


def bars(classified_df: DataFrame, zone: str = UTC) -> DataFrame:
    """Explode accepted responses into one row per bar. ``bar_no`` is 1-based; ``trade_date`` is null if unparseable."""
    exploded_bars = posexplode(col("result")[HISTORY_FIELD]).alias("index", "bar")
    exploded_df = classified_df.filter(_is_accepted()).select(
        *FETCH_ORDER, "symbol", exploded_bars
    )
    return exploded_df.select(
        "response_id",
        (col("index") + 1).alias("bar_no"),
        "fetched_at",
        "symbol",
        epoch_to_local_date(col("bar.date"), zone).alias("trade_date"),
        *_bar_values(col("bar")),
    )


def _is_accepted() -> Column:
    return col("outcome") == ACCEPTED


def _bar_values(bar: Column) -> list[Column]:
    return [
        _finite_or_null(bar[api_field]).alias(col_name)
        for api_field, col_name in _BAR_FIELD_TO_COLUMN.items()
    ]


def _finite_or_null(number: Column) -> Column:
    return when(is_finite(number.cast("double")), number)


def _build_bar_struct(bar: Column, raw_date: Column) -> Column:
    return struct(
        coalesce(raw_date, bar["date"].cast("string")).alias("bar_epoch"),
        *_bar_values(bar),
    )


def _with_lenient_bars(result: Column) -> Column:
    parsed_bars = transform(
        result[HISTORY_FIELD],
        lambda bar: from_json(bar, _LENIENT_BAR_SCHEMA, STRICT_JSON),
    )
    normalized_result = result.withField(
        HISTORY_FIELD, transform(parsed_bars, _with_integer_date)
    )
    return normalized_result.withField(
        _RAW_DATES_FIELD, transform(result[HISTORY_FIELD], _extract_raw_date)
    )


def _with_integer_date(bar: Column) -> Column:
    number = variant_as_double(bar["date"])
    digits = regexp_extract(variant_as_string(bar["date"]), r"\A[0-9]+\z", 0)
    return bar.withField(
        "date",
        coalesce(when(F.abs(number) < 2.0**63, floor(number)), digits.try_cast("long")),
    )


def _extract_raw_date(bar_text: Column) -> Column:
    """Return a bar's raw date text if it is a JSON string or an integer of any length, otherwise null."""
    variant_date, raw_date = (
        from_json(bar_text, f"date {dtype}", STRICT_JSON)["date"]
        for dtype in ("variant", "string")
    )
    return coalesce(
        variant_as_string(variant_date), when(raw_date.rlike(r"\A-?[0-9]+\z"), raw_date)
    )
