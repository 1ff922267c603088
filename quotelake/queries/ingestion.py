"""Queries that ingest stored API responses into the source layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quotelake.functions.times import utc_timestamp_lit
from quotelake.plans import ingest
from quotelake.queries.dates import EXCHANGE_TIMEZONE, SECOND_DELIVERY
from quotelake.schemas import BAR_COLUMNS, CHANGE_TYPE, COMMIT_TIMESTAMP, QUOTE_COLUMNS
from quotelake.scratch import cached
from quotelake.sources import payloads
from quotelake.sources.inputs import Inputs
from quotelake.sources.lake import Lake


def payload_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify responses as accepted or rejected, quarantining rejected ones with their body and reason."""
    lake = Lake.scratch(spark)
    outcomes_table = lake.table("source", "response_outcomes")
    with cached(
        _load_classified_responses(spark, data_dir, with_history=False).drop("result")
    ) as classified:
        ingest.quarantine_rejected(lake, classified)
        outcomes_table.replace(
            classified.select("response_id", "ticker", "outcome", "symbol").distinct()
        )
    return outcomes_table.read()


def payload_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate accepted responses and parse each into a typed quote with an array of daily bars."""
    return payloads.extract_quote_records(
        payloads.deduplicate_responses(_load_classified_responses(spark, data_dir))
    ).drop("fetched_at")


def payload_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every fetched bar with its response ID and array position."""
    return payloads.bars(
        payloads.deduplicate_responses(_load_classified_responses(spark, data_dir))
    ).drop("fetched_at")


def current_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quote from each accepted response, with a parsed timestamp and no history."""
    return payloads.quotes(
        _load_classified_responses(spark, data_dir, with_history=False)
    ).distinct()


def history_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct fetched bars, with trade dates in the exchange time zone."""
    return (
        payloads.bars(_load_classified_responses(spark, data_dir), EXCHANGE_TIMEZONE)
        .select(*BAR_COLUMNS)
        .distinct()
    )


def ingest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each symbol's last fetched quote into the stored quotes."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    lake.table("source", "quotes").replace(inputs.read("stored_quotes"))
    ingest.ingest(
        lake, inputs.read("api_responses"), inputs.read("watchlist"), ["quotes"]
    )
    return lake.table("source", "quotes").read()


def ingest_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert fetched bars that are missing from the stored history."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    lake.table("source", "history").replace(inputs.read("daily_bars"))
    ingest.ingest(
        lake, inputs.read("api_responses"), inputs.read("watchlist"), ["history"]
    )
    return lake.table("source", "history").read()


def history_restate_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate the stored history by upserting the latest fetched version of each bar."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    lake.table("source", "history").replace(inputs.read("daily_bars"))
    return ingest.restate_history(
        lake, _load_classified_responses(spark, data_dir)
    ).read()


def create_or_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the source quotes table from the first response batch, then merge in the second."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    for batch in split_response_batches(inputs.read("api_responses")):
        ingest.ingest(lake, batch, inputs.read("watchlist"), ["quotes"])
    return lake.table("source", "quotes").read()


def quote_change_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture the changes from upserting responses sequentially, in a feed that a replica can stream."""
    feed = ingest.capture_quote_changes(
        Lake.scratch(spark),
        _load_classified_responses(spark, data_dir, with_history=False),
    )
    return feed.read().select(
        "response_id", *QUOTE_COLUMNS, CHANGE_TYPE, COMMIT_TIMESTAMP
    )


def split_response_batches(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split responses by fetch time into batches for the first and second job runs."""
    is_first_batch = col("fetched_at") < utc_timestamp_lit(SECOND_DELIVERY)
    return responses.filter(is_first_batch), responses.filter(~is_first_batch)


def _load_classified_responses(
    spark: SparkSession, data_dir: str, with_history: bool = True
) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return payloads.classify_responses(
        inputs.read("api_responses"), inputs.read("watchlist"), with_history
    )
