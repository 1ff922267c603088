"""Streaming jobs that consume API responses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from quotelake.functions.times import floor_minutes, seconds_between
from quotelake.operators.latest import latest_per_key
from quotelake.scratch import cached
from quotelake.sources import payloads
from quotelake.sources.bodies import has_failed
from quotelake.sources.lake import Lake
from quotelake.sources.sinks import append_unseen, aggregate_new_rows, replace_by_key
from quotelake.sources.tables import Table
from quotelake.streaming.runner import process_available_batches

_MARKET_TIME_ORDER = ("quoted_at", *payloads.FETCH_ORDER)
_TOO_MANY_REQUESTS = 429


def upsert_latest_quotes(
    lake: Lake, responses: DataFrame, watchlist: DataFrame
) -> Table:
    """Upsert the latest quote per symbol by market time, so a stale response never overwrites a newer one."""
    table = lake.table("source", "live_quotes")

    def process_batch(batch_df: DataFrame) -> None:
        with cached(
            payloads.classify_responses(batch_df, watchlist, with_history=False)
        ) as classified_df:
            append_unseen(
                lake.table("quarantine", "live_responses"),
                payloads.get_rejected_responses(classified_df),
                ["response_id"],
            )
            latest_df = latest_per_key(
                payloads.quotes(classified_df), ["symbol"], _MARKET_TIME_ORDER
            )
            replace_by_key(table, latest_df, ["symbol"], newer_by=_MARKET_TIME_ORDER)

    process_available_batches(responses, table.progress(), process_batch)
    return table


def track_outages(lake: Lake, responses: DataFrame, gap_minutes: int = 5) -> Table:
    """Sessionize each ticker's failed requests into outages, ending after more than ``gap_minutes`` without a failure.

    A late-arriving failure may extend an outage or merge two outages.
    """
    failures_table = lake.table("silver", "failed_requests")
    outages_table = lake.table("gold", "fetch_outages")

    def build_intervals(new_failures_df: DataFrame) -> DataFrame:
        # Failures in one gap-sized window share an outage. Pre-aggregating keeps the sort small, even for a burst.
        grouped = new_failures_df.groupBy(
            "ticker", floor_minutes("fetched_at", gap_minutes).alias("period")
        )
        return grouped.agg(
            F.min("fetched_at").alias("started_at"),
            F.max("fetched_at").alias("ended_at"),
            count("*").alias("failures"),
            count_if(col("http_status") == _TOO_MANY_REQUESTS).alias("throttled"),
        ).drop("period")

    def merge_intervals(intervals_df: DataFrame) -> DataFrame:
        ticker_window = Window.partitionBy("ticker").orderBy("started_at", "ended_at")
        prev_max_end = F.max("ended_at").over(
            ticker_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        sessionized_df = intervals_df.withColumn(
            "opens", seconds_between(prev_max_end, "started_at") > gap_minutes * 60
        ).withColumn("outage", count_if("opens").over(ticker_window))
        agg_exprs = [
            F.min("started_at"),
            F.max("ended_at"),
            F.sum("failures"),
            F.sum("throttled"),
        ]
        return (
            sessionized_df.groupBy("ticker", "outage")
            .agg(*agg_exprs)
            .drop("outage")
            .toDF(*intervals_df.columns)
        )

    def process_batch(batch_df: DataFrame) -> None:
        append_unseen(failures_table, batch_df, ["response_id"])
        aggregate_new_rows(
            outages_table,
            failures_table,
            build_intervals,
            merge_intervals,
            "ticker",
            f"gaps of {gap_minutes} minutes",
        )

    failed_df = responses.filter(has_failed()).drop("body")
    process_available_batches(failed_df, outages_table.progress(), process_batch)
    return outages_table
