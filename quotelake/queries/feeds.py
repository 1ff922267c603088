"""Queries that merge, compact and replay the quote and bar change feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from quotelake.analytics import versions
from quotelake.functions.prices import is_finite
from quotelake.operators import changes, merge
from quotelake.operators.joins import has_non_null_key
from quotelake.operators.latest import earliest_per_key, latest_per_key
from quotelake.plans import silver
from quotelake.plans.maintenance import QUOTE_RANK_COLUMNS
from quotelake.schemas import BAR_KEYS, QUOTE_KEYS
from quotelake.sources.inputs import Inputs
from quotelake.sources.lake import Lake


def quote_changes_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all quote changes as one batch. Inserts never overwrite an existing symbol."""
    inputs = Inputs(spark, data_dir)
    return changes.apply_changes(
        inputs.read("stored_quotes"), inputs.read("quote_changes"), QUOTE_KEYS
    ).rows()


def history_changes_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all bar changes as one batch. Inserts never overwrite existing rows, and null dates never match."""
    inputs = Inputs(spark, data_dir)
    return changes.apply_changes(
        inputs.read("daily_bars"), inputs.read("bar_changes"), BAR_KEYS
    ).rows()


def quote_merge_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quotes inserted, updated and deleted by ``quote_changes_merge``."""
    inputs = Inputs(spark, data_dir)
    return changes.apply_changes(
        inputs.read("stored_quotes"), inputs.read("quote_changes"), QUOTE_KEYS
    ).changes()


def history_merge_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars inserted, updated and deleted by ``history_changes_merge``."""
    inputs = Inputs(spark, data_dir)
    return changes.apply_changes(
        inputs.read("daily_bars"), inputs.read("bar_changes"), BAR_KEYS
    ).changes()


def silver_quotes_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform all quote changes and apply them to silver quotes as one batch."""
    inputs = Inputs(spark, data_dir)
    target_df = silver.conform_quotes(inputs.read("stored_quotes"))
    return changes.apply_changes(
        target_df, silver_change_feed(spark, data_dir), QUOTE_KEYS
    ).rows()


def silver_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform all bar changes and merge them into silver history as one batch."""
    target_df = silver.conform_history(Inputs(spark, data_dir).read("daily_bars"))
    return changes.apply_changes(
        target_df, silver_history_feed(spark, data_dir), BAR_KEYS
    ).rows()


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the last quote written for each symbol into the stored quotes."""
    inputs = Inputs(spark, data_dir)
    latest_upserts = changes.latest_changes(
        changes.filter_upserts(inputs.read("quote_changes")), QUOTE_KEYS
    )
    return merge.upsert(inputs.read("stored_quotes"), latest_upserts, QUOTE_KEYS).rows()


def merge_insert_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the first bar written for each symbol and date missing from the stored bars."""
    inputs = Inputs(spark, data_dir)
    upserts = changes.filter_upserts(inputs.read("bar_changes")).filter(
        has_non_null_key(BAR_KEYS)
    )
    earliest_upserts = earliest_per_key(
        upserts, BAR_KEYS, changes.feed_order_columns(upserts)
    )
    return merge.insert_missing(
        inputs.read("daily_bars"), earliest_upserts, BAR_KEYS
    ).rows()


def acting_bar_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bar change feed without pre-images."""
    return changes.drop_preimages(Inputs(spark, data_dir).read("bar_changes"))


def silver_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quote changes in the silver schema, without pre-images, for consumers that apply changes themselves."""
    feed = changes.drop_preimages(Inputs(spark, data_dir).read("quote_changes"))
    return changes.project_changes(feed, silver.quote_columns())


def silver_history_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full bar change feed in the silver schema."""
    return changes.project_changes(
        Inputs(spark, data_dir).read("bar_changes"), silver.history_columns()
    )


def latest_quote_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest insert, post-image or delete for each symbol."""
    return changes.latest_changes(
        Inputs(spark, data_dir).read("quote_changes"), QUOTE_KEYS
    )


def latest_silver_history_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest silver history change per symbol and date by commit time, breaking ties by version."""
    return changes.latest_changes(silver_history_feed(spark, data_dir), BAR_KEYS)


def latest_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored quote with the latest ``quoted_at`` for each symbol."""
    return latest_per_key(
        Inputs(spark, data_dir).read("stored_quotes"), QUOTE_KEYS, QUOTE_RANK_COLUMNS
    )


def change_feed_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bar change feed compacted to the latest change per key, so new consumers can catch up quickly."""
    compacted_df = changes.compact_changes(
        Inputs(spark, data_dir).read("bar_changes"), BAR_KEYS
    )
    return Lake.scratch(spark).feed("compacted_history").write(compacted_df).read()


def history_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the diff between the daily prices before and after applying the bar change feed."""
    inputs = Inputs(spark, data_dir)
    price = when(is_finite("close_price"), col("close_price"))
    before_df = (
        inputs.read("daily_bars")
        .filter(has_non_null_key(BAR_KEYS))
        .groupBy(*BAR_KEYS)
        .agg(F.max(price).alias("price"))
    )
    feed = (
        inputs.read("bar_changes")
        .filter(has_non_null_key(BAR_KEYS))
        .withColumn("price", price)
    )
    after_df = changes.apply_changes(
        before_df, feed, BAR_KEYS, on_matched_insert="replace"
    ).rows()
    return (
        Lake.scratch(spark)
        .feed("history_difference")
        .write(merge.diff(before_df, after_df, BAR_KEYS).changes())
        .read()
    )


def quotes_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the diff between each symbol's latest stored quote and its quote after applying the change feed."""
    before_df = latest_quote(spark, data_dir)
    feed = Inputs(spark, data_dir).read("quote_changes")
    after_df = changes.apply_changes(
        before_df, feed, QUOTE_KEYS, on_matched_insert="replace"
    ).rows()
    return merge.diff(before_df, after_df, QUOTE_KEYS).changes()


def quote_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each symbol's quote with its validity period (SCD Type 2)."""
    table = Lake.scratch(spark).table("silver", "quote_versions")
    table.replace(
        versions.quote_versions(Inputs(spark, data_dir).read("quote_changes"))
    )
    return table.read()


def closing_quote_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest committed quote as of each trading day's close."""
    inputs = Inputs(spark, data_dir)
    return versions.closing_snapshots(
        inputs.read("quote_changes"), inputs.read("trading_days")
    )
