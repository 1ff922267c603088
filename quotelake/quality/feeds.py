"""Change feed audits and reconciliation."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    max_by,
    shiftright,
    struct,
    when,
)

from quotelake.functions.times import to_local_date, seconds_between
from quotelake.operators.changes import is_change_type, latest_changes, filter_upserts
from quotelake.operators.joins import has_non_null_key
from quotelake.operators.sequences import SlicedWindow, max_before, previous
from quotelake.schemas import (
    CHANGE_ID,
    CHANGE_TYPE,
    COMMIT_ORDER,
    COMMIT_TIMESTAMP,
    COMMIT_VERSION,
    DELETE,
    INSERT,
    POSTIMAGE,
    PREIMAGE,
)


def audit_feed(
    changes: DataFrame, keys: Sequence[str], compare_cols: Sequence[str]
) -> DataFrame:
    """Count redelivered rows and indicators of data loss for each key in a change feed.

    ``lone_preimages`` and ``lone_postimages`` count update images with no adjacent counterpart. ``broken_links``
    counts changes whose old values in ``compare_cols`` differ from those written by the previous change.
    ``double_inserts`` counts inserts that directly follow a change other than a delete.
    """
    values = struct(*compare_cols)
    window = SlicedWindow(
        changes.select(*keys, *COMMIT_ORDER, CHANGE_TYPE, *compare_cols),
        keys,
        COMMIT_ORDER,
    )
    lagged_df = window.annotate(
        last=previous(CHANGE_ID, CHANGE_TYPE, COMMIT_VERSION, values.alias("values"))
    )
    prev_change = col("last")
    is_first_delivery = ~prev_change[CHANGE_ID].eqNullSafe(col(CHANGE_ID))

    def count_changes(condition: Column) -> Column:
        return count_if(is_first_delivery & condition)

    in_same_commit = prev_change[COMMIT_VERSION] == col(COMMIT_VERSION)
    pair_count = count_changes(
        is_change_type(POSTIMAGE)
        & (prev_change[CHANGE_TYPE] == PREIMAGE)
        & in_same_commit
    )
    is_mismatch = (
        is_change_type(PREIMAGE, DELETE)
        & prev_change[CHANGE_TYPE].isin(INSERT, POSTIMAGE)
        & (prev_change["values"] != values)
    )
    return lagged_df.groupBy(*keys).agg(
        count_if(is_first_delivery).alias("changes"),
        (F.sum("copies") - count_if(is_first_delivery)).alias("redelivered"),
        (count_changes(is_change_type(PREIMAGE)) - pair_count).alias("lone_preimages"),
        (count_changes(is_change_type(POSTIMAGE)) - pair_count).alias(
            "lone_postimages"
        ),
        count_changes(is_mismatch).alias("broken_links"),
        count_changes(
            is_change_type(INSERT) & (prev_change[CHANGE_TYPE] != DELETE)
        ).alias("double_inserts"),
    )


def summarize_daily_activity(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return exact distinct counts of commits, symbols, inserts, updates and deletes per feed and commit date.

    Versions and change IDs fall in dense ranges, so they are counted with 64-bit bitmaps. This shuffles one row per
    bitmap, whereas a distinct count would shuffle one row per ID.
    """
    group_keys = ["table_name", "commit_date"]
    columns = [
        to_local_date(COMMIT_TIMESTAMP).alias("commit_date"),
        "symbol",
        CHANGE_ID,
        CHANGE_TYPE,
        COMMIT_VERSION,
    ]
    changes = reduce(
        DataFrame.union,
        [
            feed.select(lit(name).alias("table_name"), *columns)
            for name, feed in feeds.items()
        ],
    )

    def count_with_bitmaps(measure: Column, id_col: str) -> DataFrame:
        bit_mask = call_function(
            "shiftleft", lit(1).cast("long"), col(id_col).bitwiseAND(63).cast("int")
        )
        buckets = changes.groupBy(
            *group_keys, measure.alias("measure"), shiftright(id_col, 6)
        )
        return buckets.agg(bit_count(bit_or(bit_mask)).alias("count")).select(
            *group_keys, "measure", "count"
        )

    symbols = (
        changes.select(*group_keys, "symbol")
        .distinct()
        .select(*group_keys, lit("symbol"), lit(1))
    )
    counts = (
        count_with_bitmaps(lit("commit"), COMMIT_VERSION)
        .union(count_with_bitmaps(col(CHANGE_TYPE), CHANGE_ID))
        .union(symbols)
    )
    measures = {
        "commits": "commit",
        "symbols": "symbol",
        "inserts": INSERT,
        "updates": POSTIMAGE,
        "deletes": DELETE,
    }
    totals = [
        F.sum(when(col("measure") == measure, col("count")).otherwise(0)).alias(name)
        for name, measure in measures.items()
    ]
    return counts.groupBy(*group_keys).agg(*totals)


def build_corrections_log(
    changes: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Return one row per update and changed numeric field, with the old and new values."""
    row_image = struct(*fields, COMMIT_TIMESTAMP)
    updates = (
        changes.filter(is_change_type(PREIMAGE, POSTIMAGE) & has_non_null_key(keys))
        .groupBy(*keys, COMMIT_VERSION)
        .agg(
            max_by(row_image, when(is_change_type(PREIMAGE), col(CHANGE_ID))).alias(
                "old"
            ),
            max_by(row_image, when(is_change_type(POSTIMAGE), col(CHANGE_ID))).alias(
                "new"
            ),
        )
    )
    old, new = col("old"), col("new")
    field_diffs = [
        struct(
            lit(name).alias("field_name"),
            old[name].cast("double").alias("old_value"),
            new[name].cast("double").alias("new_value"),
            old[name].eqNullSafe(new[name]).alias("same"),
        )
        for name in fields
    ]
    entries = updates.filter(old.isNotNull() & new.isNotNull()).select(
        *keys,
        COMMIT_VERSION,
        inline(array(*field_diffs)),
        new[COMMIT_TIMESTAMP].alias("committed_at")
    )
    return entries.filter(~col("same")).drop("same")


def reconcile(
    target_df: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compare a table with the latest change per key and return the mismatched keys with their issue type."""
    value_cols = [name for name in target_df.columns if name not in keys]
    # Values are only compared for keys with exactly one row, so max() simply returns that row's values.
    target_by_key = target_df.groupBy(*keys).agg(
        count("*").alias("held_rows"),
        struct(*[F.max(name).alias(name) for name in value_cols]).alias("held"),
    )
    row_count = coalesce("held_rows", lit(0))
    issue = (
        when(is_change_type(DELETE), when(row_count > 0, "not_deleted"))
        .when(row_count == 0, "missing")
        .when(row_count > 1, "repeated")
        .when(col("held") != struct(*value_cols), "different")
    )
    joined_df = latest_changes(changes.filter(has_non_null_key(keys)), keys).join(
        target_by_key, list(keys), "left"
    )
    issues = joined_df.select(
        *keys, issue.alias("issue"), row_count.alias("stored_rows"), CHANGE_ID
    )
    return issues.filter(col("issue").isNotNull())


def find_quote_regressions(changes: DataFrame) -> DataFrame:
    """Return upserts with an older ``quoted_at`` than a previous write for the symbol, and the lag in seconds."""
    upserts = filter_upserts(changes).filter(col("quoted_at").isNotNull())
    window = SlicedWindow(
        upserts.select("symbol", *COMMIT_ORDER, "price", "quoted_at"),
        ["symbol"],
        COMMIT_ORDER,
    )
    stale_upserts = window.annotate(newest_seen=max_before("quoted_at")).filter(
        col("quoted_at") < col("newest_seen")
    )
    lag_seconds = (
        seconds_between("quoted_at", "newest_seen").cast("long").alias("behind_seconds")
    )
    return stale_upserts.select(
        CHANGE_ID, "symbol", "price", "quoted_at", "newest_seen", lag_seconds
    ).distinct()
