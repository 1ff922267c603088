"""Resolve chains of ticker renames to the current symbol."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, max_by, struct, when

from quotelake.operators.graphs import resolve_terminal_nodes
from quotelake.operators.joins import lookup_join


def symbol_lineage(actions: DataFrame, history: DataFrame) -> DataFrame:
    """Return each known symbol's ``current_symbol``, the ``hops`` to it, and the row count across all its names.

    Only a symbol's latest rename is used. A symbol whose rename chain leads to a cycle gets nulls.
    """
    renames = actions.filter(
        (col("action_type") == "rename") & (col("new_symbol") != col("symbol"))
    )
    successor = max_by("new_symbol", struct("effective_date", "action_id"))
    paths = resolve_terminal_nodes(
        renames.groupBy(col("symbol").alias("node")).agg(successor.alias("successor"))
    )

    rename_symbols = renames.select(
        explode(array("symbol", "new_symbol")).alias("symbol"), lit(0).alias("bars")
    )
    history_symbols = history.select("symbol", lit(1).alias("bars"))
    bar_counts = (
        history_symbols.union(rename_symbols)
        .groupBy("symbol")
        .agg(F.sum("bars").alias("bars"))
    )

    is_current = col("node").isNull()
    resolved = bar_counts.join(paths, col("symbol") == col("node"), "left").select(
        "symbol",
        when(is_current, col("symbol")).otherwise(col("end")).alias("current_symbol"),
        when(is_current, 0).otherwise(col("hops")).cast("int").alias("hops"),
        "bars",
    )
    totals = resolved.groupBy("current_symbol").agg(F.sum("bars").alias("lineage_bars"))
    return lookup_join(resolved, totals, ["current_symbol"]).drop("bars")
