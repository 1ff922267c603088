"""Graph algorithms whose iteration count is logarithmic in the length of the longest path.

Each iteration is materialized in the shared checkpoint directory to truncate lineage, so losing an executor costs at
most one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    stack,
    struct,
    when,
)

from quotelake.operators.joins import lookup_join
from quotelake.scratch import materialize, materialize_with_metrics


def resolve_terminal_nodes(successors: DataFrame) -> DataFrame:
    """Given one ``successor`` per ``node``, find its terminal node (``end``) and distance (``hops``); null for cycles.

    Uses pointer jumping: each iteration doubles the distance covered by unresolved paths. If any of them has a terminal
    node, the one closest to it resolves, so an iteration that resolves none means all remaining paths lead to cycles.
    """
    paths = materialize(
        successors.select("node", col("successor").alias("end"), lit(1).alias("hops")),
        "paths",
    )
    paths = paths.withColumn("done", lit(False))
    resolved_count = 0
    while True:
        next_paths = paths.select(
            col("node").alias("end"), struct("end", "hops", "done").alias("onward")
        )
        extended = lookup_join(paths, next_paths, ["end"]).select(
            "node",
            coalesce("onward.end", "end").alias("end"),
            (col("hops").cast("long") + coalesce("onward.hops", lit(0))).alias("hops"),
            coalesce("onward.done", lit(True)).alias("done"),
        )
        paths, metrics = materialize_with_metrics(
            extended, "paths", finished=count_if("done"), paths=count("*")
        )
        if metrics["finished"] in (resolved_count, metrics["paths"]):
            return paths.select(
                "node",
                *[when(col("done"), col(name)).alias(name) for name in ("end", "hops")]
            )
        resolved_count = metrics["finished"]


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column undirected edge list to its ``root``, the smallest node in its component.

    Roots themselves are omitted. Alternates the large-star and small-star steps of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014), using aggregations and joins instead of adjacency lists.
    """
    endpoint_cols = edges.columns
    links = edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    links = materialize(links.filter(col("node") != col("root")).distinct(), "links")
    while not _is_star_forest(links):
        links = materialize(_small_star(_large_star(links)), "links")
    return links


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node that points to a smaller node appears in exactly one edge."""
    endpoints = edges.select(
        stack(lit(2), "node", lit(True), "root", lit(False)).alias("member", "points")
    )
    violation_flags = endpoints.groupBy("member").agg(
        (bool_or("points") & (count("*") > 1)).alias("tangled")
    )
    return violation_flags.filter("tangled").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    return (
        lookup_join(edges, min_neighbours, ["root"])
        .select("node", coalesce("least", "root").alias("root"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    source = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return (
        lookup_join(edges, min_neighbours, ["node"], "inner")
        .select(source.alias("node"), col("least").alias("root"))
        .distinct()
    )
