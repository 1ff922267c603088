"""Split documents into contiguous, size-balanced shards using global prefix sums of byte counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, struct, xxhash64

from quotelake.functions.columns import integer_divide
from quotelake.llm.expressions import null_as_empty
from quotelake.llm.prefix_sums import cell, cell_offsets, key_range_id, with_prefix_sums
from quotelake.llm.rows import pack_rows, unpack_rows
from quotelake.scratch import materialize, materialize_with_metrics


def assign_shards(docs: DataFrame, n_shards: int) -> DataFrame:
    """Add each document's ``size``, zero-based ``shard``, and ``slot`` (its zero-based position within the shard).

    The size is the text's UTF-8 byte length plus one for a separator, so null and empty texts have size 1. Documents
    are ordered by ``doc_id`` and the total byte range is split evenly. Each document is assigned to the shard that
    contains its midpoint, so no shard deviates from its target size by more than the largest document. A shard spanned
    by a long document may be empty.

    Null ids sort first. Ties are broken by a hash of the text, and each duplicate row gets its own slot. Empty input
    produces empty output. The texts are shuffled once; everything else is computed from their sizes.
    """
    if n_shards < 1:
        raise ValueError(f"n_shards must be at least 1, not {n_shards}")
    packed = pack_rows(
        docs,
        key=struct("doc_id", xxhash64("text").alias("text_hash")),
        size=octet_length(null_as_empty("text")).cast("long") + 1,
        docs=lit(1),
    )
    sizes, totals = materialize_with_metrics(
        packed.drop("row"), "sizes", size=F.sum("size")
    )
    key_cell = cell(key_range_id(sizes))
    offsets = materialize(
        cell_offsets(sizes.withColumn("cell", key_cell), ["size", "docs"]), "offsets"
    )

    doubled_midpoint = 2 * col("size_before").cast("decimal(20,0)") + col("size")
    shard = integer_divide(doubled_midpoint * n_shards, 2 * (totals["size"] or 1)).cast(
        "int"
    )

    def with_shard(df: DataFrame) -> DataFrame:
        return with_prefix_sums(df.withColumn("cell", key_cell), offsets).withColumn(
            "shard", shard
        )

    # Safe to broadcast: one row per shard, regardless of the document count.
    shard_starts = broadcast(
        materialize(
            with_shard(sizes).groupBy("shard").agg(F.min("docs_before").alias("start")),
            "starts",
        )
    )
    sharded = (
        with_shard(packed)
        .join(shard_starts, "shard")
        .withColumn("slot", col("docs_before") - col("start"))
    )
    return unpack_rows(sharded, "size", "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned into ``shard=<n>`` directories.

    Shards are not gathered into a single task each: every task writes the slot ranges it already holds, in order.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
