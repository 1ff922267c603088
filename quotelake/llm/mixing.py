"""Mix sources according to target weights, with exact word budgets.

Each source's documents are ordered by a seeded hash. The source is repeated for as many full epochs as its budget
allows, followed by a partial epoch that stops at the word where the budget is exhausted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from quotelake.functions.columns import integer_divide
from quotelake.llm.expressions import (
    SPACE_PATTERN,
    WORD_PATTERN,
    find_all_matches,
    words,
)
from quotelake.llm.prefix_sums import (
    cell,
    cell_offsets,
    key_range_id,
    get_num_ranges,
    with_prefix_sums,
)
from quotelake.llm.rows import pack_rows, unpack_rows
from quotelake.operators.joins import lookup_join
from quotelake.scratch import materialize, materialize_with_metrics


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    key = struct(col("source").isNull().alias("is_null"), "source")
    sources = materialize(
        docs.select("source").distinct().withColumns({"key": key, "sources": lit(1)}),
        "sources",
    )
    sources = sources.withColumn("cell", cell(key_range_id(sources)))
    ranked = with_prefix_sums(sources, cell_offsets(sources, ["sources"]))
    weight_index = (col("sources_before") % len(cycle)).cast("int")
    return ranked.select(
        "source", lit([float(weight) for weight in cycle])[weight_index].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add each document's ``size`` in words, its source's ``source_size`` and ``target``, and ``taken`` (words sampled).

    ``weights`` has one row per ``source`` with its ``weight``. The total budget, ``fraction`` times the corpus word
    count, is allocated to sources by weight. Each target is capped at ``max_epochs`` times the source size, and the
    excess is redistributed to the other sources by weight. A source's sampled words, including repeats, sum to its
    target rounded to an integer. The plan is deterministic for a given ``seed``, regardless of partitioning.

    Null is treated as a separate source. Sources without a positive weight and null or empty texts contribute nothing.
    Duplicate rows count as separate documents, and ids may be null. Empty input produces empty output.
    """
    if fraction < 0 or max_epochs < 1:
        raise ValueError("share must not be negative and max_epochs must be at least 1")
    sort_key = xxhash64(lit(seed), "doc_id", "text")
    # Hash keys are uniformly distributed, so their leading bits split a source of any size into balanced ranges.
    leading_bits = shiftright(sort_key, 64 - get_num_ranges(docs).bit_length())
    packed = pack_rows(
        docs,
        key=sort_key,
        cell=cell(leading_bits, col("source")),
        size=size(words("text")).cast("long"),
    )

    cells = materialize(
        packed.groupBy("cell").agg(F.sum("size").alias("size")), "cells"
    )
    sources = cells.groupBy(col("cell.group").alias("source")).agg(
        F.sum("size").alias("source_size")
    )
    weighted = lookup_join(
        sources, weights.select("source", "weight"), ["source"], nulls_match=True
    )
    targets = _compute_source_targets(weighted, fraction, max_epochs)
    offsets = cell_offsets(cells, ["size"]).withColumn("source", col("cell.group"))
    ordered = with_prefix_sums(
        packed, lookup_join(offsets, targets, ["source"], nulls_match=True)
    )

    budget = F.round("target").cast("long")
    epoch_size = greatest("source_size", lit(1))
    partial_epoch_words = least(
        "size", greatest(budget % epoch_size - col("size_before"), lit(0))
    )
    planned = ordered.withColumn(
        "taken", integer_divide(budget, epoch_size) * col("size") + partial_epoch_words
    )
    return unpack_rows(planned, "size", "source_size", "target", "taken")


def apply_mix_plan(plan: DataFrame) -> DataFrame:
    """Explode the output of ``plan_mix`` into one row per document and zero-based ``epoch`` in which it is sampled.

    The document that exhausts a source's budget has its ``text`` truncated after the last sampled word.
    """
    sampled = pack_rows(
        plan.filter(col("taken") > 0),
        text=col("text"),
        size=col("size"),
        taken=col("taken"),
    )
    last_epoch = integer_divide(col("taken") - 1, col("size")).cast("int")
    exploded = sampled.withColumn("epoch", explode(sequence(lit(0), last_epoch)))
    remaining = col("taken") - col("epoch") * col("size")
    truncated = array_join(
        F.slice(
            find_all_matches("text", rf"\G{SPACE_PATTERN}*+{WORD_PATTERN}"),
            1,
            remaining.cast("int"),
        ),
        "",
    )
    text = when(remaining < col("size"), truncated).otherwise(col("text"))
    return unpack_rows(exploded.withColumn("text", text), "text", "epoch")


def _compute_source_targets(
    sources: DataFrame, fraction: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by water-filling: raise the words per unit weight until uncapped sources absorb the rest."""
    weighted = sources.withColumn(
        "weight", greatest(col("weight").cast("double"), lit(0.0))
    )
    weighted, totals = materialize_with_metrics(
        weighted, "sources", size=F.sum("source_size")
    )
    budget = fraction * (totals["size"] or 0)
    capacity = max_epochs * col("source_size")

    def allocation_at(level: float) -> Column:
        return level * col("weight")

    level = 0.0
    while True:
        is_capped = capacity <= allocation_at(level)
        capped_words, uncapped_weight = weighted.agg(
            F.sum(when(is_capped, capacity)), F.sum(when(~is_capped, col("weight")))
        ).first()
        next_level = (
            (budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return weighted.select(
                "source",
                "source_size",
                least(capacity, allocation_at(level)).alias("target"),
            )
        level = next_level
