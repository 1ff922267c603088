"""From raw documents to training shards: clean, deduplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of input tables, and processes the full
output of the previous stage. All but the last preserve their input columns and update ``n_chars`` when they modify the
text. Nulls, duplicate rows and empty tables are handled as documented by each stage's operator.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from quotelake.llm.decontamination import remove_contamination
from quotelake.llm.jaccard import drop_near_duplicates
from quotelake.llm.line_quality import keep_quality
from quotelake.llm.mixing import assign_cyclic_weights, plan_mix, apply_mix_plan
from quotelake.llm.queries import (
    SHARD_COUNT,
    SOURCE_WEIGHT_CYCLE,
    read_table_parallel,
    read_table,
)
from quotelake.llm.rows import pack_rows, unpack_rows
from quotelake.llm.sharding import assign_shards
from quotelake.llm.staging import short_lived_shuffles
from quotelake.scratch import materialize


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines, and drop documents that lose too much text or are null, short or repetitive."""
    return _apply_text_operator(docs, keep_quality)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate group and one copy of duplicate rows. Keep all texts with no words."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove benchmark passages. Uncontaminated documents, including nulls and duplicates, are unchanged."""
    return _apply_text_operator(
        docs,
        lambda df: remove_contamination(df, read_table(spark, sf_dir, "benchmark")),
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, to its word budget, emitting one row each time a document is sampled."""
    weights = assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE)
    return _apply_text_operator(docs, lambda df: apply_mix_plan(plan_mix(df, weights)))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``size``, ``shard`` and the ``slot`` within that shard to every row, including duplicates and nulls."""
    return assign_shards(docs, SHARD_COUNT)


STAGES = [
    ("quality_rules", clean),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared checkpoint directory."""
    docs = read_table_parallel(spark, sf_dir, "documents")
    with short_lived_shuffles(spark):
        for name, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _apply_text_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an operator that selects rows or rewrites their text, passing the other document columns through."""
    packed = pack_rows(
        docs,
        **{
            name: col(name)
            for name in ("doc_id", "source", "text")
            if name in docs.columns
        }
    )
    # Replace the text in the packed struct with its length to avoid shuffling the text twice.
    transformed = operator(
        packed.withColumn("row", col("row").withField("text", length("text")))
    )
    if "n_chars" not in docs.columns:
        return unpack_rows(transformed, "text")
    length_changed = length("text") != col("row.text")
    n_chars = when(
        length_changed, length("text").cast(docs.schema["n_chars"].dataType)
    ).otherwise(col("row.n_chars"))
    return unpack_rows(transformed.withColumn("n_chars", n_chars), "text", "n_chars")
