"""Queries that take ``(spark, data_dir)`` and run the operators on full tables with production parameters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, lit, sha2, size, sort_array

from quotelake.llm import url_rules
from quotelake.llm.decontamination import find_contamination
from quotelake.llm.expressions import null_as_empty
from quotelake.llm.jaccard import jaccard_join
from quotelake.llm.line_quality import assess_quality
from quotelake.llm.line_templates import drop_recurring_lines
from quotelake.llm.mixing import assign_cyclic_weights, plan_mix
from quotelake.llm.sharding import assign_shards
from quotelake.llm.token_lengths import length_histogram
from quotelake.llm.toxicity import fit_toxicity, score_toxicity
from quotelake.llm.url_rules import SiteRule

SITE_RULES = (
    SiteRule("block", "net"),
    SiteRule("allow", "example.net", "/en/"),
    SiteRule("block", "example.com", "/de/"),
    SiteRule("allow", "org", "/fr/"),
)
SOURCE_WEIGHT_CYCLE = (5, 2, 1)
SHARD_COUNT = 8
TOXICITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``. The table may be a single file or a directory of files."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_table_parallel(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for CPU-heavy processing, repartitioning it if a few small files would leave cores idle.

    At most ``spark.sql.files.maxPartitionBytes`` of input is shuffled, and results are unaffected.
    """
    df = read_table(spark, data_dir, name)
    n_cores = spark.sparkContext.defaultParallelism
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    is_small = (
        size_bytes
        <= spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return (
        df.repartition(n_cores)
        if is_small and 2 * len(df.inputFiles()) <= n_cores
        else df
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words and spans in each document that overlap the benchmark, and hash the matched item ids."""
    docs = read_table_parallel(spark, data_dir, "documents").select("doc_id", "text")
    contamination = find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
        size("spans").cast("long").alias("n_spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the site rules, falling back to rules mined from pages labelled by host topic."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    mined_rules = url_rules.mine_rules(url_rules.label_by_topic(pages))
    return url_rules.filter_urls(pages, mined_rules, SITE_RULES).drop("url")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight contiguous shards balanced by bytes, and add a text checksum (0 for null text)."""
    checksum = crc32(null_as_empty("text")).alias("text_crc32")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", checksum)
    return assign_shards(docs, SHARD_COUNT).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def texts_without_recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines, those whose template recurs across the corpus, from each document."""
    return drop_recurring_lines(
        read_table_parallel(spark, data_dir, "documents").select("doc_id", "text")
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of document token counts, with totals, quantiles and tokens retained at each context limit."""
    return length_histogram(read_table_parallel(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the words sampled from each document for a corpus-sized mix, capped at three epochs per source."""
    docs = read_table_parallel(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained with one third of the labels held out."""
    docs = read_table_parallel(spark, data_dir, "documents").select("doc_id", "text")
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        size("hits").alias("n_hits"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, the lines removed per rule, and whether it passes the filter."""
    docs = read_table_parallel(spark, data_dir, "documents").select("doc_id", "text")
    assessed = assess_quality(docs).drop("text", "clean_text")
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return assessed.select(*leading_cols, *assessed.drop(*leading_cols).columns)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard similarity threshold of 0.8."""
    return jaccard_join(read_table(spark, data_dir, "documents"))
