"""Exact token counts and a length histogram for computing totals, quantiles and truncation loss at any context limit."""

import base64
import os
from collections.abc import Iterator, Sequence
from decimal import Decimal
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, count, explode, lit, when

from quotelake.llm.prefix_sums import cell, cell_offsets, key_range_id, with_prefix_sums
from quotelake.llm.rows import pack_rows, unpack_rows
from quotelake.scratch import materialize_with_metrics

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern for the default vocabulary. BPE merges are applied within each matched piece.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_PIECE_CACHE_SIZE = 1 << 18


def count_tokens(
    docs: DataFrame, ranks_path: str | None = None, split_pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add ``n_tokens``, the BPE token count of the full text (0 for null and empty texts).

    ``ranks_path`` is a tiktoken rank file on the driver and defaults to ``DEFAULT_RANKS_FILE`` in the ``TOKENIZER_DIR``
    directory. Special token strings are encoded as ordinary text.
    """
    ranks_file = Path(
        ranks_path or f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_RANKS_FILE}"
    )
    entries = map(bytes.split, ranks_file.read_bytes().splitlines())
    ranks = docs.sparkSession.sparkContext.broadcast(
        {base64.b64decode(token): int(rank) for token, rank in entries}
    )

    @arrow_udf("long")
    def encoded_length(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Pre-tokenize here to cache token counts per piece, and because tiktoken's regex fails on long whitespace runs.
        pretokenize = regex.compile(split_pattern).findall
        encoding = tiktoken.Encoding(
            "pieces", pat_str=r"(?s).+", mergeable_ranks=ranks.value, special_tokens={}
        )
        count_piece_tokens = lru_cache(_PIECE_CACHE_SIZE)(
            lambda piece: len(encoding.encode_ordinary(piece))
        )
        for texts in batches:
            yield pa.array(
                [
                    sum(map(count_piece_tokens, pretokenize(text.as_py() or "")))
                    for text in texts
                ],
                pa.int64(),
            )

    return unpack_rows(pack_rows(docs, n_tokens=encoded_length("text")), "n_tokens")


def length_histogram(
    docs: DataFrame, ranks_path: str | None = None, split_pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Return one row per distinct ``n_tokens`` from ``count_tokens``, with its ``n_docs`` and suffix sums.

    - ``docs_longer`` and ``tokens_longer`` are the document and token counts of all longer documents.
    - ``total_docs`` and ``total_tokens`` are corpus totals, repeated in every row.
    - ``quantile`` is the fraction of documents of this length or shorter.
    - ``truncated_tokens`` is the number of tokens retained if this length is used as the context limit.

    Null and empty texts have length 0, duplicate rows are counted separately, and other columns are ignored. Empty input
    produces empty output. Only the bins are shuffled, and a corpus of T tokens has at most sqrt(2T) + 1 of them.
    """
    token_counts = count_tokens(docs.select("text"), ranks_path, split_pattern)
    bins = token_counts.groupBy("n_tokens").agg(count("*").alias("docs"))
    bins = bins.withColumns(
        {"tokens": col("n_tokens") * col("docs"), "key": -col("n_tokens")}
    )
    bins, totals = materialize_with_metrics(
        bins, "lengths", docs=F.sum("docs"), tokens=F.sum("tokens")
    )
    longest_first = bins.withColumn("cell", cell(key_range_id(bins)))
    suffix_sums = with_prefix_sums(
        longest_first, cell_offsets(longest_first, ["docs", "tokens"])
    )

    total_docs, total_tokens = (
        lit(totals[name]).cast("long") for name in ("docs", "tokens")
    )
    docs_longer = col("docs_before")
    tokens_longer = col("tokens_before")
    return suffix_sums.select(
        "n_tokens",
        col("docs").alias("n_docs"),
        docs_longer.alias("docs_longer"),
        tokens_longer.alias("tokens_longer"),
        total_docs.alias("total_docs"),
        total_tokens.alias("total_tokens"),
        ((total_docs - docs_longer) / total_docs).alias("quantile"),
        (total_tokens - tokens_longer + col("n_tokens") * docs_longer).alias(
            "truncated_tokens"
        ),
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the smallest ``n_tokens`` whose cumulative document fraction reaches each probability (``share``)."""
    exploded = histogram.withColumn(
        "share", explode(array(*[lit(Decimal(str(p))) for p in probabilities]))
    )
    candidates = exploded.filter(
        col("total_docs") - col("docs_longer") >= col("share") * col("total_docs")
    )
    return candidates.groupBy(col("share").cast("double").alias("share")).agg(
        F.min("n_tokens").alias("n_tokens")
    )


def truncation_costs(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Compute ``truncated_docs``, ``truncated_tokens`` (tokens retained) and ``lost_tokens`` per ``context_limit``."""
    limit = col("context_limit")
    exploded = histogram.withColumn(
        "context_limit", explode(lit(list(limits)).cast("array<long>"))
    )
    exceeds_limit = col("n_tokens") > limit
    bin_tokens = col("n_docs") * col("n_tokens")
    # Suffix sums decrease with length, so the maximum comes from the first bin above the limit.
    tail_totals = exploded.groupBy("context_limit", "total_tokens").agg(
        F.max(
            when(exceeds_limit, col("docs_longer") + col("n_docs")).otherwise(0)
        ).alias("docs"),
        F.max(
            when(exceeds_limit, col("tokens_longer") + bin_tokens).otherwise(0)
        ).alias("tokens"),
    )
    lost = col("tokens") - limit * col("docs")
    retained = col("total_tokens") - lost
    return tail_totals.select(
        limit,
        col("docs").alias("truncated_docs"),
        retained.alias("truncated_tokens"),
        lost.alias("lost_tokens"),
    )
